import random

import pytest

from footfall.llm.frames import select_texts
from footfall.llm.language import identify_languages, compute_rejection_thresholds
from footfall.llm.queries import language_predictions
from footfall.llm.samples import SampleLimit, collect_training_sample
from footfall.session import create_local_df
from tests.llm.support import make_documents_df, make_text
from tests.support.tables import load, collect_rows, collect_tuples


def make_foreign_text(seed):
    """Generate text in a second synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["grr", "ach", "tz", "omf"], k=3)) for _ in range(30)
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in load(sample_dir, "documents")}
    rows = collect_rows(language_predictions(spark, sample_dir))
    correct = [
        row["lang_pred"] == true_langs[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(true_langs) and sum(correct) >= 0.98 * len(correct) > 0
    assert sum(row["rejected"] for row in rows) < 0.05 * len(rows)


def test_handles_edge_case_rows_and_rejects_unknown_script(spark):
    labeled_rows = [
        (100 + n, make_text(n, 30) if n % 2 else make_foreign_text(n))
        for n in range(80)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "совсем другой язык"),
        (5, make_text(0, 100_000)),
    ]
    edge_cases += [
        (6, make_foreign_text(99)),
        (6, make_foreign_text(99)),
        (None, make_foreign_text(98).upper()),
    ]
    langs = ["ka" if n % 2 else "gr" for n in range(80)] + [None] * len(edge_cases)
    rows = collect_rows(
        identify_languages(
            make_documents_df(spark, labeled_rows + edge_cases, lang=langs)
        )
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(langs) and all(0 <= row["score"] <= 1 for row in rows)
    assert {tuple(rows_by_id[n].values())[1:] for n in (1, 2, 3)} == {("und", 0, True)}
    assert rows_by_id[4]["rejected"] and rows_by_id[4]["score"] == pytest.approx(
        0.5, abs=0.1
    )
    assert [rows_by_id[n]["lang_pred"] for n in (5, 6, None)] == ["ka", "gr", "gr"]


@pytest.mark.parametrize(
    ("langs", "expected"), [([], []), ([None], ["und"]), (["xx"], ["xx"])]
)
def test_handles_insufficient_training_data(spark, langs, expected):
    predictions_df = identify_languages(
        make_documents_df(spark, ["text"] * len(langs), lang=langs)
    )
    assert [row.lang_pred for row in predictions_df.collect()] == expected


def test_rejection_thresholds_respect_precision_and_coverage(spark):
    rows = [("a", "a", 0.9)] * 9 + [("a", "a", 0.6)]
    rows += [("b", "b", 0.9)] * 2 + [("b", "b", 0.7)] * 8 + [("a", "b", 0.7)] * 8
    rows += [("a", "c", 0.99), (None, "d", 0.5)]
    predictions_df = create_local_df(
        spark, rows, "lang string, lang_pred string, score double"
    )
    thresholds = collect_tuples(
        compute_rejection_thresholds(predictions_df, precision=0.9, coverage=0.9)
    )
    assert thresholds == [("a", 0.9), ("b", 0.9), ("c", float("inf"))]


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    texts = (
        [make_text(n, 10) for n in range(1000)] + ["copy"] * 500 + [make_text(0, 5000)]
    )
    langs = ["rare" if n % 25 == 0 else "common" for n in range(len(texts))]

    def collect_sample(num_partitions):
        docs_df = make_documents_df(spark, texts, num_partitions, lang=langs)
        labels_df = docs_df.selectExpr("doc_id", "lang AS label")
        return collect_training_sample(
            select_texts(docs_df), labels_df, SampleLimit(60, 3000), 1
        ).to_pydict()

    sample = collect_sample(2)
    assert sample == collect_sample(7)
    assert len(set(zip(sample["text"], sample["label"]))) == len(sample["text"]) <= 60
    assert 2000 < sum(len(text.encode()) for text in sample["text"]) <= 3000
    assert sample["label"].count("rare") > len(sample["label"]) / 4
