import random

import numpy as np
import pytest

from footfall.llm.convolution import TextCNN, NetworkSettings, compute_gradients
from footfall.llm.queries import toxicity_predictions
from footfall.llm.toxicity import calibrate_language_thresholds, screen_toxicity
from footfall.session import create_local_df
from tests.llm.support import make_documents_df, make_text
from tests.support import brute_force
from tests.support.tables import load, collect_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    """Generate synthetic text containing two made-up insults."""
    words = make_text(seed, 40).split()
    rng = random.Random(seed)
    for insult in rng.sample(["blorg", "snargle", "frump"], 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(0, 0.3, (width, 2, 4)) for width in (1, 3)]
    network = TextCNN(
        NetworkSettings(), None, kernels, *map(rng.normal, [0] * 3, [1] * 3, (4, 4, 1))
    )
    inputs = rng.normal(0, 1, (19, 4))
    counts = np.array([10, 9])
    labels = np.array([1, 0])
    inputs[7:10] = inputs[16:] = 0

    def compute_loss():
        max_pooled = np.maximum.reduceat(network.responses(inputs), [0, 10], axis=1).T
        return -np.log(np.abs(1 - labels - network.output(max_pooled)[1])).mean()

    dense_grads, row_indices, row_grads = compute_gradients(
        network, inputs, counts, labels
    )
    input_grads = np.zeros_like(inputs)
    np.add.at(input_grads, row_indices, row_grads)
    params = [*kernels, network.biases, network.weights, network.intercept, inputs[:16]]
    for param, grad in zip(params, [*dense_grads, input_grads[:16]], strict=True):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-5
            )


def test_classifies_held_out_documents(spark, large_dir):
    labels_by_id = {row["doc_id"]: row["toxic"] for row in load(large_dir, "labels")}
    rows = collect_rows(toxicity_predictions(spark, large_dir).filter("held_out"))
    rows = [row for row in rows if row["doc_id"] in labels_by_id]
    labels = np.array([labels_by_id[row["doc_id"]] for row in rows])
    assert brute_force.auc(labels, [row["score"] for row in rows]) >= 0.9
    for flag_column in "predicted", "rejected":
        flagged = np.array([row[flag_column] for row in rows], bool)
        assert (
            flagged[labels == 1].mean() >= 0.8 and flagged[labels == 0].mean() <= 0.03
        )


def test_handles_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark):
    labeled_rows = [
        (100 + n, make_toxic_text(n) if n % 4 == 0 else make_text(n, 40))
        for n in range(400)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(400)] + [
        (100, 0),
        (1, None),
        (None, 1),
    ]
    long_text = make_text(999, 100_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} Blorg, SNARGLE!"),
    ]
    edge_cases += [
        (5, make_toxic_text(1000)),
        (5, make_toxic_text(1000)),
        (None, make_toxic_text(1001)),
    ]
    docs_df = make_documents_df(
        spark,
        labeled_rows + edge_cases,
        lang=["ka"] * len(labeled_rows) + [None] * len(edge_cases),
    )
    rows = collect_rows(
        screen_toxicity(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert (
        len(rows) == len(labeled_rows + edge_cases)
        and rows_by_id[1]["score"] == rows_by_id[2]["score"]
    )
    assert [doc_id for doc_id, _ in edge_cases if rows_by_id[doc_id]["rejected"]] == [
        4,
        5,
        5,
        None,
    ]
    assert rows_by_id[1]["threshold"] == 0.3


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["a"], []), (["a", None], [(0, 0), (1, 0)])]
)
def test_nothing_is_rejected_without_toxic_examples(spark, texts, labels):
    docs_df = make_documents_df(spark, texts, lang=[None] * len(texts))
    result_df = screen_toxicity(docs_df, create_local_df(spark, labels, LABELS_SCHEMA))
    assert collect_tuples(result_df, "rejected") == [(False,)] * len(texts)


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {
        "inflated": (0.555, 0.9),
        "timid": (0.01, 0.125),
        "fine": (0.1, 0.8),
        None: (0.1, 0.3),
    }
    rows = [
        (lang, score, toxic)
        for lang in scores_by_lang
        for toxic, score in enumerate(scores_by_lang[lang])
    ] * 20
    rows.append(("thin", 0.9, 0))
    scored_rows = [(n, lang, score) for n, (lang, score, _) in enumerate(rows)]
    thresholds_df = calibrate_language_thresholds(
        create_local_df(spark, scored_rows, "doc_id long, lang string, score double"),
        create_local_df(
            spark, [(n, row[2]) for n, row in enumerate(rows)], LABELS_SCHEMA
        ),
    )
    expected = {"inflated": 0.56, "timid": 0.12, "fine": 0.3, None: 0.3, "thin": 0.3}
    assert dict(collect_tuples(thresholds_df)) == expected
