import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm.lattice import Lattice, Vocabulary
from footfall.llm.likelihood import PRIOR_PSEUDO_COUNT, score_documents
from footfall.llm.queries import lattice_likelihoods
from footfall.llm.queries_sql import WORD_BASELINE
from footfall.llm.tokens import read_tokenizer
from tests.llm.support import collect_by_doc_id, make_documents_df, make_text
from tests.support.tables import assert_same_rows, collect_rows

TOY_VOCABULARY = Vocabulary(
    {b"a": -1.0, b"b": -2.0, b"ab": -1.5, b" a": -2.5, b"bab": -3.0, b"aa": -0.5}
)


def enumerate_segmentations(data, vocabulary):
    """Yield every segmentation of ``data`` as a list of piece IDs."""
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in vocabulary.pieces:
            piece_id = vocabulary.pieces.index(data[:length])
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[length:], vocabulary)
            )


@pytest.mark.parametrize("count", [1, 200], ids=["arc_by_arc", "level_by_level"])
def test_lattice_marginalizes_over_all_segmentations(count):
    rng = random.Random(count)
    words = ["".join(rng.choices("aabé", k=rng.randint(1, 8))) for _ in range(count)]
    log_marginals = []
    expected_counts = np.zeros(len(TOY_VOCABULARY.pieces))
    for word in words:
        paths = list(enumerate_segmentations(f" {word}".encode(), TOY_VOCABULARY))
        path_probs = np.exp([TOY_VOCABULARY.prior[path].sum() for path in paths])
        log_marginals.append(math.log(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(expected_counts, path, 3 * posterior)
    lattice = Lattice.of(pa.array(words), TOY_VOCABULARY)
    assert lattice.log_marginals(TOY_VOCABULARY.prior) == pytest.approx(log_marginals)
    assert lattice.expected_uses(
        TOY_VOCABULARY.prior, np.full(count, 3)
    ) == pytest.approx(expected_counts)


def test_score_without_adaptation_uses_only_vocabulary_prior(spark):
    vocabulary = Vocabulary.from_sentencepiece(
        read_tokenizer(None, "piece_bpe_32k.model")
    )
    eos_prob = 1 / (PRIOR_PSEUDO_COUNT + 1)
    log_probs = vocabulary.prior + math.log(1 - eos_prob)
    expected = math.log10(eos_prob) + sum(
        math.log10(
            sum(
                math.exp(log_probs[path].sum())
                for path in enumerate_segmentations(word, vocabulary)
            )
        )
        for word in (b" the", b" cat", b" the")
    )
    [row] = collect_rows(
        score_documents(
            make_documents_df(spark, ["The  cat\tthe\n"]), adaptation_steps=0
        )
    )
    assert row["score"] == pytest.approx(expected)


def test_edge_case_scores_match_for_broadcast_and_joined_words(spark):
    rows = [
        (1, "A b É é a\u00a0b"),
        (2, None),
        (3, ""),
        (4, "b new"),
        (4, "b new"),
        (None, "b"),
    ]
    rows += [(5, "ab" * 30_000), (6, make_text(1, 50_000))]
    docs_df = make_documents_df(spark, rows)
    is_training = F.col("doc_id") < 3
    join_only, with_broadcast = (
        collect_by_doc_id(score_documents(docs_df, is_training, 1, common_words=n))
        for n in (0, 500)
    )
    assert join_only == {
        doc_id: pytest.approx(row) for doc_id, row in with_broadcast.items()
    }
    counts = {
        doc_id: (row["n_tokens"], row["n_known"])
        for doc_id, row in with_broadcast.items()
    }
    assert counts == {
        1: (6, 6),
        2: (1, 1),
        3: (1, 1),
        4: (3, 2),
        5: (2, 1),
        6: (50_001, 1),
    }
    # The training data has five words that occur once each, plus two end-of-document tokens.
    assert with_broadcast[4]["train_tokens"] == 7
    assert with_broadcast[4]["base_score"] == pytest.approx(
        math.log10(1.1 * 0.1 * 2.1 / 7.7**3)
    )
    assert all(-math.inf < row["score"] < 0 for row in with_broadcast.values())


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = collect_rows(
        score_documents(
            make_documents_df(spark, ["word"]), F.lit(None).cast("boolean"), 1
        )
    )
    assert (
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (
        0,
        0,
        0,
    ) and row["score"] < 0
    assert (
        score_documents(make_documents_df(spark, []), adaptation_steps=1).collect()
        == []
    )


def test_query_matches_sql_baseline_and_adaptation_improves_held_out_scores(
    spark, sample_dir
):
    adapted_df = lattice_likelihoods(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(WORD_BASELINE)).to_pylist()
    assert_same_rows(adapted_df.drop("score"), expected)

    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    unadapted = collect_by_doc_id(score_documents(docs_df, adaptation_steps=0))
    held_out = collect_rows(adapted_df.filter("held_out"))
    improved_counts = Counter(
        row["score"] > unadapted[row["doc_id"]]["score"] for row in held_out
    )
    assert improved_counts[True] >= 0.95 * len(held_out) > 0
