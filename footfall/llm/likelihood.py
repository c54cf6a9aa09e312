"""Document likelihoods, marginalised over all segmentations into subword pieces.

A text is lower-cased (ASCII only), split into words on ASCII whitespace, and terminated with an
end-of-sequence (EOS) token. No piece spans two words, so the document's lattice is a chain of word
lattices, and its marginal probability is their product. Each distinct word's marginal is therefore
computed only once, in a distributed table of all words.

The pieces come from an existing vocabulary. Their scores initialise the model, and a few steps of
expectation maximisation (EM) over the training words adapt them to the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import to_list_array, counts_to_parent_indices
from footfall.llm.frames import (
    MEGABYTE,
    Batches,
    Columns,
    map_batches,
    map_chunks,
    deduplicate_by_id,
    iter_chunks,
    select_texts,
)
from footfall.llm.lattice import Lattice, Vocabulary
from footfall.llm.tokens import read_tokenizer
from footfall.operators.keys import salted_join
from footfall.session import get_shuffle_partitions
from footfall.tables.scratch import scratch_tables, materialize

# Additive smoothing constant for the word-level baseline.
SMOOTHING = 0.1
# Strength of the vocabulary's prior, as an equivalent number of observed pieces.
PRIOR_PSEUDO_COUNT = 1000

_MAX_COMMON_WORD_LENGTH = 64
_LATTICE_BYTES = MEGABYTE // 2
_METRIC_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    adaptation_steps: int = 2,
    vocabulary_path: str | None = None,
    common_words: int = 250_000,
) -> DataFrame:
    """Return each document's log10 probability ``score`` and a word-level baseline score.

    The model is trained on the rows where ``training`` is true, by default all rows. With zero
    ``adaptation_steps``, the vocabulary's scores are used unchanged. The vocabulary is a
    SentencePiece model, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    ``n_tokens`` counts the words plus EOS, ``n_known`` those seen in training, and
    ``train_tokens`` all training tokens. ``base_score`` is the log10 probability under the smoothed
    training frequencies. A null or empty text consists of EOS only. Without training rows, no token
    is known and the vocabulary's scores are unchanged. Rows with a null id are dropped, and the
    rest are deduplicated by id, keeping the maximum text.

    The ``common_words`` most frequent words are broadcast and the rest are joined, which avoids
    hot keys. This setting affects performance but not the result.
    """
    sc = docs.sparkSession.sparkContext
    model = read_tokenizer(vocabulary_path, "piece_bpe_32k.model")
    vocabulary = sc.broadcast(Vocabulary.from_sentencepiece(model))
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = select_texts(deduplicate_by_id(docs), is_training.alias("training"))
    with scratch_tables(docs.sparkSession, "likelihood") as scratch:
        word_counts = scratch.table(count_words(texts))
        train_counts = word_counts.filter(F.col("trained") > 0)
        n_train_docs = texts.filter("training").count()
        n_words, n_distinct = (
            train_counts.agg(F.sum("trained"), F.count("*")).fillna(0).first()
        )
        n_train_tokens = n_words + n_train_docs
        vocab_size = n_distinct + (n_train_docs > 0)

        def compute_baseline(count: Column) -> Column:
            return F.log10(
                (count + SMOOTHING) / (n_train_tokens + SMOOTHING * (vocab_size + 1))
            )

        weights, eos_weight = _fit_weights(
            train_counts, n_train_docs, vocabulary, adaptation_steps
        )
        lexicon = scratch.table(
            _with_marginals(word_counts, vocabulary, weights).withColumns(
                {
                    "n_known": F.sign("trained"),
                    "base_score": compute_baseline(F.col("trained")),
                }
            )
        )
        partial_sums = scratch.table(_score_common_words(texts, lexicon, common_words))
        return materialize(
            _add_rare_word_scores(partial_sums, lexicon).select(
                "doc_id",
                (F.col("n_words") + 1).alias("n_tokens"),
                (F.col("n_known") + int(n_train_docs > 0))
                .cast("long")
                .alias("n_known"),
                F.lit(n_train_tokens).cast("long").alias("train_tokens"),
                (F.col("base_score") + compute_baseline(F.lit(n_train_docs))).alias(
                    "base_score"
                ),
                (F.col("score") + eos_weight / math.log(10)).alias("score"),
            ),
            "likelihood",
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` across all rows (``used``) and in ``training`` rows (``trained``)."""
    schema = "word string, used long, trained long"
    partial_counts = map_chunks(texts, _count_batch_words, schema, budget=12 * MEGABYTE)
    return partial_counts.groupBy("word").agg(
        F.sum("used").alias("used"), F.sum("trained").alias("trained")
    )


def _fit_weights(
    train_counts: DataFrame, n_train_docs: int, vocabulary: Broadcast, steps: int
) -> tuple[np.ndarray, float]:
    """Fit the piece and EOS log-probabilities by EM. Together, the probabilities sum to one."""
    prior_counts = PRIOR_PSEUDO_COUNT * np.exp(vocabulary.value.prior)
    piece_counts, eos_count = prior_counts, 1
    for _ in range(steps):
        weights = np.log(piece_counts / (piece_counts.sum() + eos_count))
        e_step = partial(_compute_expected_piece_counts, vocabulary, weights)
        expected_counts = map_batches(
            _repartition_words(train_counts), e_step, "piece int, uses double"
        )
        totals = (
            expected_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = prior_counts.copy()
        eos_count = n_train_docs + 1
        piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
    total = piece_counts.sum() + eos_count
    return np.log(piece_counts / total), math.log(eos_count / total)


def _with_marginals(
    word_counts: DataFrame, vocabulary: Broadcast, weights: np.ndarray
) -> DataFrame:
    def score_batch(rows: pa.RecordBatch) -> Columns:
        marginals = Lattice.of(rows["word"], vocabulary.value).log_marginals(weights)
        return {
            **dict(zip(rows.schema.names, rows.columns)),
            "score": marginals / math.log(10),
        }

    schema = "word string, used long, trained long, score double"
    return map_chunks(
        _repartition_words(word_counts), score_batch, schema, "word", _LATTICE_BYTES
    )


def _repartition_words(words: DataFrame) -> DataFrame:
    """Repartition by word: the data is small but CPU-heavy, so file splits give too few tasks."""
    return words.repartition(get_shuffle_partitions(words.sparkSession), "word")


def _score_common_words(
    texts: DataFrame, lexicon: DataFrame, common_words: int
) -> DataFrame:
    """Return each document's ``n_words``, metric sums over common words, and ``rare`` words."""
    short_words = lexicon.filter(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    # Use a histogram of word counts to find the lowest frequency cutoff that fits the limit.
    histogram = (
        short_words.groupBy("used")
        .count()
        .orderBy(F.desc("used"))
        .limit(common_words)
        .toArrow()
    )
    cutoffs = histogram["used"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= common_words
    ]
    is_frequent = F.col("used") >= int(cutoffs[-1]) if len(cutoffs) else F.lit(False)
    lookup_table = (
        short_words.filter(is_frequent)
        .select("word", *_METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    common = texts.sparkSession.sparkContext.broadcast(lookup_table)
    metric_fields = ", ".join(f"{name} double" for name in _METRIC_COLUMNS)
    schema = f"doc_id long, n_words long, {metric_fields}, rare array<string>"
    return map_chunks(
        texts, partial(_sum_common_words, common), schema, budget=8 * MEGABYTE
    )


def _add_rare_word_scores(partial_sums: DataFrame, lexicon: DataFrame) -> DataFrame:
    rare_words = partial_sums.select("doc_id", F.explode("rare").alias("word"))
    # Long words are never broadcast, however frequent, so salt their join to avoid skew.
    is_long = F.octet_length("word") > _MAX_COMMON_WORD_LENGTH
    joined = (
        rare_words.filter(~is_long)
        .join(lexicon, "word")
        .unionByName(
            salted_join(
                rare_words.filter(is_long),
                lexicon.filter(is_long),
                ["word"],
                ["doc_id"],
            )
        )
    )
    return (
        partial_sums.drop("rare")
        .unionByName(
            joined.select("doc_id", *_METRIC_COLUMNS), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(*[F.sum(name).alias(name) for name in ("n_words", *_METRIC_COLUMNS)])
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, and each occurrence's dictionary index and source row index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_nonempty).dictionary_encode()
    row_indices = counts_to_parent_indices(word_lists.value_lengths().to_numpy())[
        is_nonempty
    ]
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices


def _count_batch_words(rows: pa.RecordBatch) -> Columns:
    distinct_words, word_ids, row_indices = _split_words(rows["text"])
    is_training = rows["training"].to_numpy(zero_copy_only=False)
    return {
        "word": distinct_words,
        "used": np.bincount(word_ids, minlength=len(distinct_words)),
        "trained": np.bincount(
            word_ids[is_training[row_indices]], minlength=len(distinct_words)
        ),
    }


def _compute_expected_piece_counts(
    vocabulary: Broadcast, weights: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    piece_counts = np.zeros(len(weights))
    for rows in iter_chunks(batches, "word", _LATTICE_BYTES):
        piece_counts += Lattice.of(rows["word"], vocabulary.value).expected_uses(
            weights, rows["trained"].to_numpy()
        )
    yield {
        "piece": np.flatnonzero(piece_counts),
        "uses": piece_counts[piece_counts > 0],
    }


def _sum_common_words(common: Broadcast, rows: pa.RecordBatch) -> Columns:
    distinct_words, word_ids, row_indices = _split_words(rows["text"])
    lookup_indices = (
        pc.index_in(distinct_words, common.value["word"])
        .fill_null(-1)
        .to_numpy()[word_ids]
    )
    is_rare = lookup_indices < 0
    sums = {
        name: np.bincount(
            row_indices,
            np.append(common.value[name].to_numpy(), 0)[lookup_indices],
            len(rows),
        )
        for name in _METRIC_COLUMNS
    }
    return {
        "doc_id": rows["doc_id"],
        "n_words": np.bincount(row_indices, minlength=len(rows)),
        "rare": to_list_array(
            distinct_words.take(word_ids[is_rare]),
            np.bincount(row_indices[is_rare], minlength=len(rows)),
        ),
        **sums,
    }
