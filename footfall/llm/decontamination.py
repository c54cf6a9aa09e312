"""Detect training documents that contain benchmark items.

Retrieval and verification use the same word n-grams. Items are split into segments, and Spark
computes BM25 weights for their n-grams. Every passage of every document is then used to query an
index of those segments. A passage from a fragmented leak may share only one n-gram with a segment,
so the score threshold is the minimum n-gram weight, which ensures that no leak is missed. Each
candidate item is verified by measuring the verbatim overlap of its question and answer with the
surrounding text.

Documents are never shuffled. The index is broadcast, and a benchmark too large for one index is
split into shards, each requiring a separate pass over the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    iter_bounded_slices,
)
from footfall.llm.frames import (
    Columns,
    map_chunks,
    select_texts,
    sanitize_text,
    exclude_by_ids,
)
from footfall.llm.wand import BlockMaxIndex
from footfall.llm.words import LETTERS_AND_DIGITS, Words, hash_shingles
from footfall.operators.keys import null_safe_join, with_group_totals
from footfall.tables.scratch import scratch_tables, materialize

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_LEAK_SCHEMA = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double"
_QUERY_WORDS_PER_BATCH = 100_000


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and index settings for benchmark leak detection.

    A word of an item *overlaps* if it is in an n-gram of ``gram_words`` words that also occurs in
    the text. An item is leaked if the overlapping fraction of its question or answer reaches
    ``min_overlap`` and at least ``min_words`` words overlap in total. It is also leaked if the text
    contains ``excerpt_words`` consecutive words from it, regardless of the fraction. Each index
    shard holds about ``index_words`` words.
    """

    segment_words: int = 32
    passage_words: int = 96
    gram_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 8
    index_words: int = 500_000
    excerpt_words: int = 32

    def __post_init__(self):
        if self.passage_words <= self.segment_words or self.min_words < self.gram_words:
            raise ValueError(
                "A passage must exceed a segment, and min_words cover one run."
            )
        if self.excerpt_words < self.gram_words:
            raise ValueError("excerpt_words must cover one run.")


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer``, keeping its ``item_id``.

    The question ends at the last question mark that is followed by more words. If there is none,
    the text is split after half of its words.
    """
    words = F.regexp_extract_all(sanitize_text(), F.lit(r"\S+"), 0)
    items_df = benchmark_df.select("item_id", words.alias("words"))
    word_count = F.size("words")
    question_ends = F.transform(
        "words",
        lambda word, i: F.when(word.endswith("?") & (i + 1 < word_count), i + 1),
    )
    question_length = F.coalesce(
        F.array_max(question_ends), F.ceil(word_count / 2).cast("int")
    )
    return items_df.select(
        "item_id",
        F.array_join(F.slice("words", 1, question_length), " ").alias("question"),
        F.array_join(F.slice("words", question_length + 1, word_count), " ").alias(
            "answer"
        ),
    )


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and leaked item, with the max normalised ``bm25`` and overlaps.

    ``items_df`` has an integer ``item_id``, a ``question`` and an ``answer``. Matching ignores case
    and punctuation and treats null text as empty. Thresholds are inclusive. Items shorter than
    ``rules.min_words`` words could match by chance and are never reported. Documents or items that
    share an ID, including null, are aggregated together. If either input is empty, the result is
    empty.
    """
    texts_df = select_texts(docs_df)
    with scratch_tables(docs_df.sparkSession, "benchmark") as scratch:
        sanitized_df = items_df.select(
            F.col("item_id").cast("long"),
            sanitize_text("question"),
            sanitize_text("answer"),
        )
        keyed_df = sanitized_df.distinct().withColumns(
            {
                "text": F.concat_ws(" ", "question", "answer"),
                "item": F.xxhash64(*sanitized_df.columns),
            }
        )
        schema = (
            "item long, item_id long, asked long, words array<long>, grams array<long>"
        )
        has_min_words = F.size("words") >= rules.min_words
        hash_fn = partial(_hash_items, rules.gram_words)
        hashed_df = scratch.table(
            map_chunks(keyed_df, hash_fn, schema).filter(has_min_words)
        )
        terms_df = hashed_df.select("item", F.col("grams").alias("words"))
        postings_df = scratch.table(build_bm25_postings(terms_df, rules.segment_words))
        num_shards = math.ceil(
            (hashed_df.agg(F.sum(F.size("words"))).first()[0] or 0) / rules.index_words
        )
        leak_dfs = (
            [docs_df.sparkSession.createDataFrame([], _LEAK_SCHEMA)]
            if num_shards == 0
            else []
        )
        for shard in range(num_shards):
            in_shard = F.pmod("item", F.lit(num_shards)) == shard
            leak_dfs.append(
                _search_leaks(
                    texts_df,
                    hashed_df.filter(in_shard),
                    postings_df.filter(in_shard),
                    rules,
                )
            )
    metric_cols = ("bm25", "question_overlap", "answer_overlap")
    grouped_leaks = reduce(DataFrame.union, leak_dfs).groupBy("doc_id", "item_id")
    return grouped_leaks.agg(*[F.max(name).alias(name) for name in metric_cols])


def flag_leaks(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return a ``contaminated`` flag, leaked ``item_ids`` and overlaps for each row of ``docs_df``.

    Each overlap is the maximum across the leaked items, or 0 for a clean document. See
    :func:`find_leaks` for the matching rules.
    """
    overlap_cols = ("question_overlap", "answer_overlap")
    doc_leaks_df = (
        find_leaks(docs_df, items_df, rules)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("item_id")).alias("item_ids"),
            *[F.max(name).alias(name) for name in overlap_cols],
        )
    )
    return null_safe_join(
        docs_df.select("doc_id"), doc_leaks_df, ["doc_id"], "left"
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in overlap_cols],
    )


def decontaminate(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that leak an item or cannot be checked (null ID), preserving all columns."""
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    return exclude_by_ids(valid_df, find_leaks(valid_df, items_df, rules))


def build_bm25_postings(items_df: DataFrame, segment_words: int) -> DataFrame:
    """Build postings with ``item``, ``segment``, ``term`` and ``impact`` columns.

    Each item's ``words`` are split evenly into segments of at most ``segment_words``. ``impact`` is
    the BM25 weight, normalised to sum to 1 per segment.
    """
    word_count = F.size("words")
    sized_df = items_df.select(
        "item",
        "words",
        word_count.alias("size"),
        F.ceil(word_count / segment_words).alias("cuts"),
    )
    num_words, num_segments = (
        sized_df.agg(F.sum("size"), F.sum("cuts")).fillna(1).first()
    )
    terms_df = sized_df.select(
        "item", "size", "cuts", F.posexplode("words").alias("place", "term")
    )
    segment = F.floor(F.col("place") * F.col("cuts") / F.col("size")).alias("segment")
    term_stats_df = with_group_totals(
        terms_df.groupBy("item", segment, "term").agg(F.count("*").alias("uses")),
        ["term"],
        [F.count("*").alias("holders")],
        spread_by=["item", "segment"],
    )
    segment_window = Window.partitionBy("item", "segment")
    tf = F.col("uses")
    idf = F.log1p((num_segments - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative_length = F.sum("uses").over(segment_window) * num_segments / num_words
    weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    impact = (F.col("weight") / F.sum("weight").over(segment_window)).alias("impact")
    return term_stats_df.withColumn("weight", weight).select(
        "item", "segment", "term", impact
    )


def _hash_items(gram_words: int, rows: pa.RecordBatch) -> Columns:
    words = Words.of(rows["text"], LETTERS_AND_DIGITS)
    hashes = words.hashes()
    ngrams, ngram_counts = hash_shingles(hashes, words.counts, gram_words)
    return {
        "item": rows["item"],
        "item_id": rows["item_id"],
        "asked": Words.of(rows["question"], LETTERS_AND_DIGITS).counts,
        "words": to_list_array(hashes.view(np.int64), words.counts),
        "grams": to_list_array(ngrams.view(np.int64), ngram_counts),
    }


def _search_leaks(
    texts_df: DataFrame,
    items_df: DataFrame,
    postings_df: DataFrame,
    rules: LeakSettings,
) -> DataFrame:
    shard = texts_df.sparkSession.sparkContext.broadcast(
        _IndexShard(items_df.drop("grams").toArrow(), postings_df.toArrow(), rules)
    )
    leaks_df = materialize(
        map_chunks(texts_df, partial(_find_shard_leaks, shard), _LEAK_SCHEMA), "leaks"
    )
    shard.unpersist()
    return leaks_df


def _find_shard_leaks(shard: Broadcast, rows: pa.RecordBatch) -> Columns:
    return shard.value.leaks_in(rows)


class _IndexShard:
    """A shard of benchmark items with an inverted index over their segments."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakSettings):
        items = items.sort_by("item")
        words = items["words"].combine_chunks()
        self._rules = rules
        self._ids = items["item_id"].combine_chunks()
        self._asked = items["asked"].to_numpy()
        self._sizes = words.value_lengths().to_numpy()
        hashes = words.flatten().to_numpy().view(np.uint64)
        self._grams, counts = hash_shingles(hashes, self._sizes, rules.gram_words)
        self._grams_at = counts_to_offsets(counts)
        self._excerpts, counts = hash_shingles(hashes, self._sizes, rules.excerpt_words)
        self._excerpts_at = counts_to_offsets(counts)
        self._least_score = postings["impact"].to_numpy().min(initial=1.0)
        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        segment_keys, segment_indices = np.unique(
            item_indices << 32 | postings["segment"].to_numpy(), return_inverse=True
        )
        self._item_of = segment_keys >> 32
        self._index = BlockMaxIndex(
            postings["term"].to_numpy(), segment_indices, postings["impact"].to_numpy()
        )

    def leaks_in(self, rows: pa.RecordBatch) -> Columns:
        """Retrieve and verify candidate items for every passage in ``rows``."""
        words = Words.of(rows["text"], LETTERS_AND_DIGITS)
        hashes = words.hashes()
        doc_offsets = counts_to_offsets(words.counts)
        # Deduplicate candidates so each item is verified once per item-length block of a document.
        best_scores = defaultdict(float)
        ngrams, ngram_counts = hash_shingles(
            hashes, words.counts, self._rules.gram_words
        )
        for doc, start, item, score in self._retrieved(ngrams, ngram_counts):
            key = doc, item, start // self._sizes[item]
            best_scores[key] = max(best_scores[key], score)
        leaks = []
        for (doc, item, block), score in best_scores.items():
            item_length = self._sizes[item]
            doc_hashes = hashes[doc_offsets[doc] : doc_offsets[doc + 1]]
            context_start = max(block - 1, 0) * item_length
            context_end = (block + 2) * item_length
            if overlaps := self._verified(
                item,
                doc_hashes[context_start : context_end + self._rules.passage_words],
            ):
                leaks.append((doc, item, score, *overlaps))
        doc, item, score, question_overlap, answer_overlap = (
            np.array(leaks).reshape(-1, 5).T
        )
        return {
            "doc_id": rows["doc_id"].take(doc.astype(np.int64)),
            "item_id": self._ids.take(item.astype(np.int64)),
            "bm25": score,
            "question_overlap": question_overlap,
            "answer_overlap": answer_overlap,
        }

    def _retrieved(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, passage offset, item index, score) for each candidate match."""
        length = self._rules.passage_words
        overlap = self._rules.segment_words
        passage_counts = (
            np.ceil((counts - overlap) / (length - overlap)).astype(np.int64).clip(1)
        )
        doc = counts_to_parent_indices(passage_counts)
        offsets = concat_ranges(0, passage_counts) * (length - overlap)
        starts = counts_to_offsets(counts)[doc] + offsets
        sizes = np.minimum(counts[doc] - offsets, length)
        term_ids = self._index.term_numbers(hashes.view(np.int64))
        for batch in iter_bounded_slices(sizes + 1, _QUERY_WORDS_PER_BATCH):
            queries = counts_to_parent_indices(sizes[batch])
            terms = term_ids[concat_ranges(starts[batch], sizes[batch])]
            is_indexed = terms >= 0
            min_score = self._least_score
            passage, segment, score = self._index.search(
                queries[is_indexed], terms[is_indexed], min_score
            )
            yield from zip(
                doc[batch][passage],
                offsets[batch][passage],
                self._item_of[segment],
                score,
            )

    def _verified(self, item: int, context: np.ndarray) -> tuple[float, float] | None:
        """Return the item's question and answer overlaps with ``context``, or None if not leaked."""
        rules = self._rules
        item_ngrams = self._grams[self._grams_at[item] : self._grams_at[item + 1]]
        context_ngrams = np.sort(
            hash_shingles(context, np.array([len(context)]), rules.gram_words)[0]
        )
        is_match = (
            context_ngrams.take(
                np.searchsorted(context_ngrams, item_ngrams), mode="clip"
            )
            == item_ngrams
        )
        covered = np.convolve(is_match, np.ones(rules.gram_words, bool))
        parts = np.split(covered, [self._asked[item]])
        question_overlap, answer_overlap = (
            part.sum() / max(len(part), 1) for part in parts
        )
        is_leak = (
            covered.sum() >= rules.min_words
            and max(question_overlap, answer_overlap) >= rules.min_overlap
        )
        if not is_leak and covered.sum() >= rules.excerpt_words:
            item_excerpts = self._excerpts[
                self._excerpts_at[item] : self._excerpts_at[item + 1]
            ]
            context_excerpts = hash_shingles(
                context, np.array([len(context)]), rules.excerpt_words
            )[0]
            is_leak = np.isin(item_excerpts, context_excerpts).any()
        return (question_overlap, answer_overlap) if is_leak else None
