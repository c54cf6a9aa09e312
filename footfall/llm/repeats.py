"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes within one document. A byte is repeated if a
window that covers it also occurs at another position (Lee et al., "Deduplicating Training Data
Makes Language Models Better", 2022). Sorting all suffixes would shuffle each byte hundreds of
times, so each sampled suffix represents many windows, without missing any matches:

1. Each window selects a *pivot* among its first ``reach`` positions, based only on their content
   (a minimizer). Equal windows select the same offset, and adjacent windows usually share a pivot.
   The suffix at a pivot starts with a prefix, its *lead*, that lies inside all of its windows.
2. Suffixes with a unique lead are dropped before any text is shuffled. The rest are shuffled with
   their *context*: the bytes covered by all of their windows.
3. Suffixes are range-partitioned by lead using sampled boundaries. Each bucket is sorted with
   multikey quicksort, forwards and backwards from the pivot. Two windows are equal if they have the
   same pivot offset and a long enough common prefix (LCP) in both directions. Matches are always
   verified on bytes, never on hashes.
4. A frequent lead spans many buckets, so the suffixes at both ends of a bucket must be compared
   across the boundary. Their windows are deduplicated and go through step 3 again, with a shorter
   reach and therefore a longer lead, until the lead is the whole window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.columns import let, evaluate_once, quoted
from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    concat_ranges,
    is_run_start,
    find_runs,
)
from footfall.llm.frames import (
    MEGABYTE,
    Batches,
    Columns,
    filter_by_ids,
    map_batches,
    map_chunks,
    deduplicate_by_id,
)
from footfall.llm.multikey import Substrings, read_uint64_windows
from footfall.operators.keys import broadcast_if_small, with_group_totals
from footfall.session import get_shuffle_partitions
from footfall.tables.scratch import ScratchSpace, scratch_tables, materialize

BUCKET_BYTES = 24 * MEGABYTE

_RANGE_REDUCTION_FACTOR = 16
# Contexts are extracted from long texts one segment at a time.
_SEGMENT_BYTES = 1 << 16
_ROWS_PER_BATCH = 2000
_SAMPLED_SUFFIX_SCHEMA = (
    "doc_id long, start int, length int, back int, chain_end int, lead long"
)
# Rows with a null context are repeated spans. The rest are suffixes at a bucket boundary.
_SORTED_SUFFIX_SCHEMA = "doc_id long, start int, length int, back int, context binary"


@dataclass(frozen=True)
class _Shape:
    """Window dimensions: ``width`` bytes, with the pivot in the first ``reach`` positions."""

    width: int
    reach: int

    @property
    def lead(self) -> int:
        return self.width - self.reach + 1

    def narrowed(self) -> "_Shape":
        return _Shape(self.width, math.ceil(self.reach / _RANGE_REDUCTION_FACTOR))


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for each maximal run of repeated UTF-8 bytes.

    Offsets are zero-based. Every occurrence is reported, including the first and those that overlap
    or are in the same document. Matches never cross document boundaries. Null, empty and short
    texts have no spans. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest text. ``bucket_bytes`` limits task memory and does not affect the result.
    """
    return _compute_spans(deduplicate_by_id(docs), min_bytes, bucket_bytes)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Return each document's ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    Spans are removed at byte offsets, so ``kept`` is binary. See :func:`find_repeated_spans` for
    the matching rules.

    A repeated passage can have many words and still be shorter than ``min_bytes``. If ``min_words``
    is set, a ``passages`` column lists repeated runs with at least that many words, removed or not.
    """
    text_bytes = _to_binary(F.col("row.text"))

    def filter_by_word_count(data: Column) -> Column:
        return F.filter(
            "passages", lambda span: _count_span_words(data, span) >= min_words
        )

    widths, extra_columns = {"spans": min_bytes}, []
    if min_words is not None:
        widths["passages"] = _min_bytes_for_words(min_words)
        extra_columns.append(
            evaluate_once(let(text_bytes, filter_by_word_count)).alias("passages")
        )
    return _with_spans(
        deduplicate_by_id(docs.select("doc_id", "text")), **widths
    ).select(
        "doc_id",
        F.length(text_bytes).cast("long").alias("n_bytes"),
        "spans",
        let(text_bytes, lambda data: _remove_spans(data, F.col("spans")))
        .cast("binary")
        .alias("kept"),
        *extra_columns,
    )


def strip_repeats_from_text(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns of ``docs``.

    If ``min_words`` is set, shorter spans with at least that many words are also removed. The
    search then covers the shortest possible such span: one-byte words separated by single spaces.

    Partially covered characters are removed too, so the text stays valid UTF-8. Documents reduced
    to nothing but whitespace are dropped. Texts without spans, including nulls, are unchanged. See
    :func:`find_repeated_spans` for the matching rules.
    """
    min_width = (
        min_bytes
        if min_words is None
        else min(min_bytes, _min_bytes_for_words(min_words))
    )
    text_bytes = _to_binary(F.col("row.text"))

    def filter_long_spans(data: Column) -> Column:
        def is_long(span: Column) -> Column:
            has_min_words = _count_span_words(data, span) >= F.lit(min_words)
            return (span.end - span.start >= min_bytes) | has_min_words

        return F.filter("spans", is_long)

    has_no_spans = F.size("spans") == 0
    stripped_text = let(
        text_bytes, lambda data: _remove_spans(data, _align_spans_to_utf8(data))
    )
    stripped_df = (
        _with_spans(deduplicate_by_id(docs), spans=min_width)
        .withColumn("spans", evaluate_once(let(text_bytes, filter_long_spans)))
        .withColumn(
            "text",
            evaluate_once(
                F.when(has_no_spans, F.col("row.text")).otherwise(stripped_text)
            ),
        )
    )
    filtered_df = stripped_df.filter(has_no_spans | F.col("text").rlike(r"\S"))
    columns = [
        "text" if name == "text" else f"row.{quoted(name)}" for name in docs.columns
    ]
    return filtered_df.select(*columns)


def _with_spans(docs: DataFrame, **widths: int) -> DataFrame:
    """Return ``doc_id``, the input ``row`` as a struct, and a sorted span array per named width."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    df = docs.select("doc_id", F.struct(*map(quoted, docs.columns)).alias("row"))
    for name, width in widths.items():
        spans = _compute_spans(docs, width, BUCKET_BYTES)
        spans_by_doc = broadcast_if_small(
            spans.groupBy("doc_id").agg(sorted_spans.alias(name)), spans.count()
        )
        df = df.join(spans_by_doc, "doc_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    return df


def _min_bytes_for_words(num_words: int) -> int:
    """Return the byte length of ``num_words`` one-byte words separated by single spaces."""
    return 2 * num_words - 1


def _count_span_words(data: Column, span: Column) -> Column:
    passage = F.substring(data, span.start + 1, span.end - span.start).cast("string")
    return F.regexp_count(passage, F.lit(r"\S+"))


def _to_binary(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside ``spans`` into a string, without UTF-8 validation."""
    gaps = F.zip_with(
        F.array_prepend(spans.end, 0),
        F.array_append(spans.start, F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _align_spans_to_utf8(data: Column) -> Column:
    """Expand each span in the ``spans`` column to UTF-8 character boundaries."""

    def is_char_boundary(offset: Column) -> Column:
        is_continuation = F.substring(data, offset + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        return (offset >= 0) & ~is_continuation

    def align(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        return F.coalesce(
            *[F.when(is_char_boundary(offset), offset) for offset in candidates],
            position,
        )

    return F.transform(
        "spans",
        lambda s: F.struct(
            align(s.start, -1).alias("start"), align(s.end, 1).alias("end")
        ),
    )


def _compute_spans(docs: DataFrame, min_bytes: int, bucket_bytes: int) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    # A longer reach samples fewer suffixes, but its shorter leads match by chance more often.
    shape = _Shape(min_bytes, math.ceil(0.64 * min_bytes))
    texts = docs.select(
        F.col("doc_id").cast("long"), _to_binary(F.col("text")).alias("text")
    )
    with scratch_tables(docs.sparkSession, "repeats") as scratch:
        sampled = scratch.table(
            map_chunks(texts, partial(_sample_suffixes, shape), _SAMPLED_SUFFIX_SCHEMA)
        )
        chains = sampled.filter(F.col("chain_end") > 0)
        span_dfs = [
            chains.select("doc_id", "start", F.col("chain_end") - F.col("start"))
        ]
        suffixes, total_bytes = _with_contexts(texts, sampled, scratch)
        span_dfs += _find_spans_by_range(
            suffixes, total_bytes, shape, bucket_bytes, scratch
        )
        spans = reduce(DataFrame.union, span_dfs).toDF("doc_id", "start", "length")
        return materialize(_merge_spans(spans), "repeated-spans")


def _with_contexts(
    texts: DataFrame, sampled: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the suffixes with a non-unique lead, contexts added, and the total context bytes."""
    candidates = with_group_totals(
        sampled.drop("chain_end"),
        ["lead"],
        [F.count("*").alias("occurrences")],
        spread_by=["doc_id", "start"],
        having=F.col("occurrences") > 1,
    )
    segments = scratch.table(
        candidates.groupBy(
            "doc_id", F.floor(F.col("start") / _SEGMENT_BYTES).alias("stretch")
        ).agg(
            F.collect_list(F.struct("start", "length", "back")).alias("suffixes"),
            F.sum("length").alias("length"),
        )
    )

    def add_contexts(text: Column) -> Column:
        return F.transform(
            "suffixes",
            lambda s: s.withField(
                "context", F.substring(text, s.start + 1, s["length"])
            ),
        )

    # Extract contexts before exploding, to avoid copying a long text into every suffix row.
    exploded = F.inline(let(F.col("text"), add_contexts))
    suffixes = (
        filter_by_ids(texts, segments)
        .join(segments, "doc_id")
        .select("doc_id", exploded)
    )
    return suffixes, _sum_lengths(segments)


def _find_spans_by_range(
    suffixes: DataFrame,
    total_bytes: int,
    shape: _Shape,
    bucket_bytes: int,
    scratch: ScratchSpace,
) -> list[DataFrame]:
    """Return DataFrames of spans that cover exactly the repeated windows of ``suffixes``."""
    if not total_bytes:
        return []
    min_partitions = min(
        get_shuffle_partitions(suffixes.sparkSession), math.ceil(total_bytes / MEGABYTE)
    )
    lead = F.substring("context", F.col("back") + 1, shape.lead)
    buckets = suffixes.repartitionByRange(
        max(min_partitions, math.ceil(total_bytes / bucket_bytes)),
        lead,
        "doc_id",
        "start",
    )
    results = scratch.table(
        map_batches(buckets, partial(_sort_bucket, shape), _SORTED_SUFFIX_SCHEMA)
    )
    spans = results.filter(F.col("context").isNull()).select(
        "doc_id", "start", "length"
    )
    boundary_df = results.filter(F.col("context").isNotNull())
    if shape.reach > 1:
        next_shape = shape.narrowed()
        return [
            spans,
            *_find_spans_by_range(
                boundary_df,
                _sum_lengths(boundary_df),
                next_shape,
                bucket_bytes,
                scratch,
            ),
        ]
    # Base case: only the first and last window of each bucket remain.
    counted_df = boundary_df.withColumn(
        "copies", F.count("*").over(Window.partitionBy("context"))
    )
    return [
        spans,
        counted_df.filter(F.col("copies") > 1).select("doc_id", "start", "length"),
    ]


def _sum_lengths(rows: DataFrame) -> int:
    return rows.agg(F.sum("length")).first()[0] or 0


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _sample_suffixes(shape: _Shape, rows: pa.RecordBatch) -> Columns:
    """Return one row per pivot: its context range, offset in it (``back``) and lead hash.

    Periodic text would produce one pivot per period, so a chain of equal, overlapping contexts is
    collapsed to its first row. All bytes up to that row's ``chain_end`` are known to be repeated.
    """
    data, offsets = get_bytes_and_offsets(rows["text"])
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - shape.width + 1, 0)
    )
    ngram_size = min(8, shape.lead)
    ngrams = read_uint64_windows(data).astype(np.uint64) >> np.uint64(
        64 - 8 * ngram_size
    )
    minimizers = _find_minimizers(ngrams, shape.reach)[window_starts]
    run_starts, counts = find_runs(minimizers)
    starts = window_starts[run_starts]
    pivots = minimizers[run_starts]
    lengths = counts + shape.width - 1
    pivot_offsets = pivots - starts
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    lead_hashes = np.zeros(len(pivots), np.uint64)
    for offset in [
        *range(0, shape.lead - ngram_size, ngram_size),
        shape.lead - ngram_size,
    ]:
        lead_hashes = mix64(lead_hashes ^ ngrams[pivots + offset])

    is_chain_start = (
        is_run_start(lead_hashes)
        | is_run_start(doc_indices)
        | is_run_start(lengths)
        | is_run_start(pivot_offsets)
    )
    candidates = np.flatnonzero(~is_chain_start)
    lcp = Substrings(data, starts, lengths).common_prefixes(candidates - 1, candidates)
    is_chain_start[candidates] = lcp < lengths[candidates]
    chain_starts, chain_sizes = find_runs(np.cumsum(is_chain_start))
    starts = starts - offsets[doc_indices]
    return {
        "doc_id": rows["doc_id"].to_numpy()[doc_indices[chain_starts]],
        "start": starts[chain_starts],
        "length": lengths[chain_starts],
        "back": pivot_offsets[chain_starts],
        "chain_end": np.where(
            chain_sizes > 1, (starts + lengths)[chain_starts + chain_sizes - 1], 0
        ),
        "lead": lead_hashes[chain_starts].view(np.int64),
    }


def _find_minimizers(ngrams: np.ndarray, reach: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window of size ``reach``."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = (ngrams ^ GOLDEN_GAMMA) * GOLDEN_GAMMA & ~index_mask | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 1
    while covered < reach:
        shift = min(covered, reach - covered)
        keys = np.minimum(keys[:-shift], keys[shift:])
        covered = covered + shift
    return (keys & index_mask).view(np.int64)


def _sort_bucket(shape: _Shape, batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        rows = pa.concat_batches(batches)
        del batches
        bucket = _SuffixBucket(rows, shape)
        yield bucket.spans()
        yield from bucket.ends()


class _SuffixBucket:
    """Sorts the suffixes of one range partition and identifies their duplicate windows."""

    def __init__(self, rows: pa.RecordBatch, shape: _Shape):
        self._data, offsets = get_bytes_and_offsets(rows["context"])
        bytes_before = rows["back"].to_numpy().astype(np.int64)
        pivots = offsets[:-1] + bytes_before
        bytes_after = np.diff(offsets) - bytes_before
        order, forward_lcp = Substrings(self._data, pivots, bytes_after).sort()
        self._shape, self._pivots = shape, pivots[order]
        self._ids = rows["doc_id"].to_numpy()[order]
        self._places = (rows["start"].to_numpy() + bytes_before)[order]
        self._compare(bytes_before[order], bytes_after[order], forward_lcp)

    def _compare(
        self, bytes_before: np.ndarray, bytes_after: np.ndarray, forward_lcp: np.ndarray
    ) -> None:
        """Group equal windows, separately for each distance from window start to pivot."""
        width = self._shape.width
        reach = self._shape.reach
        count = len(bytes_before)
        reversed_prefixes = Substrings(
            self._data[::-1], len(self._data) - self._pivots, bytes_before
        )
        order, backward_lcp = reversed_prefixes.sort()
        rank = np.argsort(order)
        lead_groups = np.cumsum(forward_lcp < self._shape.lead)
        is_boundary = (lead_groups == lead_groups[0]) | (lead_groups == lead_groups[-1])
        self._nearest, self._farthest = np.full(count, reach), np.full(count, -1)
        self._to_pass_on = []
        for distance in range(reach):
            suffixes = np.flatnonzero(
                (bytes_before >= distance) & (bytes_after >= width - distance)
            )
            forward_groups = np.cumsum(forward_lcp < width - distance)[suffixes]
            backward_groups = np.cumsum(backward_lcp < distance)[rank[suffixes]]
            window_keys = forward_groups * (count + 1) + backward_groups
            key_order = np.argsort(window_keys, kind="stable")
            suffixes, (run_starts, run_lengths) = suffixes[key_order], find_runs(
                window_keys[key_order]
            )
            repeated = suffixes[np.repeat(run_lengths > 1, run_lengths)]
            self._nearest[repeated] = np.minimum(self._nearest[repeated], distance)
            self._farthest[repeated] = distance
            representatives = suffixes[run_starts].astype(np.int32)
            self._to_pass_on.append(representatives[is_boundary[representatives]])

    def spans(self) -> Columns:
        """Return one span per suffix covering its repeated windows, which overlap at the pivot."""
        has_repeat = self._farthest >= 0
        nulls = pa.nulls(np.count_nonzero(has_repeat))
        return {
            "doc_id": self._ids[has_repeat],
            "start": (self._places - self._farthest)[has_repeat],
            "length": (self._farthest - self._nearest)[has_repeat] + self._shape.width,
            "back": nulls,
            "context": nulls,
        }

    def ends(self) -> Iterator[Columns]:
        """Yield the distinct windows of the first and last lead as suffixes of a shorter reach."""
        reach = self._shape.narrowed().reach
        for shift in range(0, self._shape.reach, reach):
            min_distance = np.full(len(self._ids), reach)
            max_distance = np.full(len(self._ids), -1)
            for distance, suffixes in enumerate(
                self._to_pass_on[shift : shift + reach]
            ):
                min_distance[suffixes] = np.minimum(min_distance[suffixes], distance)
                max_distance[suffixes] = distance
            boundary_indices = np.flatnonzero(max_distance >= 0)
            for batch_start in range(0, len(boundary_indices), _ROWS_PER_BATCH):
                batch_indices = boundary_indices[
                    batch_start : batch_start + _ROWS_PER_BATCH
                ]
                bytes_before = max_distance[batch_indices]
                starts = self._pivots[batch_indices] - shift - bytes_before
                lengths = bytes_before - min_distance[batch_indices] + self._shape.width
                yield {
                    "doc_id": self._ids[batch_indices],
                    "start": self._places[batch_indices] - shift - bytes_before,
                    "length": lengths,
                    "back": bytes_before,
                    "context": to_binary_array(
                        self._data[concat_ranges(starts, lengths)], lengths
                    ),
                }
