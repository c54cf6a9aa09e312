"""An edit-distance self-join that never materializes candidate pairs as rows.

1. Exact duplicates are removed, and each text is sketched for every length bucket (``grade``) in
   which it can have a match.
2. Each bucket is split into tiles. Each pair of tiles forms a *cell*, where all length-compatible
   pairs are screened. This is quadratic in the number of texts of similar length, so it runs in
   passes, each of which shuffles only a few replicas of a sketch.
3. Candidate texts are assigned to bounded-size blocks, with near duplicates in the same few. Blocks
   that share a candidate pair are joined, and the pair is verified by exact edit distance. The most
   similar pairs go first: they are the cheapest to accept, and usually connect the rest transitively.
"""

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from itertools import compress, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
    iter_bounded_slices,
)
from footfall.llm.banding import BLOCK_BYTES, merge_components
from footfall.llm.edit_distance import within_distances
from footfall.llm.edit_sketches import (
    NUM_SAMPLES,
    AlikePairs,
    find_candidate_pairs,
    compute_distance_lower_bound,
    get_length_buckets,
    gram_counts,
    get_max_match_lengths,
    compute_sketches,
)
from footfall.llm.frames import (
    MEGABYTE,
    Batches,
    Columns,
    filter_by_ids,
    map_batches,
    map_chunks,
    rebatch_by_key,
)
from footfall.operators.components import connected_components
from footfall.operators.keys import broadcast_if_small, salted_join, with_group_totals
from footfall.session import get_shuffle_partitions, create_local_df
from footfall.tables.scratch import ScratchSpace, scratch_tables, materialize

TILE_ROWS = 65_536

_MAX_REPLICAS_PER_PASS = 4
_BLOCK_ROWS = 512
_CHARACTERS_PER_VERIFICATION = MEGABYTE // 2
_SKETCH_SCHEMA = (
    "doc_id long, digest binary, length long, grade long, own boolean, sketch binary"
)
_BLOCK_CANDIDATE_SCHEMA = (
    "doc_id long, block long, partner long, others array<long>, equal array<short>"
)


def cluster_by_edit_distance(
    texts: DataFrame, max_edits: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster near-duplicate texts and return ``doc_id``, ``class_id`` and ``copy_of``.

    ``texts`` must have unique ids and no nulls. ``tile_rows`` affects performance, not the result.
    """
    with scratch_tables(texts.sparkSession, "edit-join") as scratch:
        sketches_df = scratch.table(
            map_chunks(texts, partial(_sketch_batch, max_edits), _SKETCH_SCHEMA)
        )
        digests_df = sketches_df.filter("own").select("doc_id", "digest")
        canonical_df = scratch.table(
            digests_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        distinct_df = scratch.table(
            filter_by_ids(sketches_df, canonical_df).drop("digest", "own")
        )
        blocks_df = scratch.table(
            _assign_blocks(_find_anchors(scratch, distinct_df, max_edits, tile_rows))
        )
        block_sketches_df = distinct_df.join(broadcast_if_small(blocks_df), "doc_id")
        candidates_df = _find_block_candidates(
            scratch, block_sketches_df, max_edits, tile_rows
        )
        candidate_texts_df = candidates_df.join(
            filter_by_ids(texts, blocks_df), "doc_id"
        )
        cells_df = _assign_cells(candidate_texts_df, F.lit(0), "block", "partner")
        edges_df = map_batches(
            cells_df, partial(_verify_cells, max_edits), "doc_id long, root long"
        )
        roots_df = connected_components(scratch.table(edges_df)).toDF("doc_id", "root")
        digest_clusters_df = canonical_df.join(roots_df, "doc_id", "left").select(
            "digest",
            F.coalesce("root", "doc_id").alias("class_id"),
            F.col("doc_id").alias("copy_of"),
        )
        clusters_df = salted_join(
            digests_df, scratch.table(digest_clusters_df), ["digest"], ["doc_id"]
        )
        return materialize(clusters_df.drop("digest"), "classes")


def _find_anchors(
    scratch: ScratchSpace, sketches_df: DataFrame, max_edits: float, tile_rows: int
) -> DataFrame:
    """Return each candidate text with its anchor: the minimum id among itself and its candidates."""
    schema = "doc_id long, length long, anchor long"
    anchors_df = _screen_in_passes(
        scratch,
        sketches_df,
        tile_rows,
        partial(_find_anchors_in_cells, max_edits),
        schema,
    )
    return anchors_df.groupBy("doc_id", "length").agg(F.min("anchor").alias("anchor"))


def _assign_blocks(anchors_df: DataFrame) -> DataFrame:
    """Hash-partition each anchor's texts into blocks with bounded row and character counts."""
    total_size = F.sum(F.greatest("length", F.lit(BLOCK_BYTES // _BLOCK_ROWS)))
    num_blocks = F.ceil(total_size / BLOCK_BYTES).alias("blocks")
    block_id = F.xxhash64("anchor", F.pmod(F.hash("doc_id"), F.col("blocks"))).alias(
        "block"
    )
    return with_group_totals(anchors_df, ["anchor"], [num_blocks], ["doc_id"]).select(
        "doc_id", block_id
    )


def _find_block_candidates(
    scratch: ScratchSpace, sketches_df: DataFrame, max_edits: float, tile_rows: int
) -> DataFrame:
    """Return the longer candidates (``others``) to verify for each text and ``partner`` block."""
    candidates_df = _screen_in_passes(
        scratch,
        sketches_df,
        tile_rows,
        partial(_find_block_candidates_in_cells, max_edits),
        _BLOCK_CANDIDATE_SCHEMA,
    )
    collected = F.collect_list(F.struct("others", "equal"))
    agg_exprs = [F.flatten(collected[name]).alias(name) for name in ("others", "equal")]
    return scratch.table(
        candidates_df.groupBy("doc_id", "block", "partner").agg(*agg_exprs)
    )


def _screen_in_passes(
    scratch: ScratchSpace,
    sketches_df: DataFrame,
    tile_rows: int,
    screen_func: Callable[[Batches], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``screen_func`` to all cells. Each pass frees its shuffle data before the next starts."""
    passes = _iter_passes(sketches_df, tile_rows)
    results = [
        scratch.table(map_batches(cells_df, screen_func, schema)) for cells_df in passes
    ]
    return reduce(DataFrame.union, results)


def _iter_passes(sketches_df: DataFrame, tile_rows: int) -> Iterator[DataFrame]:
    """Yield each cell once, in passes with at most :data:`_MAX_REPLICAS_PER_PASS` replicas per row."""
    tile_counts = (
        sketches_df.groupBy("grade").agg(F.ceil(F.count("*") / tile_rows)).collect()
    )
    num_passes = math.ceil(
        max((num_tiles for _, num_tiles in tile_counts), default=1)
        / _MAX_REPLICAS_PER_PASS
    )
    tile_counts_df = create_local_df(
        sketches_df.sparkSession, tile_counts, "grade long, tiles long"
    )
    replicated_df = (
        sketches_df.join(F.broadcast(tile_counts_df), "grade")
        .withColumn("tile", F.pmod(F.hash("doc_id"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .drop("tiles")
    )
    for pass_idx in range(num_passes):
        pass_df = replicated_df.filter(
            (F.col("tile") + F.col("other")) % num_passes == pass_idx
        )
        yield _assign_cells(
            pass_df, F.col("grade"), "tile", "other", "length", "doc_id"
        )


def _assign_cells(
    rows: DataFrame, scope: Column, own: str, other: str, *order: str
) -> DataFrame:
    """Repartition and sort by cell, a hash of ``scope`` and the unordered pair ``own``, ``other``."""
    return (
        rows.withColumn(
            "cell", F.xxhash64(scope, F.least(own, other), F.greatest(own, other))
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), "cell")
        .sortWithinPartitions("cell", *order)
    )


def _sketch_batch(max_edits: float, rows: pa.RecordBatch) -> Columns:
    texts = rows["text"]
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    own_buckets = get_length_buckets(lengths)
    bucket_counts = (
        get_length_buckets(get_max_match_lengths(lengths, max_edits)) - own_buckets + 1
    )
    row_idx = counts_to_parent_indices(bucket_counts)
    buckets = concat_ranges(own_buckets, bucket_counts)
    sketches = np.empty((len(row_idx), NUM_SAMPLES), np.uint8)
    for bucket in np.unique(buckets).tolist():
        in_bucket = buckets == bucket
        sketches[in_bucket] = compute_sketches(
            texts.take(row_idx[in_bucket]).to_pylist(), bucket
        )
    digests = [xxhash.xxh3_128_digest(text.as_buffer()) for text in texts]
    return {
        "doc_id": rows["doc_id"].take(row_idx),
        "digest": pa.array(digests).take(row_idx),
        "length": lengths[row_idx],
        "grade": buckets,
        "own": buckets == own_buckets[row_idx],
        "sketch": to_binary_array(sketches, np.full(len(row_idx), NUM_SAMPLES)),
    }


def _candidates(
    max_edits: float, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, Iterator[AlikePairs]]]:
    """Yield each cell with an iterator over its candidate pairs, in bounded-size chunks."""

    def iter_pairs(cell: pa.RecordBatch) -> Iterator[AlikePairs]:
        sketches = get_bytes_and_offsets(cell["sketch"])[0].reshape(-1, NUM_SAMPLES)
        lengths = cell["length"].to_numpy()
        tiles = cell["tile"].to_numpy()
        bucket, *tile_pair = (
            cell[name][0].as_py() for name in ("grade", "tile", "other")
        )
        for ordered_tiles in set(permutations(tile_pair)):
            shorter_rows, longer_rows = (
                np.flatnonzero(tiles == tile) for tile in ordered_tiles
            )
            yield from find_candidate_pairs(
                sketches, lengths, shorter_rows, longer_rows, bucket, max_edits
            )

    for batch in rebatch_by_key(batches, "cell"):
        for start, size in zip(*find_runs(batch["cell"].to_numpy())):
            cell = batch[start : start + size]
            yield cell, iter_pairs(cell)


def _find_anchors_in_cells(max_edits: float, batches: Batches) -> Iterator[Columns]:
    for cell, pairs in _candidates(max_edits, batches):
        ids = cell["doc_id"].to_numpy()
        lengths = cell["length"].to_numpy()
        anchors = ids.copy()
        is_candidate = np.zeros(len(ids), bool)
        for left, right, _ in pairs:
            is_candidate[left] = is_candidate[right] = True
            np.minimum.at(anchors, left, ids[right])
            np.minimum.at(anchors, right, ids[left])
        yield {
            "doc_id": ids[is_candidate],
            "length": lengths[is_candidate],
            "anchor": anchors[is_candidate],
        }


def _find_block_candidates_in_cells(
    max_edits: float, batches: Batches
) -> Iterator[Columns]:
    def build_columns(
        keys: np.ndarray,
        candidate_ids: np.ndarray,
        match_counts: np.ndarray,
        counts: np.ndarray,
    ) -> Columns:
        row_idx, partner_idx = np.divmod(keys, len(blocks))
        return {
            "doc_id": ids[row_idx],
            "block": blocks[block_idx[row_idx]],
            "partner": blocks[partner_idx],
            "others": to_list_array(candidate_ids, counts),
            "equal": to_list_array(match_counts, counts),
        }

    for cell, pairs in _candidates(max_edits, batches):
        ids, right_keys = cell["doc_id"].to_numpy(), np.empty(0, np.int64)
        blocks, block_idx = np.unique(cell["block"].to_numpy(), return_inverse=True)
        for left, right, match_counts in pairs:
            left_keys = left * len(blocks) + block_idx[right]
            order = np.argsort(left_keys, kind="stable")
            starts, counts = find_runs(left_keys[order])
            yield build_columns(
                left_keys[order[starts]], ids[right[order]], match_counts[order], counts
            )
            right_keys = np.union1d(right_keys, right * len(blocks) + block_idx[left])
        # The longer text of a pair only needs to be in the cell, so its candidate list is empty.
        yield build_columns(
            right_keys, ids[:0], np.empty(0, np.int16), np.zeros_like(right_keys)
        )


def _verify_cells(max_edits: float, batches: Batches) -> Iterator[Columns]:
    """Verify candidate pairs, most similar first, skipping those that are already connected."""
    cached_gram_counts = lru_cache(4 * _BLOCK_ROWS)(gram_counts)
    for batch in rebatch_by_key(batches, "cell"):
        ids, first_idx, inverse_idx, _ = np.unique_all(batch["doc_id"].to_numpy())
        texts = batch["text"].take(first_idx).to_pylist()
        left = np.repeat(inverse_idx, batch["others"].value_lengths().to_numpy())
        right = pc.index_in(batch["others"].flatten(), pa.array(ids)).to_numpy()
        order = np.argsort(-batch["equal"].flatten().to_numpy(), kind="stable")
        left, right = left[order], right[order]
        longer_lengths = np.array([len(text) for text in texts])[right]
        roots = np.arange(len(ids))
        for chunk in iter_bounded_slices(longer_lengths, _CHARACTERS_PER_VERIFICATION):
            unconnected = chunk.start + np.flatnonzero(
                roots[left[chunk]] != roots[right[chunk]]
            )
            pairs = [
                (texts[left[pair_idx]], texts[right[pair_idx]])
                for pair_idx in unconnected
            ]
            max_distances = (max_edits * longer_lengths[unconnected]).astype(int)
            is_candidate = max_distances >= [
                compute_distance_lower_bound(*map(cached_gram_counts, pair))
                for pair in pairs
            ]
            is_match = within_distances(
                list(compress(pairs, is_candidate)),
                max_distances[is_candidate].tolist(),
            )
            verified = unconnected[is_candidate][is_match]
            roots = merge_components(roots, left[verified], right[verified])
        is_linked = np.bincount(roots)[roots] > 1
        yield {"doc_id": ids[is_linked], "root": ids[roots[is_linked]]}
