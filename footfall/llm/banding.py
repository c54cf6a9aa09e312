"""A similarity self-join using LSH banding that never materializes pairs as rows.

A signature has :data:`NUM_BANDS` bands of eight bytes. Two documents are candidates if any band
matches, and linked if they also pass ``screen`` on their signatures and ``verify`` on their texts.

1. Exact duplicates are collapsed, so only distinct texts are compared.
2. Each band's buckets are split into tiles. Each pair of tiles in a bucket is assigned to a *cell*,
   the unit of work in which their signatures are screened.
3. Documents are partitioned into blocks of bounded size, with near-duplicates co-located in a few
   blocks. Two blocks get a cell only if a document pair across them passed screening, and only the
   texts of those pairs are shuffled. Each pair is verified in exactly one of these cells.
4. Each cell emits link counts and a spanning forest, which Spark sums and merges into clusters.

A group of m distinct near-duplicates has m * m / 2 links to count. That work is spread over cells
of bounded size, and each member is shuffled once per tile or block instead of once per pair.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    concat_ranges,
    is_run_start,
    find_runs,
    iter_bounded_slices,
    sum_segments,
)
from footfall.llm.frames import (
    MEGABYTE,
    Batches,
    Columns,
    filter_by_ids,
    map_batches,
    rebatch_by_key,
)
from footfall.operators.components import connected_components
from footfall.operators.keys import salted_join, with_group_totals
from footfall.session import get_shuffle_partitions
from footfall.tables.scratch import scratch_tables, materialize

NUM_BANDS = 32
BAND_BYTES = 8
SIGNATURE_BYTES = NUM_BANDS * BAND_BYTES
SIGNATURE_SCHEMA = "doc_id long, digest binary, size long, signature binary"

TILE_ROWS = 1024
BLOCK_BYTES = 2 * MEGABYTE
_PAIR_BATCH_SIZE = 1 << 18

# A cell holds either one part, which is self-joined, or two parts, which are cross-joined.
_ONLY_PART, _FIRST_PART, _SECOND_PART = range(3)

# Both take a cell's rows and two arrays of row indices, and return a mask of the pairs that pass.
type Screen = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
type Verify = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def find_duplicate_clusters(
    texts_df: DataFrame,
    signatures_df: DataFrame,
    screen: Screen,
    verify: Verify,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster duplicate documents, returning ``class_id``, ``copy_of`` and ``n_links`` for each.

    ``signatures_df`` follows :data:`SIGNATURE_SCHEMA`, with one row per row of ``texts_df``.
    ``class_id`` is the minimum id in the document's connected component. Documents with equal
    digests are exact duplicates, and ``copy_of`` is the minimum id among them. ``n_links`` counts
    the other documents it is linked to, including exact duplicates of itself and of its matches.
    ``tile_rows`` controls how the work is partitioned and does not affect the result.
    """
    with scratch_tables(texts_df.sparkSession, "banding") as scratch:
        docs_df = scratch.table(signatures_df)
        distinct_df = scratch.table(
            docs_df.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.max("size").alias("size"),
                F.first("signature").alias("signature"),
            )
        )
        collisions_df = scratch.table(_find_bucket_collisions(distinct_df, tile_rows))
        blocks_df = scratch.table(_assign_blocks(collisions_df, tile_rows))
        partners_df = scratch.table(_find_candidate_blocks(blocks_df, screen))
        candidates_df = partners_df.join(blocks_df, "doc_id").join(
            filter_by_ids(texts_df, partners_df), "doc_id"
        )
        links_df = scratch.table(_verified(candidates_df, screen, verify))
        return materialize(_assign_clusters(docs_df, distinct_df, links_df), "classes")


def _find_bucket_collisions(distinct_df: DataFrame, tile_rows: int) -> DataFrame:
    """Return documents that share a bucket, with those ``buckets`` and their minimum id (``anchor``)."""
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * BAND_BYTES + 1, BAND_BYTES)
        )
        for band in range(NUM_BANDS)
    ]
    members_df = with_group_totals(
        distinct_df.select(
            "doc_id", F.posexplode(F.array(*band_hashes)).alias("band", "bucket")
        ),
        ["bucket"],
        [F.count("*").alias("members"), F.min("doc_id").alias("least")],
        spread_by=["doc_id"],
        having=F.col("members") > 1,
    )
    bucket = F.struct(
        "band", "bucket", F.ceil(F.col("members") / tile_rows).alias("tiles")
    )
    shared_buckets_df = members_df.groupBy("doc_id").agg(
        F.min("least").alias("anchor"), F.collect_list(bucket).alias("buckets")
    )
    return distinct_df.join(shared_buckets_df, "doc_id").drop("digest")


def _assign_blocks(collisions_df: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each anchor's documents into blocks of bounded row count and byte size."""
    total_bytes = F.sum(F.greatest("size", F.lit(BLOCK_BYTES // tile_rows)))
    num_blocks = F.ceil(total_bytes / BLOCK_BYTES).alias("blocks")
    block_counts_df = with_group_totals(
        collisions_df, ["anchor"], [num_blocks], ["doc_id"]
    )
    block = F.xxhash64("anchor", F.pmod(F.hash("doc_id"), F.col("blocks"))).alias(
        "block"
    )
    return block_counts_df.select("doc_id", "copies", "signature", "buckets", block)


def _find_candidate_blocks(blocks_df: DataFrame, screen: Screen) -> DataFrame:
    """Return ``doc_id`` and ``partners``, the blocks holding its candidates that pass ``screen``."""
    members_df = blocks_df.select("doc_id", "block", "signature", F.inline("buckets"))
    tiled_df = members_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile = F.pmod(F.hash("doc_id"), F.col("tiles"))
    columns = ("doc_id", "band", "block", "signature")
    cells_df = _assign_cells(tiled_df, F.col("bucket"), tile, F.col("other"), *columns)
    screened_df = map_batches(
        cells_df, partial(_screen_cells, screen), "doc_id long, partners array<long>"
    )
    partners = F.array_distinct(F.flatten(F.collect_list("partners")))
    return screened_df.groupBy("doc_id").agg(partners.alias("partners"))


def _verified(candidates_df: DataFrame, screen: Screen, verify: Verify) -> DataFrame:
    """Verify candidates and return each linked document's ``links`` and tree ``root`` per cell."""
    exploded_df = candidates_df.withColumn("partner", F.explode("partners"))
    columns = ("doc_id", "copies", "signature", "text")
    cells_df = _assign_cells(
        exploded_df, F.lit(0), F.col("block"), F.col("partner"), *columns
    )
    schema = "doc_id long, links long, root long"
    return map_batches(cells_df, partial(_verify_cells, screen, verify), schema)


def _assign_clusters(
    docs_df: DataFrame, distinct_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    roots_df = connected_components(links_df.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    link_stats_df = (
        links_df.select("doc_id", "links")
        .unionByName(roots_df, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    digest_clusters_df = distinct_df.join(link_stats_df, "doc_id", "left").select(
        "digest",
        F.coalesce("root", "doc_id").alias("class_id"),
        F.col("doc_id").alias("copy_of"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    duplicates_df = digest_clusters_df.filter(F.col("n_links") > 0)
    members_df = docs_df.select("doc_id", "digest")
    return salted_join(
        members_df, duplicates_df, ["digest"], ["doc_id"], "left"
    ).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
    )


def _assign_cells(
    df: DataFrame, scope: Column, own_id: Column, other_id: Column, *columns: str
) -> DataFrame:
    """Repartition by cell, keyed on ``scope`` and the unordered part ids ``own_id`` and ``other_id``."""
    cell = F.xxhash64(scope, F.least(own_id, other_id), F.greatest(own_id, other_id))
    part = (
        F.when(own_id == other_id, _ONLY_PART)
        .when(own_id < other_id, _FIRST_PART)
        .otherwise(_SECOND_PART)
    )
    return (
        df.select(cell.alias("cell"), part.alias("part"), *columns)
        .repartition(get_shuffle_partitions(df.sparkSession), "cell")
        .sortWithinPartitions("cell", "part")
    )


def _screen_cells(screen: Screen, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "cell"):
        ids = batch["doc_id"].to_numpy()
        blocks, row_to_block = np.unique(batch["block"].to_numpy(), return_inverse=True)
        for left, right in _candidates(batch, screen):
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            row_block_keys = np.sort(src * len(blocks) + row_to_block[dst])
            row_indices, block_indices = np.divmod(
                row_block_keys[is_run_start(row_block_keys)], len(blocks)
            )
            starts, counts = find_runs(row_indices)
            yield {
                "doc_id": ids[row_indices[starts]],
                "partners": to_list_array(blocks[block_indices], counts),
            }


def _verify_cells(
    screen: Screen, verify: Verify, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "cell"):
        ids = batch["doc_id"].to_numpy()
        copies = batch["copies"].to_numpy()
        starts, sizes = find_runs(batch["cell"].to_numpy())
        cell_start = np.repeat(starts, sizes)
        cell_size = np.repeat(sizes, sizes)
        # Rank rows by id so that the root of each tree is its minimum id.
        id_order = np.argsort(ids, kind="stable")
        ranks = np.argsort(id_order)
        links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for left, right in _candidates(batch, screen):
            is_linked = np.zeros(len(left), bool)
            for offset, count in zip(*find_runs(cell_start[left])):
                pair_slice = slice(offset, offset + count)
                start = cell_start[left[offset]]
                texts = batch["text"][start : start + cell_size[start]]
                is_linked[pair_slice] = verify(
                    texts, left[pair_slice] - start, right[pair_slice] - start
                )
            left, right = left[is_linked], right[is_linked]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            roots = merge_components(roots, ranks[left], ranks[right])
        linked_rows = np.flatnonzero(links)
        yield {
            "doc_id": ids[linked_rows],
            "links": links[linked_rows],
            "root": ids[id_order[roots[ranks[linked_rows]]]],
        }


def _candidates(
    batch: pa.RecordBatch, screen: Screen
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the pairs within each cell that share a band and pass ``screen``.

    If ``batch`` has a ``band`` column, each pair is emitted only for its first matching band.
    """
    signatures = (
        get_bytes_and_offsets(batch["signature"])[0].reshape(-1, SIGNATURE_BYTES).copy()
    )
    bands = signatures.view(np.uint64).T.copy()
    row_bands = batch["band"].to_numpy() if "band" in batch.schema.names else None
    for left, right in _iter_pair_batches(
        batch["cell"].to_numpy(), batch["part"].to_numpy()
    ):
        first_band = _find_first_matching_band(bands, left, right)
        is_candidate = (
            first_band < NUM_BANDS
            if row_bands is None
            else first_band == row_bands[left]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        passed = screen(signatures, left, right)
        yield left[passed], right[passed]


def _iter_pair_batches(
    cells: np.ndarray, parts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    starts, sizes = find_runs(cells)
    cell_end = np.repeat(starts + sizes, sizes)
    second_part_sizes = np.repeat(
        sum_segments((parts == _SECOND_PART).astype(np.int64), sizes), sizes
    )
    row_indices = np.arange(len(cells))
    pair_counts = np.select(
        [parts == _ONLY_PART, parts == _FIRST_PART],
        [cell_end - row_indices - 1, second_part_sizes],
    )
    for row_slice in iter_bounded_slices(pair_counts, _PAIR_BATCH_SIZE):
        counts = pair_counts[row_slice]
        yield np.repeat(row_indices[row_slice], counts), concat_ranges(
            cell_end[row_slice] - counts, counts
        )


def _find_first_matching_band(
    bands: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of each pair's first matching band, or :data:`NUM_BANDS` if none match."""
    first_band = np.full(len(left), NUM_BANDS)
    pending = np.arange(len(left))
    for band_index, band in enumerate(bands):
        is_match = band[left[pending]] == band[right[pending]]
        first_band[pending[is_match]] = band_index
        pending = pending[~is_match]
    return first_band


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components, compressing paths so every node points to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
