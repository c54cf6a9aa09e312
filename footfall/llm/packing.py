"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Best-fit packing is from Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces
are hashed into partitions of bounded size, and each is packed independently. Partitions that reach
their lower bound are provably optimal. The others are paired up and repacked together, exchanging
documents. Packing uses only lengths, so it does not require shuffling tokens.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
)
from footfall.llm.bins import best_fit_decreasing, compute_bin_lower_bound, repack
from footfall.llm.frames import (
    MEGABYTE,
    Batches,
    Columns,
    map_batches,
    deduplicate_by_id,
    iter_chunks,
    select_texts,
)
from footfall.llm.tokens import Encoder, read_tokenizer
from footfall.operators.ordering import add_row_numbers
from footfall.session import distribute_package, get_shuffle_partitions
from footfall.tables.scratch import scratch_tables, materialize

PIECES_PER_PARTITION = 20_000

_CHUNKS_PER_LEXICON = 8
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "partition long, bin long, offset long, gap long"


def tokenize_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id``, a zero-based ``piece``, ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian uint32 values. Only a document's last piece can be shorter than
    ``capacity``. A null or empty text yields one piece containing ``end_id``. Rows with a null id
    are dropped, and the rest are deduplicated by id, keeping the maximum text. The tokenizer
    defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``. It adds no special tokens, but any that appear
    literally in the text are encoded as their ids.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(read_tokenizer(tokenizer_path, "word_bpe_49k.json"))
    split_batches = partial(_split_documents, definition, capacity, end_id)
    return map_batches(
        select_texts(deduplicate_by_id(docs)), split_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    exchanges: int = 2,
    partition_pieces: int = PIECES_PER_PARTITION,
) -> DataFrame:
    """Bin-pack ``pieces`` contiguously into sequences, adding ``sequence_id`` and ``offset``.

    ``pieces`` must be unique on ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``.
    Other columns are passed through. ``gap`` is the number of sequences the piece's partition uses
    above its lower bound, so 0 means it is optimal. Partitions with a gap are repacked in pairs for
    up to ``exchanges`` rounds. Length ties are broken by id, and the result does not depend on the
    cluster. Empty input produces no sequences.
    """
    distribute_package(pieces.sparkSession)
    with scratch_tables(pieces.sparkSession, "packing") as scratch:
        input_df = pieces.drop("sequence_id", "offset", "gap")
        rows_df = scratch.table(input_df.select(F.struct("*").alias("row")))
        n_partitions = max(1, math.ceil(rows_df.count() / partition_pieces))
        partition_id = F.pmod(
            F.xxhash64("row.doc_id", "row.piece"), F.lit(n_partitions)
        )
        partitioned_df = rows_df.withColumn("partition", partition_id)
        packed_df = scratch.table(
            _apply_per_group(
                partitioned_df, "partition", partial(_pack_partition, capacity)
            )
        )
        for round_index in range(exchanges):
            candidates_df = packed_df.filter(F.col("gap") > 0)
            if candidates_df.isEmpty():
                break
            paired_df = candidates_df.join(
                _pair_partitions(candidates_df, round_index), "partition"
            )
            repacked_df = scratch.table(
                _apply_per_group(paired_df, "pair", partial(_repack_pair, capacity))
            )
            packed_df = packed_df.filter(F.col("gap") == 0).unionByName(repacked_df)
        sequence_id = (F.col("bin") * n_partitions + F.col("partition")).alias(
            "sequence_id"
        )
        return materialize(
            packed_df.select("row.*", sequence_id, "offset", "gap"), "packed"
        )


def build_packed_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build training sequences, each with a ``sequence_id``, token ``ids`` and ordered ``pieces``.

    The pieces' offsets and lengths define the attention mask. See :func:`tokenize_into_pieces` for
    the tokenization rules.
    """
    pieces = materialize(
        tokenize_into_pieces(docs, capacity, end_id, tokenizer_path), "pieces"
    )
    placements = pack_pieces(pieces.select("doc_id", "piece", "length"), capacity).drop(
        "length"
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = pieces.join(placements, ["doc_id", "piece"]).groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("all")).select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def build_packing_plan(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return the placement of each piece of ``docs``, with its token ids replaced by a CRC-32."""
    pieces = (
        tokenize_into_pieces(docs, capacity)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, capacity)


def _split_documents(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[Columns]:
    encoder = None
    for chunks in batched(iter_chunks(batches, "text", MEGABYTE), _CHUNKS_PER_LEXICON):
        encoder = encoder or Encoder(definition.value)
        encoded = encoder.encode([rows["text"] for rows in chunks])
        for rows, (ids, token_counts) in zip(chunks, encoded, strict=True):
            piece_counts = token_counts // capacity + 1
            doc_indices = counts_to_parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": rows["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(ids, counts_to_offsets(token_counts)[1:], end_id), lengths
                ),
            }


def _pair_partitions(candidates_df: DataFrame, seed: int) -> DataFrame:
    """Assign each ``partition`` to a ``pair``, using a random matching determined by ``seed``."""
    sort_keys = [F.xxhash64("partition", F.lit(seed)), "partition"]
    numbered_df = add_row_numbers(
        candidates_df.select("partition").distinct(), sort_keys, "number"
    )
    return numbered_df.select("partition", F.ceil(F.col("number") / 2).alias("pair"))


def _apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    schema = StructType([df.schema["row"], *StructType.fromDDL(_PLACEMENT_SCHEMA)])
    groups = df.repartition(get_shuffle_partitions(df.sparkSession), key).groupBy(key)
    return groups.applyInArrow(lambda group: func(_sort_by_id(group)), schema)


def _sort_by_id(group: pa.Table) -> pa.Table:
    return group.take(
        np.lexsort([_get_field(group, "piece"), _get_field(group, "doc_id")])
    )


def _get_field(group: pa.Table, name: str) -> np.ndarray:
    return pc.struct_field(group["row"], name).to_numpy()


def _pack_partition(capacity: int, group: pa.Table) -> pa.Table:
    lengths = _get_field(group, "length")
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    bins = best_fit_decreasing(lengths, capacity)
    return _with_placement(group, group["partition"].to_numpy(), bins, capacity)


def _repack_pair(capacity: int, group: pa.Table) -> pa.Table:
    """Repack a pair of partitions and, if that saves a bin, redistribute the bins round-robin."""
    bins = repack(_get_field(group, "length"), capacity)
    if bins.max() + 1 >= group.group_by(["partition", "bin"]).aggregate([]).num_rows:
        return group.drop_columns("pair")
    partitions = np.unique(group["partition"].to_numpy())
    bins, partition_indices = np.divmod(bins, len(partitions))
    return _with_placement(group, partitions[partition_indices], bins, capacity)


def _with_placement(
    group: pa.Table, partitions: np.ndarray, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Add each piece's partition, bin and offset, and its partition's gap to the lower bound."""
    lengths = _get_field(group, "length")
    offsets = np.empty(len(bins), np.int64)
    gaps = np.empty(len(bins), np.int64)
    for partition in np.unique(partitions):
        indices = np.flatnonzero(partitions == partition)
        indices = indices[np.argsort(bins[indices], kind="stable")]
        prefix_sums, (bin_starts, sizes) = counts_to_offsets(lengths[indices])[
            :-1
        ], find_runs(bins[indices])
        offsets[indices] = prefix_sums - np.repeat(prefix_sums[bin_starts], sizes)
        gaps[indices] = len(bin_starts) - compute_bin_lower_bound(
            lengths[indices], capacity
        )
    placement = {"partition": partitions, "bin": bins, "offset": offsets, "gap": gaps}
    return pa.table({"row": group["row"], **placement})
