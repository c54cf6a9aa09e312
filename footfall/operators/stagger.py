"""Stagger windows: each opens with the first warning that comes after the previous one closed.

A window's start depends on all earlier windows, but a high-volume action must not be processed by
a single task. So time is partitioned into blocks, which are processed in three steps:

1. For each block and each possible entry warning, compute when the block's last window ends.
2. Scan those few results in block order to resolve each block's actual entry point.
3. Assign each block's windows, starting from that entry point.

Spark sorts the rows, and a task reads them one slot at a time. A slot is as long as a window, so at
most one window opens in it. It has one row per distinct timestamp, regardless of event volume.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import step
from footfall.operators.bursts import COUNT_COLUMN, WINDOW
from footfall.operators.keys import null_safe_join
from footfall.session import get_shuffle_partitions

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each block's action, start and slots. A slot is a matrix of the columns from ``time`` onward.
Blocks = Iterator[tuple[str | None, int, Iterator[np.ndarray]]]
# Each block's action, and a matrix of a step's output columns for that block.
Results = Iterator[tuple[str | None, np.ndarray]]

_NO_OPEN_WINDOW = np.iinfo(np.int64).min // 2
_BLOCKS_PER_BATCH = 64


def compute_stagger_windows(
    warning_counts: DataFrame, window: int = WINDOW, windows_per_block: int = 30
) -> DataFrame:
    """Compute all windows, with no minimum count, from ``warnings`` per ``action`` and ``row_ts``.

    Returns ``action``, ``window_start``, ``action_warn_count`` and ``last_warning``.
    """
    with_blocks = warning_counts.select(
        "action",
        F.unix_micros(step("row_ts", window * windows_per_block)).alias("block"),
        F.unix_micros("row_ts").alias("time"),
        "warnings",
    )
    block_partitioning = (
        get_shuffle_partitions(warning_counts.sparkSession),
        "action",
        "block",
    )
    exits = _map_blocks(
        with_blocks.drop("warnings").repartition(*block_partitioning),
        window,
        partial(_compute_block_exits, window=window),
        ["block", "time", "exit"],
    )
    entries = _map_blocks(
        exits.repartition("action"),
        window,
        _resolve_block_entries,
        ["block", "free_from"],
    )
    partial_windows = _map_blocks(
        null_safe_join(with_blocks, entries, ["action", "block"]).repartition(
            *block_partitioning
        ),
        window,
        partial(_assign_windows, window=window),
        ["start", "warnings", "last"],
    )
    return partial_windows.groupBy(
        "action", F.timestamp_micros("start").alias("window_start")
    ).agg(
        F.sum("warnings").alias(COUNT_COLUMN),
        F.timestamp_micros(F.max("last")).alias("last_warning"),
    )


def _compute_block_exits(blocks: Blocks, window: int) -> Results:
    """Step 1: compute ``exit``, the last window's end for a block entered at or before ``time``."""
    for action, start, slots in blocks:
        entries, exits = np.empty((2, 0), np.int64)
        for (times,) in slots:
            opens_window = exits <= times[-1]
            exits[opens_window] = (
                times[np.searchsorted(times, exits[opens_window])] + window
            )
            # A window from the previous block ends within the first slot, so the entry point is
            # either in that slot or the first warning after it.
            if not entries.size or entries[-1] < start + window:
                new_entries = times if times[0] < start + window else times[:1]
                entries = np.append(entries, new_entries)
                exits = np.append(exits, new_entries + window)
        is_last_per_exit = np.append(exits[1:] != exits[:-1], True)
        yield action, np.array([np.full_like(entries, start), entries, exits])[
            :, is_last_per_exit
        ]


def _resolve_block_entries(blocks: Blocks) -> Results:
    """Step 2: for each block, find the time at which all earlier windows have closed."""
    for action, action_blocks in groupby(blocks, itemgetter(0)):
        window_end = _NO_OPEN_WINDOW
        for _, start, slots in action_blocks:
            yield action, np.array([[start], [window_end]])
            for times, exits in slots:
                if times[-1] >= window_end:
                    window_end = exits[np.searchsorted(times, window_end)]
                    break


def _assign_windows(blocks: Blocks, window: int) -> Results:
    """Step 3: emit each slot's partial aggregates for the open window and the one it opens."""
    for action, _, slots in blocks:
        partial_windows, window_end = [], _NO_OPEN_WINDOW
        for times, warnings, prior_window_end in slots:
            window_end = max(window_end, prior_window_end[0])
            split_index = np.searchsorted(times, window_end)
            if split_index > 0:
                partial_windows.append(
                    (
                        window_end - window,
                        warnings[:split_index].sum(),
                        times[split_index - 1],
                    )
                )
            if split_index < len(times):
                partial_windows.append(
                    (times[split_index], warnings[split_index:].sum(), times[-1])
                )
                window_end = times[split_index] + window
        yield action, np.array(partial_windows).T


def _map_blocks(
    df: DataFrame,
    window: int,
    func: Callable[[Blocks], Results],
    columns: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each partition of ``action``, ``block``, ``time`` and other integers."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(func(_read_blocks(batches, window)), _BLOCKS_PER_BATCH):
            actions, matrices = zip(*results)
            action_indices = np.repeat(
                range(len(actions)), [matrix.shape[1] for matrix in matrices]
            )
            values = [
                pa.array(actions, pa.string()).take(action_indices),
                *np.hstack(matrices),
            ]
            yield pa.record_batch(values, ["action", *columns])

    schema = ", ".join(["action string", *(f"{name} bigint" for name in columns)])
    return df.sortWithinPartitions("action", "time").mapInArrow(
        process_partition, schema
    )


def _read_blocks(batches: Iterator[pa.RecordBatch], window: int) -> Blocks:
    """Regroup sorted rows into blocks and slots, which may span Arrow batch boundaries."""

    def iter_slot_chunks() -> Iterator[tuple[tuple, np.ndarray]]:
        for batch in batches:
            actions, blocks, *rest = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            matrix = np.array(rest)
            slots = matrix[0] // window
            boundaries = (
                np.flatnonzero(
                    (actions[1:] != actions[:-1]) | (slots[1:] != slots[:-1])
                )
                + 1
            )
            for first, end in pairwise([0, *boundaries, len(batch)]):
                yield (actions[first], blocks[first], slots[first]), matrix[
                    :, first:end
                ]

    merged_slots = (
        (key[:2], np.hstack([matrix for _, matrix in chunks]))
        for key, chunks in groupby(iter_slot_chunks(), itemgetter(0))
    )
    for (action, start), slots in groupby(merged_slots, itemgetter(0)):
        yield action, start, map(itemgetter(1), slots)
