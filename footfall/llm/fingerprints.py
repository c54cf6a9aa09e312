"""Text fingerprints whose Hamming distance tracks edit distance.

The embedding is from Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and
Computing Edit Distance in the Low Distance Regime" (2016). At each step a random walk emits the
current character, and a random bit keyed on that character and step decides whether it advances.
All texts share the random bits, so two walks misaligned by an edit soon resynchronize.

The fingerprint samples steps from several such walks. Because texts differ in length, it uses
consistent sampling: each sample is uniform over a text's whole walk, and a longer walk selects
either the same step or one beyond the end of the shorter walk.

The number of edits a walk tolerates grows only with the square root of its length, so candidates
are generated by :mod:`footfall.llm.edit_sketches` instead, and verified by exact edit distance.
"""

from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    mix64,
    counts_to_offsets,
    random_bits,
    iter_bounded_slices,
)
from footfall.llm.banding import SIGNATURE_BYTES
from footfall.llm.edit_join import cluster_by_edit_distance
from footfall.llm.frames import MEGABYTE, deduplicate_by_id, select_texts
from footfall.llm.words import to_code_points
from footfall.session import distribute_package

NUM_WALKS = 4
SAMPLES_PER_WALK = SIGNATURE_BYTES // NUM_WALKS

_CHARS_PER_BATCH = 2 * MEGABYTE
# With this few texts left, processing them individually is cheaper than vectorizing.
_SMALL_BATCH_THRESHOLD = 4
# All random bits come from one circular table, which each character reads from its own offset.
_RANDOM_TABLE_SIZE = 1 << 16
WALK_START_STEPS = np.arange(NUM_WALKS, dtype=np.uint32) * (
    _RANDOM_TABLE_SIZE // NUM_WALKS + 1
)


def edit_fingerprint(text: Column | str) -> Column:
    """Return a 256-byte fingerprint of the whole text, with one sample per byte.

    Null is treated as empty. Equal texts have equal fingerprints on any machine.
    """
    distribute_package(SparkSession.active())
    valid_text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    return F.arrow_udf(fingerprints_of, "binary")(valid_text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples: 1 for equal texts, near 0 for unrelated ones."""
    positions = F.sequence(F.lit(1), F.lit(SIGNATURE_BYTES))
    matches = F.filter(
        positions, lambda pos: F.substring(left, pos, 1) == F.substring(right, pos, 1)
    )
    return F.size(matches) / SIGNATURE_BYTES


def find_edit_duplicates(docs: DataFrame, max_edits: float = 0.1) -> DataFrame:
    """Return each document's ``class_id`` (minimum id in its near-duplicate cluster) and ``copy_of``.

    Two texts are near duplicates if their edit distance is at most ``max_edits`` times the length
    of the longer one. All length-compatible pairs are screened on sketches, against a threshold
    derived from ``max_edits`` and the length, and then verified, so there are no false positives.
    The threshold is set to miss one pair in 10,000 at the limit if edits are randomly placed. Near
    the limit, evenly spaced edits in a long text change more of its sketch and can cause a miss.

    Null and empty texts are exact duplicates of each other. Rows with a null id are dropped, and
    rows that share an id are deduplicated, keeping the greatest text.
    """
    return cluster_by_edit_distance(select_texts(deduplicate_by_id(docs)), max_edits)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    """Compute fingerprints for non-null texts, batching texts of similar length together."""
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    length_order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    samples = np.zeros((len(texts), SIGNATURE_BYTES), np.uint8)
    for chunk in iter_bounded_slices(
        lengths[length_order] + 2 * SIGNATURE_BYTES, _CHARS_PER_BATCH
    ):
        rows = length_order[chunk]
        code_points = to_code_points("".join(texts.take(rows).to_pylist()))
        samples[rows] = _sample_char_hashes(code_points, lengths[rows]).reshape(
            len(rows), -1
        )
    return to_binary_array(samples, np.full(len(texts), SIGNATURE_BYTES))


def get_random_table_offsets(code_points: np.ndarray) -> np.ndarray:
    """Return each character's offset into the random table at step 0."""
    return (code_points * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


@cache
def waits() -> np.ndarray:
    """Return the number of steps until a walk advances, for each offset in the random table."""
    advance_offsets = np.flatnonzero(
        np.tile(random_bits(2, _RANDOM_TABLE_SIZE) & np.uint64(1), 2)
    )
    offsets = np.arange(_RANDOM_TABLE_SIZE)
    return (
        advance_offsets[np.searchsorted(advance_offsets, offsets)] - offsets + 1
    ).astype(np.uint32)


@cache
def sampled_steps() -> np.ndarray:
    """Return increasing steps from 0 per walk and sample. A text uses the last one within its walk.

    These are the replacement steps of reservoir sampling with size one, so the choice is uniform.
    """
    uniform_draws = (random_bits(3, 80, NUM_WALKS, SAMPLES_PER_WALK) + 1.0) / 2.0**64
    steps = [np.zeros((NUM_WALKS, SAMPLES_PER_WALK))]
    for draw in uniform_draws:
        steps.append(np.floor((steps[-1] + 1) / draw).clip(0, 2**40))
    return np.stack(steps, axis=-1).astype(np.int64)


def hash_samples_to_bytes(code_points: np.ndarray) -> np.ndarray:
    """Hash each sampled character to one byte, with a different salt for every walk and sample."""
    return mix64(code_points + random_bits(4, NUM_WALKS, SAMPLES_PER_WALK)).astype(
        np.uint8
    )


def _sample_char_hashes(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the character at each sampled step. Texts must be non-empty and sorted longest first."""
    exit_steps, column_offsets = _compute_exit_steps(code_points, lengths)
    text_idx = np.arange(len(lengths))[:, None, None]
    walk_idx = np.arange(NUM_WALKS)[:, None]
    walk_lengths = (
        exit_steps[column_offsets[lengths - 1] + text_idx.ravel()].astype(np.int64)
        - WALK_START_STEPS
    )
    steps = np.empty((len(lengths), NUM_WALKS, SAMPLES_PER_WALK), np.int64)
    for walk, sample in np.ndindex(NUM_WALKS, SAMPLES_PER_WALK):
        candidate_steps = sampled_steps()[walk, sample]
        steps[:, walk, sample] = candidate_steps[
            np.searchsorted(candidate_steps, walk_lengths[:, walk]) - 1
        ]

    # Binary search for the number of characters the walk has consumed by each sampled step.
    absolute_steps = steps + WALK_START_STEPS[:, None]
    last_idx = lengths[text_idx] - 1
    num_consumed = np.zeros_like(steps)
    for bit in reversed(range(int(lengths[0]).bit_length())):
        probe = np.minimum(num_consumed + ((1 << bit) - 1), last_idx)
        num_consumed += (
            exit_steps.take(
                (column_offsets.take(probe) + text_idx) * NUM_WALKS + walk_idx
            )
            <= absolute_steps
        ) << bit
    return hash_samples_to_bytes(
        code_points[counts_to_offsets(lengths)[text_idx] + num_consumed]
    )


def _compute_exit_steps(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the step at which each walk leaves each character, and the offset of each column.

    The layout is column-major: column i holds the ith character of every text that is long enough,
    so all texts advance by one character in a single operation on contiguous memory.
    """
    column_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
    column_offsets = counts_to_offsets(column_sizes)
    text_offsets = counts_to_offsets(lengths)
    row_major_table_offsets = get_random_table_offsets(code_points)
    table_offsets = np.empty(len(code_points), np.uint32)
    for text_idx, length in enumerate(lengths):
        table_offsets[column_offsets[:length] + text_idx] = row_major_table_offsets[
            text_offsets[text_idx] : text_offsets[text_idx + 1]
        ]

    wait_table = waits()
    num_vectorized_columns = int(
        np.count_nonzero(column_sizes > _SMALL_BATCH_THRESHOLD)
    )
    # Each character's table offset is overwritten in place with its exit step.
    exit_steps = np.repeat(table_offsets, NUM_WALKS)
    current_steps = np.tile(WALK_START_STEPS, len(lengths))
    for start, stop in pairwise(
        (column_offsets[: num_vectorized_columns + 1] * NUM_WALKS).tolist()
    ):
        previous_steps = current_steps[: stop - start]
        current_steps = exit_steps[start:stop]
        current_steps += previous_steps
        np.add(
            previous_steps,
            wait_table.take(current_steps.astype(np.uint16)),
            out=current_steps,
        )

    exit_steps = exit_steps.reshape(-1, NUM_WALKS)
    wait_view = memoryview(wait_table)
    for text_idx, walk_idx in np.ndindex(
        np.count_nonzero(lengths > num_vectorized_columns), NUM_WALKS
    ):
        remaining_idx = (
            column_offsets[num_vectorized_columns : lengths[text_idx]] + text_idx
        )
        remaining_steps = accumulate(
            memoryview(exit_steps[remaining_idx, walk_idx]),
            lambda step, offset: step + wait_view[(step + offset) % _RANDOM_TABLE_SIZE],
            initial=int(current_steps[text_idx * NUM_WALKS + walk_idx]),
        )
        exit_steps[remaining_idx, walk_idx] = np.fromiter(remaining_steps, np.uint32)[
            1:
        ]
    return exit_steps, column_offsets
