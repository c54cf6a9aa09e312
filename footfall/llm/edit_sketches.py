"""Sketches for finding candidate pairs within a normalized edit distance, at any text length.

An edit changes only the character n-grams that overlap it. The fraction of n-grams that two texts
share therefore tracks their normalized edit distance, regardless of length. A sketch splits a text
into zones and takes MinHash samples of each zone's multiset of n-grams.

Long texts share short n-grams by chance, so the n-gram size grows with the length bucket
(``grade``). Two texts are compared in the bucket of the longer one.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np

from footfall.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    random_bits,
    concat_ranges,
    find_runs,
)
from footfall.llm.words import to_code_points

NUM_ZONES = 8
NUM_SAMPLES = 256
# Probability that sampling misses a pair at the maximum allowed edit distance.
TOLERANCE = 1e-4

_PERMUTATIONS = random_bits(11, NUM_SAMPLES // NUM_ZONES).astype(np.uint32) | np.uint32(
    1
)
_LENGTH_BUCKET_BOUNDARIES = np.array(
    [math.isqrt(1 << bucket) for bucket in range(1, 63)]
)
_MAX_PACK_ROWS = 8
_ROW_BATCH_SIZE = 1024
_PACKS_AT_ONCE = 256
_COUNTED_NGRAM_SIZES = (2, 4)
_COUNTER_BITS = 12

# Per pair: the shorter text's row index, the longer text's row index, and the matching sample count.
type AlikePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def get_length_buckets(lengths: np.ndarray) -> np.ndarray:
    """Return the bucket of each length. There are two buckets per doubling of length."""
    return np.searchsorted(_LENGTH_BUCKET_BOUNDARIES, lengths, "right")


def get_max_match_lengths(lengths: np.ndarray, max_edits: float) -> np.ndarray:
    """Return an upper bound on the length of a near duplicate for each text length."""
    return (
        np.ceil(lengths / (1 - max_edits))
        if max_edits < 1
        else np.full(len(lengths), np.inf)
    )


def get_ngram_size(grade: int) -> int:
    return max(3, grade // 2 - 5)


@cache
def fewest_equal(grade: int, max_edits: float) -> int:
    """Return the minimum number of matching samples required of a candidate pair.

    A pair at the edit limit falls short with probability at most :data:`TOLERANCE`. This assumes
    single-character edits at random positions, which change more n-grams than word edits do, and
    that they misalign the zones: insertions first, then deletions.
    """
    intact_fraction = (1 - max_edits) ** get_ngram_size(grade) * max(
        1 - NUM_ZONES * max_edits / 4, 0
    )
    match_prob = intact_fraction / (2 - intact_fraction)
    binomial_pmf = (
        math.comb(NUM_SAMPLES, count)
        * match_prob**count
        * (1 - match_prob) ** (NUM_SAMPLES - count)
        for count in range(NUM_SAMPLES + 1)
    )
    return sum(
        cumulative_prob <= TOLERANCE for cumulative_prob in accumulate(binomial_pmf)
    )


def compute_sketches(texts: list[str], grade: int) -> np.ndarray:
    """Return one sketch of :data:`NUM_SAMPLES` bytes per text."""
    width = get_ngram_size(grade)
    lengths = np.array([max(len(text), NUM_ZONES) for text in texts])
    code_points = to_code_points(
        "".join(text.ljust(NUM_ZONES) + " " * width for text in texts)
    )
    ngrams = _grams(code_points, width)[
        concat_ranges(counts_to_offsets(lengths + width)[:-1], lengths)
    ]
    zone_sizes = np.diff(
        lengths[:, None] * np.arange(NUM_ZONES + 1) // NUM_ZONES
    ).ravel()
    ngrams |= np.repeat(
        np.arange(len(zone_sizes), dtype=np.uint64) << np.uint64(32), zone_sizes
    )
    ngrams.sort()
    occurrence_idx = concat_ranges(0, find_runs(ngrams)[1]).view(np.uint64)
    hashes = mix64(ngrams << np.uint64(32) | occurrence_idx).astype(np.uint32)
    starts = counts_to_offsets(zone_sizes)[:-1]
    min_hashes = [
        np.minimum.reduceat(hashes * factor, starts) for factor in _PERMUTATIONS
    ]
    return (
        mix64(np.stack(min_hashes, axis=1))
        .astype(np.uint8)
        .reshape(len(texts), NUM_SAMPLES)
    )


def find_candidate_pairs(
    sketches: np.ndarray,
    lengths: np.ndarray,
    shorter_rows: np.ndarray,
    longer_rows: np.ndarray,
    grade: int,
    max_edits: float,
) -> Iterator[AlikePairs]:
    """Yield candidate pairs of a row in ``shorter_rows`` and a later row in ``longer_rows``.

    Rows must be sorted by length. Pairs that belong to another length bucket are excluded.

    Each row is first compared with *packs*, small groups of longer rows. It cannot match more
    samples in one member than in the whole pack, so pruning packs below the threshold loses no pairs.
    """
    longer_rows = longer_rows[get_length_buckets(lengths[longer_rows]) == grade]
    max_lengths = get_max_match_lengths(lengths, max_edits)
    min_matches = fewest_equal(grade, max_edits)
    pack_size = _choose_pack_size(
        sketches[longer_rows[:: len(longer_rows) // _ROW_BATCH_SIZE + 1]], min_matches
    )
    for indexed_rows in _iter_chunks(longer_rows, pack_size * _PACKS_AT_ONCE):
        probe_rows = shorter_rows[
            (max_lengths[shorter_rows] >= lengths[indexed_rows[0]])
            & (shorter_rows < indexed_rows[-1])
        ]
        if not len(probe_rows):
            continue
        # Pad the last pack with row 0, which never follows another row and so produces no pairs.
        packs = np.pad(indexed_rows, (0, -len(indexed_rows) % pack_size)).reshape(
            -1, pack_size
        )
        packed = sketches[packs]
        index = _build_pack_index(packed)
        for rows in _iter_chunks(probe_rows, _ROW_BATCH_SIZE):
            row_idx, pack_idx, match_counts = _equal_samples(
                sketches[rows], packed, index, min_matches
            )
            left, right = np.broadcast_arrays(rows[row_idx, None], packs[pack_idx])
            is_candidate = (
                (match_counts >= min_matches)
                & (left < right)
                & (lengths[right] <= max_lengths[left])
            )
            if is_candidate.any():
                yield left[is_candidate], right[is_candidate], match_counts[
                    is_candidate
                ]


def gram_counts(text: str) -> np.ndarray:
    """Return a histogram of the text's hashed n-grams for each counted n-gram size."""
    code_points = to_code_points(text + " " * max(_COUNTED_NGRAM_SIZES))
    counts = np.empty((len(_COUNTED_NGRAM_SIZES), 1 << _COUNTER_BITS), np.uint8)
    for histogram, width in zip(counts, _COUNTED_NGRAM_SIZES):
        bin_idx = _grams(code_points, width).view(np.int64) >> 32 - _COUNTER_BITS
        histogram[:] = np.minimum(np.bincount(bin_idx, minlength=len(histogram)), 255)
    return counts


def compute_distance_lower_bound(left: np.ndarray, right: np.ndarray) -> float:
    """Return a guaranteed edit-distance lower bound from two :func:`gram_counts` (Ukkonen, 1992)."""
    excess_counts = (
        (np.maximum(left, right) - left).sum(axis=1, dtype=np.uint32).tolist()
    )
    return max(
        excess / width for excess, width in zip(excess_counts, _COUNTED_NGRAM_SIZES)
    )


def _grams(code_points: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of ``width`` characters, except the last n-gram."""
    hashes = np.zeros(len(code_points) - width, np.uint64)
    for offset in range(width):
        hashes += code_points[offset : offset - width]
        hashes *= GOLDEN_GAMMA
    return hashes >> np.uint64(32)


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _choose_pack_size(sketches: np.ndarray, bar: int) -> int:
    """Estimate how many sketches fit in a pack before random matches reach the threshold ``bar``."""
    random_matches = (sketches == np.roll(sketches, len(sketches) // 2, axis=0)).sum(
        axis=1
    )
    p90_matches = np.quantile(random_matches, 0.9) if len(sketches) else 0
    return int(np.clip(bar / max(p90_matches, 1), 1, _MAX_PACK_ROWS))


def _build_pack_index(packed: np.ndarray) -> np.ndarray:
    """Build an inverted index where ``[sample, value, pack]`` is 1 if any member has that value."""
    index = np.zeros((NUM_SAMPLES, 256, len(packed)), np.uint8)
    index[
        np.arange(NUM_SAMPLES)[:, None, None], packed.T.copy(), np.arange(len(packed))
    ] = 1
    return index


def _equal_samples(
    sketches: np.ndarray, packed: np.ndarray, index: np.ndarray, bar: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (sketch, pack) pairs that may reach ``bar`` matches, with match counts per member."""
    pack_matches = np.zeros((len(sketches), len(packed)), np.uint8)
    # Summing in uint8 is fastest. Assume the first sample matches so the rest cannot overflow it.
    for packs_by_value, values in zip(
        index[1:], sketches.T[1:].astype(np.intp, order="C")
    ):
        pack_matches += packs_by_value.take(values, axis=0)
    row_idx, pack_idx = np.divmod(np.flatnonzero(pack_matches >= bar - 1), len(packed))
    match_counts = np.empty((len(row_idx), packed.shape[1]), np.int16)
    for chunk in _iter_chunks(np.arange(len(row_idx)), _PACKS_AT_ONCE):
        match_bits = np.packbits(
            packed[pack_idx[chunk]] == sketches[row_idx[chunk], None]
        ).view(np.uint64)
        match_counts[chunk] = (
            np.bitwise_count(match_bits)
            .reshape(len(chunk), -1, NUM_SAMPLES // 64)
            .sum(axis=2)
        )
    return row_idx, pack_idx, match_counts
