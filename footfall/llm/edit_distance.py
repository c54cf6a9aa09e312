"""Check whether pairs of texts are within given Levenshtein distance thresholds."""

from collections.abc import Sequence
from itertools import groupby

import numpy as np

from footfall.llm.words import to_code_points

_ANCHOR_LENGTH = 16
# At this length and above, a banded DP matrix per pair is cheaper than batched full matrices.
_LONG_TEXT_THRESHOLD = 800
_COLUMN_BATCH_SIZE = 192

type Pair = tuple[str, str]


def within_distances(pairs: Sequence[Pair], max_distances: Sequence[int]) -> np.ndarray:
    """Return whether each pair's Levenshtein distance is at most its entry in ``max_distances``.

    Results are exact. A fast upper bound accepts most near-duplicates. Comparing prefixes rejects
    most other pairs, since removing equal-length suffixes never increases the distance.
    """
    is_within = np.zeros(len(pairs), bool)
    unresolved = {}
    for idx, (pair, max_distance) in enumerate(zip(pairs, max_distances, strict=True)):
        shorter, longer = _strip_common_affixes(*sorted(pair, key=len))
        if len(longer) - len(shorter) <= max_distance:
            is_within[idx] = True
            if (
                _compute_distance_upper_bound(shorter, longer, max_distance)
                <= max_distance
            ):
                continue
            if len(shorter) < _LONG_TEXT_THRESHOLD:
                unresolved[idx] = shorter, longer
            else:
                is_within[idx] = _within_band(shorter, longer, max_distance)

    def get_prefixes(idx: int) -> Pair:
        shorter, longer = unresolved[idx]
        prefix_len = min(len(shorter), max_distances[idx] * 3 // 2 + _ANCHOR_LENGTH)
        return shorter[:prefix_len], longer[: prefix_len + len(longer) - len(shorter)]

    for get_pair in get_prefixes, unresolved.get:
        indices = [idx for idx in unresolved if is_within[idx]]
        is_within[indices] = compute_edit_distances(list(map(get_pair, indices))) <= [
            max_distances[i] for i in indices
        ]
    return is_within


def compute_edit_distances(pairs: Sequence[Pair]) -> np.ndarray:
    """Compute the Levenshtein distance of each pair, batching pairs of similar length."""

    def get_length_bucket(idx: int) -> int:
        return max(map(len, pairs[idx])).bit_length()

    distances = np.zeros(len(pairs), np.int64)
    for _, group in groupby(
        sorted(range(len(pairs)), key=get_length_bucket), get_length_bucket
    ):
        indices = list(group)
        distances[indices] = _compute_bit_parallel_distances(
            [pairs[idx] for idx in indices]
        )
    return distances


def _compute_bit_parallel_distances(pairs: Sequence[Pair]) -> np.ndarray:
    """Run Myers' bit-parallel algorithm (1999) with all pairs packed into one large integer.

    Each DP column is stored as two bit vectors of positive and negative vertical deltas. A guard
    bit after each pair stops carry propagation. Each pair is padded with a common suffix so that
    all source texts have the same length.
    """

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little"), "little")

    def count_bits_per_pair(bits: int) -> np.ndarray:
        packed = np.frombuffer(
            bits.to_bytes(target_codes.size // 8, "little"), np.uint8
        )
        return (
            np.bitwise_count(packed).reshape(len(pairs), -1).sum(axis=1, dtype=np.int64)
        )

    num_cols = max(len(source) for source, _ in pairs)
    row_counts = np.array(
        [len(target) + num_cols - len(source) for source, target in pairs]
    )
    width = row_counts.max() // 8 * 8 + 8
    source_codes = to_code_points(
        "".join(source.ljust(num_cols) for source, _ in pairs)
    ).reshape(len(pairs), num_cols)
    target_codes = to_code_points(
        "".join(target.ljust(width) for _, target in pairs)
    ).reshape(-1, width)
    row_mask = pack_bits(np.arange(width) < row_counts[:, None])
    first_row_mask = pack_bits(np.tile(np.arange(width) == 0, len(pairs)))
    vert_pos, vert_neg = row_mask, 0
    for chars in source_codes.T:
        matches = pack_bits(target_codes == chars[:, None])
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & row_mask
        horiz_pos = (vert_neg | row_mask ^ (diag_zero | vert_pos)) << 1 | first_row_mask
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | row_mask ^ (diag_zero | horiz_pos)) & row_mask
        vert_neg = horiz_pos & diag_zero
    return num_cols + count_bits_per_pair(vert_pos) - count_bits_per_pair(vert_neg)


def _within_band(shorter: str, longer: str, max_distance: int) -> bool:
    """Check the threshold with Myers' algorithm, banded to diagonals feasible in ``max_distance``.

    The distance never decreases along the diagonal ending in the last cell, allowing an early exit.
    """

    def sum_deltas(num_rows: int) -> int:
        prefix_mask = (1 << num_rows) - 1
        return (vert_pos & prefix_mask).bit_count() - (
            vert_neg & prefix_mask
        ).bit_count()

    length_diff = len(longer) - len(shorter)
    longer_codes = to_code_points(longer)
    slack = (max_distance - length_diff) // 2
    top = bottom = top_distance = vert_pos = vert_neg = 0
    for start in range(0, len(shorter), _COLUMN_BATCH_SIZE):
        chunk = shorter[start : start + _COLUMN_BATCH_SIZE]
        diagonal_row = start + len(chunk) + length_diff
        rows_dropped = max(start - slack, 0) - top
        rows_added = min(diagonal_row + slack, len(longer)) - bottom
        top_distance += sum_deltas(rows_dropped) + len(chunk)
        vert_pos, vert_neg = (
            vert_pos | (1 << rows_added) - 1 << bottom - top
        ) >> rows_dropped, vert_neg >> rows_dropped
        top = top + rows_dropped
        bottom = bottom + rows_added
        row_mask, alphabet = (1 << bottom - top) - 1, "".join(set(chunk))
        packed_matches = np.packbits(
            longer_codes[top:bottom] == to_code_points(alphabet)[:, None], 1, "little"
        )
        match_masks = {
            char: int.from_bytes(bits, "little")
            for char, bits in zip(alphabet, packed_matches)
        }
        for matches in map(match_masks.get, chunk):
            diag_zero = (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
            horiz_pos = (vert_neg | row_mask ^ (diag_zero | vert_pos)) << 1 | 1
            vert_pos = (
                (vert_pos & diag_zero) << 1 | row_mask ^ (diag_zero | horiz_pos)
            ) & row_mask
            vert_neg = horiz_pos & diag_zero & row_mask
        if top_distance + sum_deltas(diagonal_row - top) > max_distance:
            return False
    return True


def _compute_distance_upper_bound(source: str, target: str, max_distance: int) -> int:
    """Compute an upper bound on the edit distance by splitting both texts at common substrings."""
    cost, stack = 0, [(source, target)]
    while stack and cost <= max_distance:
        source, target = stack.pop()
        if split := _find_common_substring(source, target, max_distance):
            stack.append(_strip_common_affixes(source[: split[0]], target[: split[1]]))
            stack.append(_strip_common_affixes(source[split[0] :], target[split[1] :]))
        else:
            cost += max(len(source), len(target))
    return cost


def _find_common_substring(
    source: str, target: str, max_shift: int
) -> tuple[int, int] | None:
    """Find a common substring, searching outwards from the middle of ``source``.

    Return its start offsets in both texts, at most ``max_shift`` apart, or None if none is found.
    """
    max_start = len(source) - _ANCHOR_LENGTH
    for eighth in (4, 3, 5, 2, 6, 1, 7) if max_start >= 0 else ():
        start = max_start * eighth // 8
        anchor = source[start : start + _ANCHOR_LENGTH]
        # Repetitive text can contain the anchor many times; the nearest match aligns best.
        next_match = target.find(anchor, start, start + max_shift + _ANCHOR_LENGTH)
        lookback = max_shift if next_match < 0 else next_match - start
        prev_match = target.rfind(
            anchor, max(start - lookback, 0), start + _ANCHOR_LENGTH
        )
        if max(next_match, prev_match) >= 0:
            return start, next_match if prev_match < 0 else prev_match
    return None


def _strip_common_affixes(source: str, target: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_len = _common_prefix_length(source, target)
    source = source[prefix_len:]
    target = target[prefix_len:]
    suffix_len = _common_prefix_length(source[::-1], target[::-1])
    return source[: len(source) - suffix_len], target[: len(target) - suffix_len]


def _common_prefix_length(source: str, target: str) -> int:
    low, high = 0, min(len(source), len(target))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if source[low:mid] == target[low:mid] else (low, mid - 1)
        )
    return low
