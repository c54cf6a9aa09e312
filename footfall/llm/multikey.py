"""Multikey quicksort for substrings of a shared buffer.

This is the three-way radix quicksort of Bentley and Sedgewick, "Fast Algorithms for Sorting and
Searching Strings" (1997). All pending subproblems are partitioned in one vectorised step, so the
recursion becomes a short loop over whole arrays.
"""

import numpy as np

from footfall.llm.arrays import is_run_start, find_runs

# A token is up to seven bytes, followed by the byte count so that a shorter string sorts first.
_TOKEN_BYTES = 7
_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * count)) for count in range(8)], np.uint64
)
_BYTE_BOUNDARIES = np.array(
    [1 << (8 * byte_index) for byte_index in range(1, 8)], np.uint64
)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-padded big-endian uint64 at each offset of ``data``, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


class Substrings:
    """Substrings of ``data``, where string ``i`` spans ``lengths[i]`` bytes from ``starts[i]``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._octets = read_uint64_windows(data)
        self._starts = starts
        self._lengths = lengths

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string indices in bytewise order and the longest common prefix (LCP) array.

        Each LCP is the number of leading bytes shared with the previous string, or -1 for the first.
        """
        order = self._order()
        return order, np.concatenate(
            [[-1], self.common_prefixes(order[:-1], order[1:])]
        )

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length in bytes for each pair of string indices."""
        limit = np.minimum(self._lengths[left], self._lengths[right])
        lcp = limit.astype(np.int64)
        pending = np.arange(len(left))
        depth = 0
        while len(pending := pending[limit[pending] > depth]):
            diff_bits = self._read(left[pending], depth) ^ self._read(
                right[pending], depth
            )
            differs = diff_bits != 0
            equal_bytes = 7 - np.searchsorted(
                _BYTE_BOUNDARIES, diff_bits[differs], "right"
            )
            lcp[pending[differs]] = depth + equal_bytes
            pending, depth = pending[~differs], depth + 8
        return np.minimum(lcp, limit)

    def _order(self) -> np.ndarray:
        order = np.arange(len(self._starts))
        positions, string_ids = order.copy(), order.copy()
        partition_ids = np.zeros_like(order)
        depths = np.zeros_like(order)
        rng = np.random.default_rng(0)
        while len(string_ids):
            tokens = self._tokens(string_ids, depths)
            run_starts, sizes = find_runs(partition_ids)
            pivots = np.repeat(tokens[run_starts + rng.integers(sizes)], sizes)
            partition_ids = (
                3 * np.repeat(run_starts, sizes) + (tokens > pivots) - (tokens < pivots)
            )
            permutation = np.argsort(partition_ids, kind="stable")
            # Only strings whose token equals the pivot advance to their next token.
            depths += _TOKEN_BYTES * (tokens == pivots)[permutation]
            string_ids = string_ids[permutation]
            partition_ids = partition_ids[permutation]
            order[positions] = string_ids
            is_first = is_run_start(partition_ids)
            is_singleton = is_first & np.append(is_first[1:], True)
            is_pending = ~is_singleton & (depths <= self._lengths[string_ids])
            positions = positions[is_pending]
            string_ids = string_ids[is_pending]
            partition_ids = partition_ids[is_pending]
            depths = depths[is_pending]
        return order

    def _tokens(self, string_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        byte_counts = np.minimum(self._lengths[string_ids] - depths, _TOKEN_BYTES)
        return self._read(string_ids, depths) & _MASKS[
            byte_counts
        ] | byte_counts.astype(np.uint64)

    def _read(self, string_ids: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        return self._octets[self._starts[string_ids] + depths].astype(np.uint64)
