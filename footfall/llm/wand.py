"""An inverted index that uses block-max WAND to find every entry meeting a score threshold.

The method is from Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
Unlike in top-k retrieval the threshold is fixed, so no qualifying entry is pruned. The search is
vectorized: the cursors of many queries advance together through array operations.

The blocks of a posting list cover equal-width entry ranges, so block lookup is a bit shift instead
of a search (Dimopoulos, Nepomnyachiy and Suel, 2013). Longer lists use narrower blocks.
"""

import numpy as np
import pandas as pd

from footfall.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    is_run_start,
    find_runs,
)

BLOCKS_PER_POSTING = 2

# A cursor packs (query, current entry, posting) into one integer and sorts in that order.
_BITS = 22
_MASK = (1 << _BITS) - 1
MAX_POSTINGS = 1 << (_BITS - 1)
# Upper bounds are differences of long cumulative sums, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-7


class BlockMaxIndex:
    """An index of (term, entry, impact) postings, scored by summing the query terms' impacts."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        if len(terms) >= MAX_POSTINGS:
            raise ValueError(f"An index holds fewer than {MAX_POSTINGS} postings.")
        unique_terms, term_ids = np.unique(terms, return_inverse=True)
        self._terms = pd.Index(unique_terms)
        # Every posting list ends with a sentinel entry greater than all real entries.
        self._beyond = int(entries.max(initial=0)) + 1
        sentinel_keys = np.arange(len(unique_terms)) << _BITS | self._beyond
        keys = np.concatenate([term_ids << _BITS | entries, sentinel_keys])
        order = np.argsort(keys)
        keys = keys[order]
        self._impacts = np.append(impacts, np.zeros(len(sentinel_keys)))[order]
        self._entries = keys & _MASK
        self._firsts, list_sizes = find_runs(keys >> _BITS)
        reversed_impacts = pd.Series(self._impacts[::-1]).groupby(keys[::-1] >> _BITS)
        self._most_ahead = reversed_impacts.cummax().to_numpy()[::-1].copy()

        shifts = (
            np.log2(self._beyond / (BLOCKS_PER_POSTING * list_sizes))
            .clip(0)
            .astype(np.int64)
        )
        block_counts = (self._beyond >> shifts) + 1
        self._shifts = np.repeat(shifts, list_sizes)
        self._first_blocks = np.repeat(counts_to_offsets(block_counts)[:-1], list_sizes)
        self._block_max = np.zeros(block_counts.sum())
        np.maximum.at(
            self._block_max,
            self._first_blocks + (self._entries >> self._shifts),
            self._impacts,
        )
        block_starts = concat_ranges(0, block_counts) << np.repeat(shifts, block_counts)
        self._block_postings = np.searchsorted(
            keys, counts_to_parent_indices(block_counts) << _BITS | block_starts
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id (its posting list index), or -1 if the term is not indexed."""
        return self._terms.get_indexer(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, entry, score) arrays for all scores at or above ``threshold``.

        Query ``query_ids[i]`` contains the term ``term_ids[i]``. Duplicate terms in a query count
        once. Query ids must be less than ``2 ** 19``.
        """
        cursors = np.sort(self._cursors(query_ids, self._firsts[term_ids]))
        cursors = cursors[is_run_start(cursors)]
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        while len(cursors):
            cursors, hits = self._step(cursors, threshold)
            results.append(hits)
        return tuple(map(np.concatenate, zip(*results)))

    def _cursors(self, query_ids: np.ndarray, postings: np.ndarray) -> np.ndarray:
        return (query_ids << _BITS | self._entries[postings]) << _BITS | postings

    def _step(self, cursors: np.ndarray, threshold: float):
        """Find each query's pivot, score it if it passes the block-max check, and move past it."""
        query_starts, query_sizes = find_runs(cursors >> 2 * _BITS)
        query_ids = cursors[query_starts] >> 2 * _BITS

        def get_entries(positions: np.ndarray) -> np.ndarray:
            entries = cursors.take(positions, mode="clip") >> _BITS & _MASK
            return np.where(
                positions < query_starts + query_sizes, entries, self._beyond
            )

        # The pivot is the first entry at which the cumulative upper bound reaches the threshold.
        max_impacts = self._most_ahead[cursors & _MASK]
        upper_bounds = np.cumsum(max_impacts)
        required_bounds = (
            upper_bounds[query_starts]
            - max_impacts[query_starts]
            + threshold
            - _SCORE_TOLERANCE
        )
        pivots = get_entries(
            np.searchsorted(upper_bounds, required_bounds).clip(query_starts)
        )
        is_active = pivots < self._beyond
        past_pivot = np.searchsorted(
            cursors, (query_ids << _BITS | pivots + 1) << _BITS
        )
        counts = (past_pivot - query_starts) * is_active
        cursor_indices = concat_ranges(query_starts, counts)
        query_indices = counts_to_parent_indices(counts)

        postings = cursors[cursor_indices] & _MASK
        shifts = self._shifts[postings]
        first_blocks = self._first_blocks[postings]
        blocks = pivots[query_indices] >> shifts
        block_bounds = np.bincount(
            query_indices, self._block_max[first_blocks + blocks], len(query_starts)
        )
        is_candidate = block_bounds >= threshold - _SCORE_TOLERANCE
        # If the bound is too low, nothing qualifies until a block ends or another list contributes.
        next_entries = get_entries(past_pivot)
        np.minimum.at(next_entries, query_indices, blocks + 1 << shifts)

        targets = np.where(is_candidate, pivots, next_entries)[query_indices]
        postings = self._advanced(
            self._block_postings[first_blocks + (targets >> shifts)], targets
        )
        is_scored = is_candidate[query_indices] & (self._entries[postings] == targets)
        scores = np.bincount(
            query_indices[is_scored],
            self._impacts[postings[is_scored]],
            len(query_starts),
        )
        hit_indices = np.flatnonzero(scores >= threshold)

        postings += is_scored
        cursors[cursor_indices] = self._cursors(query_ids[query_indices], postings)
        keep_mask = np.repeat(is_active, query_sizes)
        keep_mask[cursor_indices] = self._entries[postings] < self._beyond
        return np.sort(cursors.compress(keep_mask), kind="stable"), (
            query_ids[hit_indices],
            pivots[hit_indices],
            scores[hit_indices],
        )

    def _advanced(self, postings: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Advance each of ``postings`` in place to the first entry at or after its target."""
        pending = np.flatnonzero(self._entries[postings] < targets)
        while len(pending):
            postings[pending] += 1
            pending = pending[self._entries[postings[pending]] < targets[pending]]
        return postings
