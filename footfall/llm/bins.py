"""Bin packing for integer lengths, with lower bounds that can prove a packing optimal."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_DUAL_FEASIBLE_PARAMS = np.arange(1, 21)[:, None]


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin that fits. Return zero-based bin IDs."""
    bin_ids = np.empty(len(lengths), np.int64)
    num_bins = 0
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            bin_id = num_bins
            residual = capacity
            num_bins = num_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        bin_ids[item] = bin_id
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bin_ids


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual-feasible function transforms the lengths so that items that fit in one bin still fit,
    which makes the transformed total a valid bound. This evaluates two families from Fekete and
    Schepers, "New Classes of Fast Lower Bounds for Bin Packing Problems" (2001).
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    length = np.arange(capacity + 1)
    # Items below the threshold count as zero; items above capacity - threshold count as a full bin.
    threshold = np.arange(1, (capacity + 1) // 2 + 1)
    cum_volume = np.cumsum(counts * length)
    cum_counts = np.cumsum(counts)
    mid_volume = cum_volume[capacity - threshold] - cum_volume[threshold - 1]
    threshold_bounds = (
        cum_counts[-1]
        - cum_counts[capacity - threshold]
        + _ceil_divide(mid_volume, capacity)
    )
    # For each k, round lengths down to units of 1/(k + 1) of a bin, then weight each unit as 1/k.
    k = _DUAL_FEASIBLE_PARAMS
    quotient, remainder = np.divmod(length * (k + 1), capacity)
    rounded = np.where(remainder == 0, length * k, quotient * capacity)
    rounding_bounds = _ceil_divide(rounded @ counts, k.ravel() * capacity)
    return int(max(threshold_bounds.max(), rounding_bounds.max()))


def repack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, packing exact fits of up to three items before using best fit.

    Best fit alone uses up the short items early, leaving none to fill the final gaps. To avoid
    this, the longest item's bin is filled with the lengths that have the most items remaining.
    """
    remaining_counts = np.bincount(lengths, minlength=capacity + 1)
    order = np.argsort(lengths, kind="stable")
    offsets = np.cumsum(remaining_counts) - remaining_counts
    bin_ids, num_bins = np.full(len(lengths), -1), 0
    for longest in np.flatnonzero(remaining_counts)[::-1].tolist():
        while remaining_counts[longest]:
            remaining_counts[longest] -= 1
            fill_lengths = _find_exact_fit(remaining_counts, capacity - longest)
            if fill_lengths is None:
                remaining_counts[longest] = 0
                break
            bin_ids[order[offsets[longest] + remaining_counts[longest]]] = num_bins
            for length in fill_lengths:
                remaining_counts[length] -= 1
                bin_ids[order[offsets[length] + remaining_counts[length]]] = num_bins
            num_bins += 1
    bin_ids[bin_ids < 0] = num_bins + best_fit_decreasing(
        lengths[bin_ids < 0], capacity
    )
    return bin_ids


def _find_exact_fit(counts: np.ndarray, residual: int) -> tuple[int, ...] | None:
    """Return up to two lengths available in ``counts`` that sum to ``residual``, or None."""
    if residual == 0:
        return ()
    if counts[residual]:
        return (residual,)
    pair_counts = np.minimum(counts[: residual + 1], counts[residual::-1])
    if residual % 2 == 0:
        pair_counts[residual // 2] //= 2
    shorter = int(pair_counts.argmax())
    return (shorter, residual - shorter) if pair_counts[shorter] else None


def _ceil_divide(numerator, denominator):
    return -(-numerator // denominator)
