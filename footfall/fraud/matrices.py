"""Vectorized tree scoring with NumPy inside Spark tasks.

Cross-validation needs a row's score after every tree, and Shapley values need it for every
feature coalition. Computing these on Arrow batches avoids exploding the row once per score.
"""

import sys
from collections.abc import Callable, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

if TYPE_CHECKING:
    from footfall.fraud.model import TreeModel

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TreeMatrices:
    """A tree model as NumPy arrays. Input columns follow ``features``, with NaN for missing."""

    def __init__(self, model: "TreeModel", features: Sequence[str]):
        conditions = list(
            dict.fromkeys(cond for leaf in model.leaves for cond in leaf.tests)
        )
        condition_to_id = {cond: index for index, cond in enumerate(conditions)}
        self.feature = np.array(
            [features.index(cond.feature) for cond in conditions], dtype=int
        )
        self.low = np.array([cond.low for cond in conditions], dtype=float)
        self.high = np.array([cond.high for cond in conditions], dtype=float)
        self.if_missing = np.array([cond.if_missing for cond in conditions], dtype=bool)
        self.leaves = [
            (leaf.tree_no, leaf.value, [condition_to_id[cond] for cond in leaf.tests])
            for leaf in model.leaves
        ]

    def staged_margins(self, rows: np.ndarray, trees: int) -> np.ndarray:
        """Return each row's cumulative log-odds after each boosting round from 1 to ``trees``."""
        fails = self._fails(rows)
        margins = np.zeros((trees, len(rows)))
        for tree_no, value, cond_ids in self.leaves:
            margins[tree_no - 1] += value * ~fails[cond_ids].any(axis=0)
        return margins.cumsum(axis=0).T

    def weighted_scores(
        self,
        rows: np.ndarray,
        baseline: np.ndarray,
        coalitions: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Score each row under all ``coalitions`` and multiply by the ``weights`` matrix.

        Features in a coalition use the row's values; all others use the baseline's.
        """
        fails, row_to_pattern = self._patterns(rows)
        baseline_fails = self._fails(baseline[None, :])[:, 0]
        in_coalition = coalitions[:, self.feature]
        margins = np.zeros((len(coalitions), fails.shape[1]))
        for _, value, cond_ids in self.leaves:
            reachable = ~(baseline_fails[cond_ids] & ~in_coalition[:, cond_ids]).any(
                axis=1
            )
            row_fails = (
                in_coalition[reachable][:, cond_ids, None] & fails[cond_ids]
            ).any(axis=1)
            margins[reachable] += value * ~row_fails
        scores = np.exp(-np.logaddexp(0, -margins))
        return (scores.T @ weights)[row_to_pattern]

    def sampled_attributions(
        self, rows: np.ndarray, baseline: np.ndarray, orders: np.ndarray, samples: int
    ) -> np.ndarray:
        """Return each row's estimated Shapley values, followed by its score and the baseline score.

        Each estimate is the feature's mean marginal contribution over the random permutations in
        ``orders``. A feature that satisfies the same split conditions as the baseline has no effect
        and consumes no samples. Each row uses as many permutations of its remaining features as a
        budget of ``samples`` model evaluations allows, and at least one.
        """
        fails, row_to_pattern = self._patterns(rows)
        baseline_fails = self._fails(baseline[None, :])[:, 0]
        is_relevant = np.zeros((len(baseline), fails.shape[1]), bool)
        np.logical_or.at(is_relevant, self.feature, fails != baseline_fails[:, None])
        num_permutations = (samples // (is_relevant.sum(axis=0) - 1).clip(1)).clip(1)
        # Permutations come in antithetic (reversed) pairs; each pattern has its own start offset.
        num_permutations -= (num_permutations % 2) * (num_permutations > 1)
        offsets = 2 * (np.arange(1, len(fails) + 1) ** 2 @ fails)
        totals = np.zeros((fails.shape[1], len(baseline) + 2))
        for iteration in range(num_permutations.max(initial=0)):
            active_ids = np.flatnonzero(num_permutations > iteration)
            ranks = orders[(offsets[active_ids] + iteration) % len(orders)]
            scores = self._scores_as_features_join(
                fails[:, active_ids], baseline_fails, ranks
            )
            totals[active_ids, :-2] += np.take_along_axis(
                np.diff(scores), ranks, axis=1
            )
            totals[active_ids, -2:] += scores[:, [-1, 0]]
        return (totals / num_permutations[:, None])[row_to_pattern]

    def _scores_as_features_join(
        self, fails: np.ndarray, baseline_fails: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Return each pattern's scores after adding 0, 1, 2... features in order of ``ranks``.

        A leaf becomes active once every condition the baseline fails has switched to the row's
        value, and stays active until the first condition the row fails switches.
        """
        pattern_ids = np.arange(len(ranks))
        num_steps = ranks.shape[1] + 1
        switch_steps = ranks.T[self.feature] + 1
        fail_steps = np.where(fails, switch_steps, num_steps)
        margin_deltas = np.zeros((len(ranks), num_steps + 1))
        for _, value, cond_ids in self.leaves:
            start = switch_steps[cond_ids][baseline_fails[cond_ids]].max(
                axis=0, initial=0
            )
            end = fail_steps[cond_ids].min(axis=0, initial=num_steps)
            active_ids = pattern_ids[start < end]
            margin_deltas[active_ids, start[active_ids]] += value
            margin_deltas[active_ids, end[active_ids]] -= value
        return np.exp(-np.logaddexp(0, -margin_deltas[:, :-1].cumsum(axis=1)))

    def _patterns(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate rows that fail the same conditions, since they score identically.

        Returns the distinct failure patterns as columns, and each row's pattern index.
        """
        fails = self._fails(rows)
        packed = np.packbits(np.vstack([fails, np.ones(len(rows), dtype=bool)]), axis=0)
        keys = np.ascontiguousarray(packed.T).view(f"V{len(packed)}").ravel()
        _, unique_indices, row_to_pattern = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return fails[:, unique_indices], row_to_pattern

    def _fails(self, rows: np.ndarray) -> np.ndarray:
        """Return a boolean mask of failed split conditions, with shape (conditions, rows).

        An absent bound is stored as NaN, so comparisons against it are always false.
        """
        values = rows.T[self.feature]
        out_of_range = (values < self.low[:, None]) | (values >= self.high[:, None])
        return out_of_range | (np.isnan(values) & ~self.if_missing[:, None])


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], array_col: Column, width: int
) -> Column:
    """Apply ``func`` to each Arrow batch of ``array_col``, as a matrix with one array per row."""

    @F.arrow_udf("array<double>")
    def apply_to_batch(arrays: pa.Array) -> pa.Array:
        result = func(arrays.flatten().to_numpy().reshape(len(arrays), width))
        offsets = np.arange(len(arrays) + 1) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return apply_to_batch(array_col)
