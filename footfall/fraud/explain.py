"""Shapley values that decompose each row's score into per-feature attributions.

The value of a coalition is the model's score with the coalition's features taken from the row and
the rest from a baseline. The exact method takes a weighted sum over all coalitions. The sampled
method uses random feature permutations (Strumbelj and Kononenko, 2014). The caller chooses the
method; both are row-wise transformations that need no shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.fraud.features import assemble_features
from footfall.fraud.matrices import TreeMatrices, apply_matrix_udf
from footfall.fraud.model import TreeModel
from footfall.fraud.splits import SEED
from footfall.functions.columns import quoted

DEFAULT_NUM_SAMPLES = 100
MAX_EXACT_FEATURES = 12

_PERMUTATION_POOL_SIZE = 1021

Baseline = Mapping[str, float | None]


def compute_feature_means(
    encoded: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Return each feature's mean, ignoring nulls. This is the standard attribution baseline."""
    means = F.array(*[F.avg(quoted(name)) for name in features])
    return dict(zip(features, encoded.agg(means).first()[0]))


def explain(
    encoded: DataFrame,
    model: TreeModel,
    baseline: Baseline,
    passthrough_cols: Sequence[str] = (),
    samples: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return ``passthrough_cols``, ``attributions``, ``score`` and the baseline's ``base_score``.

    ``attributions`` is an array in the key order of ``baseline`` that sums to
    ``score - base_score``. If ``samples`` is given, it is estimated from that many coalitions per
    row. Otherwise it is exact, which requires a model with at most :data:`MAX_EXACT_FEATURES`
    features. Features that the model never splits on get 0.
    """
    model_features = model.features
    baseline_features = list(baseline)
    trees = TreeMatrices(model, model_features)
    baseline_values = np.array(
        [baseline[feature] for feature in model_features], dtype=float
    )
    if samples is None:
        coalitions, weights = _enumerate_coalitions(len(model_features))
        attribution_fn = partial(
            trees.weighted_scores, coalitions=coalitions, weights=weights
        )
    else:
        permutations = _sample_antithetic_permutations(len(model_features), seed)
        attribution_fn = partial(
            trees.sampled_attributions, orders=permutations, samples=samples
        )
    output_indices = [*map(baseline_features.index, model_features), -2, -1]

    def explain_batch(rows: np.ndarray) -> np.ndarray:
        output = np.zeros((len(rows), len(baseline_features) + 2))
        output[:, output_indices] = attribution_fn(rows, baseline_values)
        return output

    result = apply_matrix_udf(
        explain_batch, assemble_features(model_features), len(model_features)
    )
    return encoded.select(*passthrough_cols, result.alias("_result")).select(
        *passthrough_cols,
        F.slice("_result", 1, len(baseline_features)).alias("attributions"),
        F.element_at("_result", -2).alias("score"),
        F.element_at("_result", -1).alias("base_score"),
    )


def explode_attributions(explained: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode ``attributions`` into one row per ``feature`` with its ``attribution``.

    Magnitudes below 1e-9 are floating-point noise and are set to 0.
    """
    passthrough_cols = [name for name in explained.columns if name != "attributions"]
    value = F.col("_value")
    return explained.select(
        *passthrough_cols, F.posexplode("attributions").alias("_place", "_value")
    ).select(
        *passthrough_cols,
        F.lit(list(features)).cast("array<string>")[F.col("_place")].alias("feature"),
        F.when(F.abs(value) < 1e-9, 0.0).otherwise(value).alias("attribution"),
    )


def compute_feature_importance(
    explained: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Return each feature's mean absolute attribution, which is None if there are no rows."""
    mean_abs_exprs = [
        F.avg(F.abs(F.col("attributions")[i])) for i in range(len(features))
    ]
    return dict(zip(features, explained.agg(F.array(*mean_abs_exprs)).first()[0]))


def _enumerate_coalitions(num_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask for every coalition, from empty to full, and its weight in each output.

    The outputs are the Shapley values, followed by the values of the full and empty coalitions.
    """
    if num_features > MAX_EXACT_FEATURES:
        raise ValueError(
            f"{num_features} features are too many for exact values; pass samples."
        )
    masks = (
        np.arange(2**num_features)[:, None] >> np.arange(num_features) & 1
    ).astype(bool)
    sizes_without_feature = masks.sum(axis=1, keepdims=True) - masks
    weight_by_size = np.array(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    full_and_empty = [masks.all(axis=1), ~masks.any(axis=1)]
    return masks, np.column_stack(
        [
            np.where(masks, 1, -1) * weight_by_size[sizes_without_feature],
            *full_and_empty,
        ]
    )


def _sample_antithetic_permutations(num_features: int, seed: int) -> np.ndarray:
    """Sample permutations as feature ranks, each followed by its reverse to reduce variance."""
    ranks = (
        np.random.default_rng(seed)
        .random((_PERMUTATION_POOL_SIZE, num_features))
        .argsort()
    )
    return np.stack([ranks, num_features - 1 - ranks], axis=1).reshape(
        2 * _PERMUTATION_POOL_SIZE, num_features
    )
