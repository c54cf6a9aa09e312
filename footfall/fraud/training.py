"""Gradient-boosted tree training with MLlib, tuning the number of trees on validation data."""

import math
import re
import statistics
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.fraud.features import LABEL_COLUMN, assemble_features
from footfall.fraud.matrices import TreeMatrices, apply_matrix_udf
from footfall.fraud.metrics import roc_auc
from footfall.fraud.model import SplitCondition, Leaf, TreeModel
from footfall.fraud.splits import SEED
from footfall.session import materialize, run_concurrently

# MLlib rejects missing and infinite values. Missing values are replaced with this sentinel, which
# is below any real value, and infinite values are clipped to the same magnitude.
_MISSING_SENTINEL = -1e30
# MLlib samples per partition, so the partition count depends on the row count, never the cluster.
# Every level of every tree is a Spark job, so only a few small tasks are worth the overhead.
_ROWS_PER_TASK = 1_000_000
_ROWS_PER_SMALL_TASK = 20_000
_MOST_SMALL_TASKS = 8
# Duplicate rows are shuffled in chunks of this size, so no single task has to explode them all.
_BUNDLE_ROWS = 1000
# Matches one line of a tree's debug string: a split branch or a leaf. Indentation gives the depth.
_TREE_NODE_PATTERN = re.compile(
    r"^  ( *)(?:\w+ \(feature (\d+) (<=|>) (\S+)\)|Predict: (\S+))$", re.MULTILINE
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The defaults are those used for a release."""

    max_rounds: int = 5
    max_depth: int = 5
    learning_rate: float = 0.5
    row_sample: float = 0.75
    feature_sample: float = 0.75
    # MLlib does not regularize leaf values, so leaves with very few rows would overfit.
    min_leaf_rows: int = 10
    folds: int = 3
    patience: int = 3
    seed: int = SEED


# The two hyperparameter sets compared during model selection for a release.
CANDIDATE_SETTINGS = {
    "release": TrainingSettings(),
    "default": TrainingSettings(
        max_rounds=100,
        max_depth=3,
        learning_rate=0.2,
        row_sample=0.9,
        feature_sample=0.8,
    ),
}


class RoundScore(NamedTuple):
    """Validation AUC across folds after one boosting round; None if undefined for every fold."""

    round_no: int
    auc_mean: float | None
    auc_std: float | None


def fit(
    train: DataFrame,
    features: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> TreeModel:
    """Fit exactly ``settings.max_rounds`` trees to the encoded, labelled rows in ``train``."""
    return _fit(_prepare_training_data(train, features, settings), features, settings)


def cross_validate(
    train: DataFrame,
    features: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> list[RoundScore]:
    """Score each boosting round, stopping after ``settings.patience`` rounds without improvement."""
    train_folds, validation_folds = _split_folds(
        _prepare_training_data(train, features, settings), settings
    )
    scores, _ = _search_boosting_rounds(
        train_folds, validation_folds, features, settings
    )
    return scores


def fit_cross_validated(
    train: DataFrame,
    features: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> TreeModel:
    """Fit a model with the number of trees selected by cross-validation."""
    examples = _prepare_training_data(train, features, settings)
    train_folds, validation_folds = _split_folds(examples, settings)
    scores, models = _search_boosting_rounds(
        [*train_folds, examples], validation_folds, features, settings
    )
    return models[-1].first_trees(find_best_round(scores))


def fit_with_early_stopping(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    candidates: Sequence[TrainingSettings],
) -> list[TreeModel]:
    """Fit one model per candidate, adding trees until the loss on ``validation`` stops improving.

    This needs a single fit, whereas cross-validation needs one per fold plus one for the final model.
    """
    spark = train.sparkSession
    examples, validation_examples = run_concurrently(
        spark,
        *[
            partial(_prepare_training_data, df, features, candidates[0])
            for df in (train, validation)
        ],
    )
    flagged_df = examples.withColumn("held_out", F.lit(False))
    flagged_df = flagged_df.union(
        validation_examples.withColumn("held_out", F.lit(True))
    )
    stopping = {"validationIndicatorCol": "held_out", "validationTol": 0.0}
    fit_tasks = [
        partial(_fit, flagged_df, features, settings, **stopping)
        for settings in candidates
    ]
    if examples.isEmpty() or validation_examples.isEmpty():
        fit_tasks = [
            partial(_fit, examples, features, settings) for settings in candidates
        ]
    return run_concurrently(spark, *fit_tasks)


def find_best_round(scores: Sequence[RoundScore]) -> int:
    """Return the earliest round with the highest mean AUC."""
    return max(scores, key=lambda score: score.auc_mean or 0).round_no


def from_mllib(
    mllib_model: GBTClassificationModel, features: Sequence[str]
) -> TreeModel:
    """Convert a fitted MLlib model to an equivalent table of leaves."""
    leaves = []
    for tree_no, (tree, weight) in enumerate(
        zip(mllib_model.trees, mllib_model.treeWeights), start=1
    ):
        path = []
        for (
            indent,
            feature_index,
            comparison,
            threshold,
            prediction,
        ) in _TREE_NODE_PATTERN.findall(tree.toDebugString):
            del path[len(indent) :]
            if prediction:
                # MLlib's margins are half the log-odds.
                leaves.append(
                    Leaf(tree_no, 2 * weight * float(prediction), tuple(path))
                )
                continue
            above_threshold = math.nextafter(float(threshold), math.inf)
            branches = {
                "<=": (None, above_threshold, True),
                ">": (above_threshold, None, False),
            }
            path.append(
                SplitCondition(features[int(feature_index)], *branches[comparison])
            )
    return TreeModel(tuple(leaves))


def _prepare_training_data(
    train: DataFrame, features: Sequence[str], settings: TrainingSettings
) -> DataFrame:
    """Convert ``train`` to vectors of ``features``, each with a pseudorandom key in ``lot``.

    Keys, partitioning and row order depend only on the values, so training is reproducible
    regardless of the input layout. Duplicate rows are counted and then numbered to give each its
    own key, so they are sampled and assigned to folds independently and spread across all tasks.
    """
    row_count = train.count()
    num_small_tasks = min(
        math.ceil(row_count / _ROWS_PER_SMALL_TASK), _MOST_SMALL_TASKS
    )
    lower_bound = F.lit(_MISSING_SENTINEL)
    upper_bound = F.lit(-_MISSING_SENTINEL)
    clipped = F.transform(
        "values", lambda value: F.greatest(lower_bound, F.least(value, upper_bound))
    )
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_BUNDLE_ROWS))
    row_numbers = F.sequence(
        "first", F.least(F.col("first") + (_BUNDLE_ROWS - 1), "copies")
    )
    return materialize(
        train.groupBy(
            LABEL_COLUMN, assemble_features(features, _MISSING_SENTINEL).alias("values")
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("first", F.explode(chunk_starts))
        .repartition(
            max(1, num_small_tasks, math.ceil(row_count / _ROWS_PER_TASK)),
            "values",
            "first",
        )
        .withColumn("number", F.explode(row_numbers))
        .withColumn(
            "lot", F.xxhash64(F.lit(settings.seed), "values", LABEL_COLUMN, "number")
        )
        .sortWithinPartitions("lot")
        .select(LABEL_COLUMN, "lot", array_to_vector(clipped).alias("features"))
    )


def _split_folds(
    examples: DataFrame, settings: TrainingSettings
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the training sets and the validation sets, one of each per fold."""
    fold_filters = [
        F.pmod("lot", F.lit(settings.folds)) == fold for fold in range(settings.folds)
    ]
    return [examples.filter(~cond) for cond in fold_filters], [
        examples.filter(cond) for cond in fold_filters
    ]


def _fit(
    examples: DataFrame,
    features: Sequence[str],
    settings: TrainingSettings,
    **stopping: object,
) -> TreeModel:
    if examples.isEmpty():
        return TreeModel(
            tuple(Leaf(i + 1, 0.0, ()) for i in range(settings.max_rounds))
        )
    classifier = GBTClassifier(
        labelCol=LABEL_COLUMN,
        maxIter=settings.max_rounds,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        featureSubsetStrategy=str(float(settings.feature_sample)),
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
        **stopping,
    )
    return from_mllib(classifier.fit(examples), features)


def _search_boosting_rounds(
    train_sets: Sequence[DataFrame],
    validation_folds: Sequence[DataFrame],
    features: Sequence[str],
    settings: TrainingSettings,
) -> tuple[list[RoundScore], list[TreeModel]]:
    """Return the validation scores up to the early stopping round, and one model per training set.

    Only models with a matching validation fold are scored. MLlib cannot resume training, but a
    longer fit starts with the same trees as a shorter one, so the models are fitted once,
    concurrently, and scored after each tree.
    """
    fit_tasks = [partial(_fit, df, features, settings) for df in train_sets]
    models = run_concurrently(train_sets[0].sparkSession, *fit_tasks)
    scores = _score_rounds(validation_folds, models, features, settings.max_rounds)
    for round_no in range(1, settings.max_rounds):
        if round_no - find_best_round(scores[:round_no]) >= settings.patience:
            return scores[:round_no], models
    return scores, models


def _score_rounds(
    validation_folds: Sequence[DataFrame],
    models: Sequence[TreeModel],
    features: Sequence[str],
    num_rounds: int,
) -> list[RoundScore]:
    def compute_fold_margins(fold: int) -> DataFrame:
        predict_staged = partial(
            TreeMatrices(models[fold], features).staged_margins, trees=num_rounds
        )
        margins = apply_matrix_udf(
            predict_staged, vector_to_array(F.col("features")), len(features)
        )
        stage_margins = F.posexplode(margins).alias("stage", "margin")
        return validation_folds[fold].select(
            F.lit(fold).alias("fold"), LABEL_COLUMN, stage_margins
        )

    margins_df = reduce(
        DataFrame.union, map(compute_fold_margins, range(len(validation_folds)))
    )
    scored_df = margins_df.withColumn("score", 1 / (1 + F.exp(-F.col("margin"))))
    auc_rows = roc_auc(scored_df, ["fold", "stage"]).dropna(subset="auc").collect()
    scores = []
    for stage in range(num_rounds):
        fold_aucs = [row.auc for row in auc_rows if row.stage == stage]
        auc_stats = (
            (statistics.fmean(fold_aucs), statistics.pstdev(fold_aucs))
            if fold_aucs
            else (None, None)
        )
        scores.append(RoundScore(stage + 1, *auc_stats))
    return scores
