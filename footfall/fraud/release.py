"""Model release pipeline: train, save, evaluate and register a model from prepared datasets."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.fraud.datasets import SPLITS, DatasetStore
from footfall.fraud.explain import DEFAULT_NUM_SAMPLES
from footfall.fraud.features import LABEL_COLUMN, FeatureEncoding, assemble_features
from footfall.fraud.metrics import roc_auc
from footfall.fraud.model import TreeModel
from footfall.fraud.monitoring import DriftCheck, ModelRegistry
from footfall.fraud.reports import MIN_AUC, evaluate_model, run_drift_checks
from footfall.fraud.training import (
    CANDIDATE_SETTINGS,
    TrainingSettings,
    fit_cross_validated,
    fit_with_early_stopping,
)
from footfall.tables.files import FileSystemClient


class SplitScore(NamedTuple):
    """Row count and model AUC for a split. The AUC is None unless both classes are present."""

    row_count: int = 0
    auc: float | None = None


class CandidateResult(NamedTuple):
    """Model selection results for one set of hyperparameters."""

    candidate: str
    train_rows: int
    rounds: int
    validation_auc: float | None
    test_auc: float | None
    chosen: bool


class ReleaseResult(NamedTuple):
    """The outcome of a release. ``dppl`` and ``top_feature`` are None if the quality gate fails."""

    train_rows: int
    validation_rows: int
    test_rows: int
    test_auc: float | None
    released: bool
    dppl: float | None = None
    top_feature: str | None = None


def save_model(
    spark: SparkSession, model_dir: str, model: TreeModel, encoding: FeatureEncoding
) -> None:
    """Save the model along with the feature encoding (order and levels) it was trained on."""
    model.save(spark, f"{model_dir}/leaves")
    encoding.save(spark, f"{model_dir}/encoding.json")


def load_model(spark: SparkSession, path: str) -> TreeModel:
    """Load a model from a :func:`save_model` directory or a standalone table of leaves."""
    leaves_path = f"{path}/leaves"
    return TreeModel.load(
        spark, leaves_path if FileSystemClient(spark).exists(leaves_path) else path
    )


def score_splits(
    encoded_df: DataFrame, model: TreeModel, splits: Sequence[str]
) -> dict[str, SplitScore]:
    """Return the row count and model AUC for each of ``splits``."""
    scored_df = model.score(
        encoded_df.filter(F.col("split").isin(*splits)), ["split", LABEL_COLUMN]
    )
    rows = roc_auc(scored_df, ["split"]).collect()
    scores_by_split = {row.split: SplitScore(row.row_count, row.auc) for row in rows}
    return {split: scores_by_split.get(split, SplitScore()) for split in splits}


def train_model(
    datasets: DatasetStore, output: str, settings: TrainingSettings = TrainingSettings()
) -> tuple[TreeModel, dict[str, SplitScore]]:
    """Train with a cross-validated round count, and save the model with ``metrics.json``.

    The train and validation scores are those of the reloaded copy, which is also returned.
    """
    spark = datasets.spark
    splits = ("train", "validation")
    fitted_model = fit_cross_validated(
        datasets.read("train"), datasets.encoding.names, settings
    )
    save_model(spark, output, fitted_model, datasets.encoding)
    model = load_model(spark, output)
    scores = score_splits(datasets.read_splits(splits), model, splits)
    FileSystemClient(spark).write_json(
        f"{output}/metrics.json",
        {
            "hyperparameters": {**asdict(settings), "rounds": model.trees},
            "binary_classification_metrics": {
                f"{split}:auc": {"value": score.auc} for split, score in scores.items()
            },
        },
    )
    return model, scores


def compare_candidates(
    encoded_df: DataFrame,
    encoding: FeatureEncoding,
    output: str,
    candidates: Mapping[str, TrainingSettings] = CANDIDATE_SETTINGS,
) -> list[CandidateResult]:
    """Train every candidate on the same splits, and save the one with the best validation AUC.

    The validation set is also used for early stopping, so only the test AUC is unbiased. The first
    candidate is selected when the AUCs are tied or undefined.
    """
    train_df, validation_df = (
        encoded_df.filter(F.col("split") == split) for split in SPLITS[:2]
    )
    fitted_models = fit_with_early_stopping(
        train_df, validation_df, encoding.names, list(candidates.values())
    )
    models = dict(zip(candidates, fitted_models))
    scores = {
        name: score_splits(encoded_df, model, SPLITS) for name, model in models.items()
    }
    best_candidate = max(
        candidates, key=lambda name: scores[name]["validation"].auc or 0
    )
    save_model(encoded_df.sparkSession, output, models[best_candidate], encoding)
    return [
        CandidateResult(
            name,
            score["train"].row_count,
            models[name].trees,
            score["validation"].auc,
            score["test"].auc,
            name == best_candidate,
        )
        for name, score in scores.items()
    ]


def release_model(
    joined_df: DataFrame,
    output: str,
    registry: ModelRegistry,
    settings: TrainingSettings = TrainingSettings(),
    bias_check: DriftCheck = DriftCheck(),
    importance_check: DriftCheck = DriftCheck(),
    min_auc: float = MIN_AUC,
) -> ReleaseResult:
    """Prepare datasets, train and evaluate a model, and register it if all checks pass.

    The bias and feature importance checks only run if the model passes the quality gate, and any
    drift violation also blocks registration. Baselines are only registered together with their
    model, so a rejected release leaves the registry unchanged.
    """
    checks = {"bias": bias_check, "importance": importance_check}
    for kind, check in checks.items():
        if not check.skip and registry.latest_path(kind) is None:
            raise LookupError(
                f"There is no {kind} baseline yet. Skip that check and register one."
            )
    datasets = DatasetStore.prepare(joined_df, f"{output}/datasets")
    model, scores = train_model(datasets, f"{output}/model", settings)
    evaluation = evaluate_model(
        datasets.read("test"), model, f"{output}/reports", min_auc
    )
    split_sizes = (
        scores["train"].row_count,
        scores["validation"].row_count,
        evaluation.row_count,
    )
    if not evaluation.passed:
        return ReleaseResult(*split_sizes, evaluation.auc, released=False)

    train_df = datasets.read("train")
    reports, changes = run_drift_checks(
        train_df.withColumn("values", assemble_features(datasets.encoding.names)),
        model,
        datasets.encoding.names,
        registry,
        f"{output}/reports",
        *[replace(check, register_baseline=False) for check in checks.values()],
        keep=[LABEL_COLUMN, "values"],
        samples=DEFAULT_NUM_SAMPLES,
    )
    released = not any(change.drifted for change in changes)
    dppl = reports["bias"]["metrics"]["dppl"]
    importance = reports["importance"]["metrics"]
    if released:
        for kind, check in checks.items():
            if check.register_baseline:
                registry.register(kind, reports[kind])
        aucs = {f"{split}_auc": score.auc for split, score in scores.items()}
        entry = {
            "model": f"{output}/model",
            "reports": f"{output}/reports",
            "metrics": {**aucs, "test_auc": evaluation.auc, "dppl": dppl},
            "baselines": {kind: registry.latest_path(kind) for kind in reports},
        }
        registry.register("model", entry)
    top_feature = max(importance, key=lambda name: importance[name] or 0)
    return ReleaseResult(*split_sizes, evaluation.auc, released, dppl, top_feature)
