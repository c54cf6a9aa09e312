"""Jobs that write JSON reports on model evaluation, bias, feature importance and drift."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.fraud.explain import (
    Baseline,
    explain,
    compute_feature_means,
    compute_feature_importance,
)
from footfall.fraud.features import LABEL_COLUMN, FeatureEncoding
from footfall.fraud.metrics import (
    DEFAULT_FACET,
    DEFAULT_THRESHOLD,
    compute_bias_metrics,
    roc_auc,
)
from footfall.fraud.model import TreeModel
from footfall.fraud.monitoring import MetricChange, DriftCheck, ModelRegistry
from footfall.session import run_concurrently
from footfall.tables.files import FileSystemClient

# Minimum test AUC required to release a model.
MIN_AUC = 0.7


class EvaluationResult(NamedTuple):
    """A model's AUC on the test set, and whether it passes the quality gate."""

    row_count: int
    positives: int
    auc: float | None
    passed: bool


def encode_for_reports(
    joined_df: DataFrame, model: TreeModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode the model's features and the default facet for claims joined to policyholders."""
    return FeatureEncoding.for_names(
        sorted({*model.features, DEFAULT_FACET}), joined_df
    ).encode(joined_df, keep)


def evaluate_model(
    test_df: DataFrame, model: TreeModel, output: str, min_auc: float = MIN_AUC
) -> EvaluationResult:
    """Write ``evaluation.json`` for encoded, labelled rows, and run the quality gate on that file."""
    row_count, positives, auc = roc_auc(model.score(test_df, [LABEL_COLUMN])).first()
    fs = FileSystemClient(test_df.sparkSession)
    path = f"{output}/evaluation.json"
    metrics = {"roc_auc": {"value": auc}}
    fs.write_json(
        path,
        {"classification_metrics": metrics, "rows": row_count, "positives": positives},
    )
    return EvaluationResult(
        row_count, positives, auc, passes_quality_gate(fs.read_json(path), min_auc)
    )


def passes_quality_gate(report: Mapping, min_auc: float = MIN_AUC) -> bool:
    """Return whether the evaluation report's AUC meets the minimum required for release."""
    auc = report["classification_metrics"]["roc_auc"]["value"]
    return auc is not None and auc >= min_auc


def report_bias(
    encoded_df: DataFrame,
    model: TreeModel,
    output: str,
    facet: str = DEFAULT_FACET,
    threshold: float = DEFAULT_THRESHOLD,
) -> dict:
    """Write and return ``bias.json``, comparing favourable rates for ``facet`` and other rows."""
    if facet not in encoded_df.columns:
        # The level was absent from the data when the encoding was fitted.
        encoded_df = encoded_df.withColumn(facet, F.lit(0))
    group_metrics = (
        compute_bias_metrics(model.score(encoded_df, [facet]), facet, threshold)
        .first()
        .asDict()
    )
    report = {
        "settings": {"facet": facet, "favourable_label": 0, "threshold": threshold},
        "metrics": {"dppl": group_metrics.pop("dppl")},
        "groups": group_metrics,
    }
    FileSystemClient(encoded_df.sparkSession).write_json(f"{output}/bias.json", report)
    return report


def report_importance(
    encoded_df: DataFrame,
    model: TreeModel,
    output: str,
    baseline: Baseline,
    keep: Sequence[str] | None = None,
    samples: int | None = None,
) -> dict:
    """Write and return ``importance.json``: the mean absolute attribution of each feature.

    If ``keep`` is given, per-row attributions are written with those columns as Parquet under
    ``attributions``. Each array follows the feature order of the report's ``baseline``.
    """
    spark = encoded_df.sparkSession
    attributions_df = explain(encoded_df, model, baseline, keep or (), samples)
    if keep is not None:
        attributions_df.write.parquet(f"{output}/attributions")
        attributions_df = spark.read.schema(attributions_df.schema).parquet(
            f"{output}/attributions"
        )
    report = {
        "settings": {"samples": samples or "exact", "aggregation": "mean_abs"},
        "metrics": compute_feature_importance(attributions_df, list(baseline)),
        "baseline": dict(baseline),
    }
    FileSystemClient(spark).write_json(f"{output}/importance.json", report)
    return report


def run_drift_checks(
    encoded_df: DataFrame,
    model: TreeModel,
    features: Sequence[str],
    registry: ModelRegistry,
    output: str,
    bias_check: DriftCheck = DriftCheck(),
    importance_check: DriftCheck = DriftCheck(),
    keep: Sequence[str] | None = None,
    samples: int | None = None,
) -> tuple[dict[str, dict], list[MetricChange]]:
    """Report on bias and importance, compare with the baselines and write ``violations.json``.

    When importance is compared, absent features take the means stored with its baseline, so that
    both sides are measured from the same point. Returns the reports by kind, and the changes.
    """
    means = {} if importance_check.skip else registry.latest("importance")["baseline"]
    missing_features = [name for name in features if name not in means]
    if missing_features:
        means |= compute_feature_means(encoded_df, missing_features)
    baseline = {name: means[name] for name in features}
    reports = {}
    reports["bias"], reports["importance"] = run_concurrently(
        encoded_df.sparkSession,
        lambda: report_bias(encoded_df, model, output),
        lambda: report_importance(encoded_df, model, output, baseline, keep, samples),
    )
    changes = []
    for kind, check in (("bias", bias_check), ("importance", importance_check)):
        changes += registry.changes(kind, reports[kind], check)
        if check.register_baseline:
            registry.register(kind, reports[kind])
    violations = [change._asdict() for change in changes if change.drifted]
    FileSystemClient(encoded_df.sparkSession).write_json(
        f"{output}/violations.json", violations
    )
    return reports, changes
