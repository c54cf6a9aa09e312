"""CLI entry points for the fraud jobs."""

from argparse import Namespace
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.options import (
    BATCH_OPTION,
    OUTPUT_OPTION,
    RESTART_OPTION,
    CommandGroup,
    interval,
    option,
)
from footfall.fraud import release as releasing
from footfall.fraud import reports
from footfall.fraud.datasets import DatasetStore
from footfall.fraud.explain import DEFAULT_NUM_SAMPLES, compute_feature_means
from footfall.fraud.features import (
    LABEL_COLUMN,
    ROW_KEY,
    join_policyholders,
    is_labelled,
)
from footfall.fraud.model import TreeModel
from footfall.fraud.monitoring import DRIFT_TOLERANCE, DriftCheck, ModelRegistry
from footfall.fraud.scoring import ClaimScorer
from footfall.fraud.splits import TEST_FRACTION, VALIDATION_FRACTION
from footfall.fraud.training import TrainingSettings
from footfall.schemas import TABLE_SCHEMAS
from footfall.sources.csv_exports import read_export
from footfall.sources.feeds import read_feed_stream, read_feed
from footfall.streaming.runner import DEFAULT_INTERVAL, await_queries

commands = CommandGroup()

_INPUT_OPTIONS = (
    option("--claims", "file or folder of claims"),
    option("--holders", "file or folder of policyholders"),
    option("--format", "format of the inputs", "csv", choices=("csv", "parquet")),
    option(
        "--single-line",
        "no CSV value has a line break, so tasks can share a file",
        False,
    ),
    OUTPUT_OPTION,
)
_MODEL_OPTION = option(
    "--model", "folder of a trained model, or a Parquet table of leaves"
)
_TRAINING_OPTIONS = tuple(
    option(f"--{name.replace('_', '-')}", "training parameter", default)
    for name, default in asdict(TrainingSettings()).items()
)
_MIN_AUC_OPTION = option(
    "--min-auc", "least test AUC that passes the gate", reports.MIN_AUC
)
_REGISTER_IN_OPTION = option(
    "--register-in", "registry in which the report becomes the baseline", None
)
_ATTRIBUTION_OPTIONS = (
    option(
        "--method",
        "how attributions are found",
        "sampled",
        choices=("sampled", "exact"),
    ),
    option(
        "--samples", "feature sets per row of the sampled method", DEFAULT_NUM_SAMPLES
    ),
)
_DRIFT_CHECK_OPTIONS = (
    option("--registry", "folder of registered models and baselines"),
    option(
        "--tolerance", "largest change in a metric that is not drift", DRIFT_TOLERANCE
    ),
    option("--skip-bias-check", "do not compare with the bias baseline", False),
    option("--register-bias-baseline", "make this run the bias baseline", False),
    option(
        "--skip-importance-check", "do not compare with the importance baseline", False
    ),
    option(
        "--register-importance-baseline", "make this run the importance baseline", False
    ),
)


def _read(spark: SparkSession, options: Namespace, path: str, table: str) -> DataFrame:
    if options.format == "parquet":
        return read_feed(spark, path, table)
    return read_export(
        spark, path, TABLE_SCHEMAS[table], multi_line=not options.single_line
    )


def _holders(spark: SparkSession, options: Namespace) -> DataFrame:
    return _read(spark, options, options.holders, "policyholders")


def _read_joined_claims(spark: SparkSession, options: Namespace) -> DataFrame:
    return join_policyholders(
        _read(spark, options, options.claims, "claims"), _holders(spark, options)
    )


def _load_encoded_claims_and_model(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, TreeModel]:
    model = releasing.load_model(spark, options.model)
    return (
        reports.encode_for_reports(
            _read_joined_claims(spark, options), model, [*ROW_KEY, LABEL_COLUMN]
        ),
        model,
    )


def _get_sample_count(options: Namespace) -> int | None:
    return options.samples if options.method == "sampled" else None


def _build_drift_checks(options: Namespace) -> tuple[DriftCheck, DriftCheck]:
    return (
        DriftCheck(
            options.skip_bias_check, options.register_bias_baseline, options.tolerance
        ),
        DriftCheck(
            options.skip_importance_check,
            options.register_importance_baseline,
            options.tolerance,
        ),
    )


def _settings(options: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{name: getattr(options, name) for name in asdict(TrainingSettings())}
    )


@commands(
    *_INPUT_OPTIONS,
    option("--test-share", "share of the labelled rows for testing", TEST_FRACTION),
    option(
        "--validation-share", "share of the rest for validation", VALIDATION_FRACTION
    ),
)
def prepare(spark: SparkSession, options: Namespace) -> None:
    """Write encoded train, validation, test and full datasets."""
    split_fractions = options.test_share, options.validation_share
    DatasetStore.prepare(
        _read_joined_claims(spark, options), options.output, *split_fractions
    )


@commands(
    option("--datasets", "output folder of the prepare job"),
    OUTPUT_OPTION,
    *_TRAINING_OPTIONS,
)
def train(spark: SparkSession, options: Namespace) -> None:
    """Train the fraud model and save it with its metrics."""
    releasing.train_model(
        DatasetStore(spark, options.datasets), options.output, _settings(options)
    )


@commands(_MODEL_OPTION, *_INPUT_OPTIONS, _MIN_AUC_OPTION)
def evaluate(spark: SparkSession, options: Namespace) -> bool:
    """Report a model's AUC on labelled claims, and fail if it is below the minimum."""
    encoded, model = _load_encoded_claims_and_model(spark, options)
    labelled = encoded.filter(is_labelled())
    return reports.evaluate_model(
        labelled, model, options.output, options.min_auc
    ).passed


@commands(_MODEL_OPTION, *_INPUT_OPTIONS, _REGISTER_IN_OPTION)
def bias(spark: SparkSession, options: Namespace) -> None:
    """Report the difference in favourable prediction rates between women and everyone else."""
    report = reports.report_bias(
        *_load_encoded_claims_and_model(spark, options), options.output
    )
    if options.register_in:
        ModelRegistry(spark, options.register_in).register("bias", report)


@commands(_MODEL_OPTION, *_INPUT_OPTIONS, _REGISTER_IN_OPTION, *_ATTRIBUTION_OPTIONS)
def explain(spark: SparkSession, options: Namespace) -> None:
    """Write per-claim attributions and report feature importance."""
    encoded, model = _load_encoded_claims_and_model(spark, options)
    baseline = compute_feature_means(encoded, model.features)
    report = reports.report_importance(
        encoded, model, options.output, baseline, ROW_KEY, _get_sample_count(options)
    )
    if options.register_in:
        ModelRegistry(spark, options.register_in).register("importance", report)


@commands(_MODEL_OPTION, *_INPUT_OPTIONS, *_DRIFT_CHECK_OPTIONS, *_ATTRIBUTION_OPTIONS)
def check_drift(spark: SparkSession, options: Namespace) -> bool:
    """Compare bias and feature importance with the registered baselines, and fail on drift."""
    encoded, model = _load_encoded_claims_and_model(spark, options)
    _, changes = reports.run_drift_checks(
        encoded,
        model,
        model.features,
        ModelRegistry(spark, options.registry),
        options.output,
        *_build_drift_checks(options),
        samples=_get_sample_count(options),
    )
    return not any(change.drifted for change in changes)


@commands(_MODEL_OPTION, *_INPUT_OPTIONS, BATCH_OPTION)
def score(spark: SparkSession, options: Namespace) -> None:
    """Write a prediction for every claim."""
    model = releasing.load_model(spark, options.model)
    job = ClaimScorer(model, _holders(spark, options), options.output)
    job.score(_read(spark, options, options.claims, "claims"), options.batch)


@commands(_MODEL_OPTION, *_INPUT_OPTIONS, RESTART_OPTION, interval(DEFAULT_INTERVAL))
def score_stream(spark: SparkSession, options: Namespace) -> None:
    """Score claims as they arrive in Parquet files."""
    model = releasing.load_model(spark, options.model)
    job = ClaimScorer(model, _holders(spark, options), options.output)
    await_queries(
        job.start(
            read_feed_stream(spark, options.claims, "claims"),
            options.restart,
            options.interval,
        )
    )


@commands(*_INPUT_OPTIONS, *_DRIFT_CHECK_OPTIONS, _MIN_AUC_OPTION, *_TRAINING_OPTIONS)
def release(spark: SparkSession, options: Namespace) -> bool:
    """Prepare, train and evaluate; if the AUC gate passes, check drift, explain and register."""
    return releasing.release_model(
        _read_joined_claims(spark, options),
        options.output,
        ModelRegistry(spark, options.registry),
        _settings(options),
        *_build_drift_checks(options),
        options.min_auc,
    ).released
