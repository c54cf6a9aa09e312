"""Queries that apply and evaluate the fraud model saved in the ``model_leaves`` table.

Explainability queries compute exact attributions by default. For a model with many features, set
``samples`` to approximate them with that many samples per row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.fraud.explain import explode_attributions, explain, compute_feature_means
from footfall.fraud.features import LABEL_COLUMN, ROW_KEY, is_labelled
from footfall.fraud.metrics import (
    DEFAULT_FACET,
    compute_calibration,
    compute_fairness_metrics,
    roc_auc,
    compute_threshold_metrics,
)
from footfall.fraud.model import TreeModel
from footfall.fraud.monitoring import FIRST_RUN_CHECK, ModelRegistry
from footfall.fraud.reports import (
    encode_for_reports,
    evaluate_model,
    report_bias,
    report_importance,
    run_drift_checks,
)
from footfall.fraud.scoring import ClaimScorer, preview_predictions, build_review_queue
from footfall.fraud.stability import compute_input_drift
from footfall.plans.claims import load_joined_claims
from footfall.session import cached, new_work_dir, create_local_df
from footfall.sources.feeds import read_table, read_table_stream
from footfall.streaming.runner import BACKLOG, await_queries


def _model(spark: SparkSession, data_dir: str) -> TreeModel:
    return TreeModel.load(spark, f"{data_dir}/model_leaves.parquet")


def _load_labelled_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_joined_claims(spark, data_dir).filter(is_labelled())


def _in_second_half() -> Column:
    """Return whether the incident is in the second half of the year, or null without a valid month."""
    month = F.col("incident_month")
    return F.when(month.between(1, 12), month > 6)


def fraud_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch score all claims and return the stored scores and predicted labels."""
    policyholders_df = read_table(spark, data_dir, "policyholders")
    job = ClaimScorer(
        _model(spark, data_dir), policyholders_df, new_work_dir(spark, "scoring")
    )
    job.score(read_table(spark, data_dir, "claims"), "all")
    return job.predictions.read()


def fraud_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of claims and return the stored scores."""
    work_dir = new_work_dir(spark, "scoring-stream")
    job = ClaimScorer(
        _model(spark, data_dir), read_table(spark, data_dir, "policyholders"), work_dir
    )
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "claims"), f"{work_dir}/restart", BACKLOG
        )
    )
    return job.predictions.read().drop("predicted")


def fraud_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and label for the first five labelled claims."""
    return preview_predictions(
        _load_labelled_claims(spark, data_dir), _model(spark, data_dir)
    )


def fraud_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's AUC on all labelled claims and check it against the release threshold."""
    model = _model(spark, data_dir)
    test_df = encode_for_reports(
        _load_labelled_claims(spark, data_dir), model, [LABEL_COLUMN]
    )
    result = evaluate_model(test_df, model, new_work_dir(spark, "evaluation"))
    schema = "row_count bigint, positives bigint, auc double, passed boolean"
    return create_local_df(spark, [result], schema)


def fraud_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's AUC by region and incident type."""
    segment_columns = ["policy_region", "incident_type"]
    scored_df = _model(spark, data_dir).predict(
        _load_labelled_claims(spark, data_dir), [*segment_columns, LABEL_COLUMN]
    )
    return roc_auc(scored_df, segment_columns)


def fraud_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and gender disparity (DPPL) at each decision threshold."""
    model = _model(spark, data_dir)
    encoded_df = encode_for_reports(
        _load_labelled_claims(spark, data_dir), model, [LABEL_COLUMN]
    )
    return compute_threshold_metrics(
        model.score(encoded_df, [LABEL_COLUMN, DEFAULT_FACET])
    )


def fraud_bias_job(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> DataFrame:
    """Compute the difference in favourable prediction rates between female and all other policyholders.

    If a ``registry`` directory is given, also register the report there as the bias baseline.
    """
    model = _model(spark, data_dir)
    encoded_df = encode_for_reports(load_joined_claims(spark, data_dir), model)
    report = report_bias(encoded_df, model, new_work_dir(spark, "bias"))
    if registry is not None:
        ModelRegistry(spark, registry).register("bias", report)
    return create_local_df(
        spark,
        [(*report["groups"].values(), report["metrics"]["dppl"])],
        "facet_rows bigint, other_rows bigint, facet_share double, other_share double, dppl double",
    )


def fraud_explain_job(
    spark: SparkSession,
    data_dir: str,
    registry: str | None = None,
    samples: int | None = None,
) -> DataFrame:
    """Return each feature's mean and global importance, and store the underlying attributions.

    If a ``registry`` directory is given, also register the report there as the importance baseline.
    """
    work_dir = new_work_dir(spark, "explain")
    model = _model(spark, data_dir)
    with cached(
        encode_for_reports(load_joined_claims(spark, data_dir), model, ROW_KEY)
    ) as encoded_df:
        baseline = compute_feature_means(encoded_df, model.features)
        report = report_importance(
            encoded_df, model, work_dir, baseline, ROW_KEY, samples
        )
    if registry is not None:
        ModelRegistry(spark, registry).register("importance", report)
    rows = [
        (feature, mean, report["metrics"][feature])
        for feature, mean in baseline.items()
    ]
    return create_local_df(
        spark, rows, "feature string, baseline double, importance double"
    )


def fraud_row_attributions(
    spark: SparkSession, data_dir: str, samples: int | None = None
) -> DataFrame:
    """Return the per-feature attributions for each claim's score."""
    model = _model(spark, data_dir)
    encoded_df = encode_for_reports(load_joined_claims(spark, data_dir), model, ROW_KEY)
    attributions_df = explain(
        encoded_df,
        model,
        compute_feature_means(encoded_df, model.features),
        ROW_KEY,
        samples,
    )
    return explode_attributions(
        attributions_df.select(*ROW_KEY, "attributions"), model.features
    )


def fraud_drift_check(
    spark: SparkSession, data_dir: str, samples: int | None = None
) -> DataFrame:
    """Check the second half of the year for bias and feature importance drift against the first half."""
    work_dir = new_work_dir(spark, "drift")
    model = _model(spark, data_dir)
    registry = ModelRegistry(spark, f"{work_dir}/registry")
    joined_df = load_joined_claims(spark, data_dir).withColumn(
        "is_new", _in_second_half()
    )
    with cached(encode_for_reports(joined_df, model, ["is_new"])) as encoded_df:
        baseline_df = encoded_df.filter("NOT is_new")
        current_df = encoded_df.filter("is_new")
        common_args = model, model.features, registry
        run_drift_checks(
            baseline_df,
            *common_args,
            f"{work_dir}/old",
            FIRST_RUN_CHECK,
            FIRST_RUN_CHECK,
            samples=samples,
        )
        _, drift_results = run_drift_checks(
            current_df, *common_args, f"{work_dir}/new", samples=samples
        )
    schema = "metric string, old_value double, new_value double, drifted boolean"
    return create_local_df(spark, drift_results, schema)


def fraud_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input column's population stability index (PSI) between the two halves of the year."""
    return compute_input_drift(
        load_joined_claims(spark, data_dir, spread=True), _in_second_half()
    )


def fraud_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates across ten equal-width score bins."""
    return compute_calibration(
        _model(spark, data_dir).predict(
            _load_labelled_claims(spark, data_dir), [LABEL_COLUMN]
        )
    )


def fraud_fairness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute favourable prediction disparity, recall and false positive rate per gender and per region."""
    group_columns = ["customer_gender", "policy_region"]
    scored_df = _model(spark, data_dir).predict(
        _load_labelled_claims(spark, data_dir), [*group_columns, LABEL_COLUMN]
    )
    return compute_fairness_metrics(scored_df, group_columns)


def fraud_review_queue(
    spark: SparkSession, data_dir: str, samples: int | None = None
) -> DataFrame:
    """Return unlabelled claims flagged by the model, with the features that raise each fraud score."""
    model = _model(spark, data_dir)
    encoded_df = encode_for_reports(
        load_joined_claims(spark, data_dir), model, [*ROW_KEY, LABEL_COLUMN]
    )
    baseline = compute_feature_means(encoded_df, model.features)
    return build_review_queue(
        encoded_df.filter(~is_labelled()), model, baseline, samples=samples
    )
