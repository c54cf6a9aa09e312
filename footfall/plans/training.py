"""Queries that train a new fraud model."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.fraud.datasets import DatasetStore
from footfall.fraud.explain import (
    DEFAULT_NUM_SAMPLES,
    explode_attributions,
    compute_feature_means,
)
from footfall.fraud.features import LABEL_COLUMN, ROW_KEY, FeatureEncoding, is_labelled
from footfall.fraud.release import (
    compare_candidates,
    load_model,
    save_model,
    train_model,
)
from footfall.fraud.reports import report_importance
from footfall.fraud.splits import exact_split
from footfall.fraud.training import find_best_round, cross_validate, fit
from footfall.plans.claims import load_joined_claims
from footfall.session import cached, materialize, new_work_dir, create_local_df

_PASSTHROUGH_COLUMNS = (*ROW_KEY, LABEL_COLUMN, "split")


@contextmanager
def _encoded_splits(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, FeatureEncoding]]:
    """Yield all rows with their key, label, split and features, along with the fitted encoding.

    Unlabelled claims go to the 'unlabelled' split and contribute no categories to the encoding.
    """
    with cached(load_joined_claims(spark, data_dir, spread=True)) as joined_df:
        labelled_df = joined_df.filter(is_labelled())
        unlabelled_df = joined_df.filter(~is_labelled()).withColumn(
            "split", F.lit("unlabelled")
        )
        encoding = FeatureEncoding.learn(labelled_df)
        yield encoding.encode(
            exact_split(labelled_df, ROW_KEY).union(unlabelled_df), _PASSTHROUGH_COLUMNS
        ), encoding


def _filter_train_rows(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.filter(F.col("split") == "train")


def fraud_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from prepared datasets, and return its train and validation AUC."""
    work_dir = new_work_dir(spark, "training")
    datasets = DatasetStore.prepare(
        load_joined_claims(spark, data_dir, spread=True), f"{work_dir}/datasets"
    )
    model, scores = train_model(datasets, f"{work_dir}/model")
    rows = [
        (split, score.row_count, model.trees, score.auc)
        for split, score in scores.items()
    ]
    return create_local_df(
        spark, rows, "split string, row_count bigint, rounds int, auc double"
    )


def fraud_cv_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated AUC after each boosting round, flagging the best round."""
    with _encoded_splits(spark, data_dir) as (encoded_df, encoding):
        train_count = _filter_train_rows(encoded_df).count()
        scores = cross_validate(_filter_train_rows(encoded_df), encoding.names)
    best_round = find_best_round(scores)
    return create_local_df(
        spark,
        [
            (round_no, train_count, mean, std, round_no == best_round)
            for round_no, mean, std in scores
        ],
        "round_no int, train_rows bigint, auc_mean double, auc_std double, chosen boolean",
    )


def fraud_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict fraud probability for all claims, even holdout and unlabelled."""
    work_dir = new_work_dir(spark, "holdout")
    with _encoded_splits(spark, data_dir) as (encoded_df, encoding):
        save_model(
            spark,
            work_dir,
            fit(_filter_train_rows(encoded_df), encoding.names),
            encoding,
        )
        return materialize(
            load_model(spark, work_dir).score(encoded_df, _PASSTHROUGH_COLUMNS)
        )


def fraud_sampled_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and estimate all feature attributions using 100 samples per training row."""
    work_dir = new_work_dir(spark, "sampled-attributions")
    with _encoded_splits(spark, data_dir) as (encoded_df, encoding):
        train_df = _filter_train_rows(encoded_df)
        baseline = compute_feature_means(train_df, encoding.names)
        report_importance(
            train_df,
            fit(train_df, encoding.names),
            work_dir,
            baseline,
            ROW_KEY,
            DEFAULT_NUM_SAMPLES,
        )
    attributions_df = explode_attributions(
        spark.read.parquet(f"{work_dir}/attributions"), encoding.names
    )
    return attributions_df.select(
        *ROW_KEY, "feature", "attribution", "score", "base_score"
    )


def fraud_challenger_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare release and default hyperparameters on the same split, and save the best model."""
    with _encoded_splits(spark, data_dir) as (encoded_df, encoding):
        candidates = compare_candidates(
            encoded_df, encoding, new_work_dir(spark, "challenger")
        )
    return create_local_df(
        spark,
        candidates,
        "candidate string, train_rows bigint, rounds int, validation_auc double, "
        "test_auc double, chosen boolean",
    )
