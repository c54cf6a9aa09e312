"""Queries that prepare claims for modelling: policyholder join, feature encoding and dataset splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.fraud.features import (
    LABEL_COLUMN,
    ORDINAL_LEVELS,
    ROW_KEY,
    FeatureEncoding,
    join_policyholders,
    is_labelled,
    get_nominal_columns,
)
from footfall.fraud.splits import exact_split, stable_split
from footfall.session import materialize, fits_broadcast, new_work_dir
from footfall.sources.feeds import read_table


def load_joined_claims(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Load claims joined to policyholders, the input for the fraud queries.

    Set ``spread`` to repartition the claims for queries with expensive per-claim processing.
    """
    policyholders_df = read_table(spark, data_dir, "policyholders")
    # A shuffle join already repartitions the claims, so only repartition for a broadcast join.
    claims_df = read_table(
        spark, data_dir, "claims", spread and fits_broadcast(policyholders_df)
    )
    return join_policyholders(claims_df, policyholders_df)


def claims_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join claims to policyholders, keeping unmatched claims."""
    return load_joined_claims(spark, data_dir)


def claims_ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the three ordered categorical columns."""
    joined_df = load_joined_claims(spark, data_dir)
    return FeatureEncoding.for_names(list(ORDINAL_LEVELS), joined_df).encode(
        joined_df, ROW_KEY
    )


def claims_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indicators for each claim and policyholder."""
    joined_df = load_joined_claims(spark, data_dir, spread=True)
    encoding = FeatureEncoding.learn(joined_df)
    indicator = F.explode(encoding.active_indicators()).alias("indicator")
    return encoding.encode(joined_df, ROW_KEY).select(*ROW_KEY, indicator)


def claims_saved_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an encoding on the first half of the year, then apply it to the remaining claims."""
    claims_df = read_table(spark, data_dir, "claims")
    is_first_half = F.col("incident_month").between(1, 6).eqNullSafe(True)
    encoding_path = f"{new_work_dir(spark, 'saved-levels')}/encoding.json"
    FeatureEncoding.learn(claims_df.filter(is_first_half)).save(spark, encoding_path)
    encoding = FeatureEncoding.load(spark, encoding_path)
    return (
        encoding.encode(claims_df.filter(~is_first_half), ["claim_id"])
        .select("claim_id", encoding.active_indicators().alias("indicators"))
        .withColumn(
            "unseen", len(get_nominal_columns(claims_df)) - F.size("indicators")
        )
        .withColumn("width", F.lit(len(encoding.indicators)))
    )


def claims_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled rows into train, validation and test sets of exact sizes."""
    labelled_df = load_joined_claims(spark, data_dir).filter(is_labelled())
    return exact_split(materialize(labelled_df.select(*ROW_KEY, LABEL_COLUMN)), ROW_KEY)


def claims_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each claim to a split that stays the same as new claims arrive."""
    return stable_split(
        read_table(spark, data_dir, "claims").select("claim_id"), ["claim_id"]
    )
