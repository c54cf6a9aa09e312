"""Feature drift detection for the model's inputs. Requires neither a model nor labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.fraud.features import NON_FEATURE_COLUMNS
from footfall.functions.columns import quoted

# Conventional population stability index (PSI) threshold above which a column has drifted.
PSI_THRESHOLD = 0.1
# Buckets per factor of e. Each bucket is about 20% wider than the previous one.
_BUCKETS_PER_LOG_UNIT = 5
# Added to every count to keep the PSI finite when a bucket is empty in one period.
_SMOOTHING = 0.5


def compute_input_drift(
    features_df: DataFrame, is_new: Column, threshold: float = PSI_THRESHOLD
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between old and new rows.

    Rows where ``is_new`` is null are excluded, and the PSI is null if either period is empty.
    Strings are bucketed by value and numbers on a log scale. Bucket boundaries do not depend on
    the data, so a single pass counts all columns for both periods.
    """
    column_buckets = [
        F.struct(
            F.lit(name).alias("column_name"), _bucketize(name, dtype).alias("bucket")
        )
        for name, dtype in features_df.dtypes
        if name not in NON_FEATURE_COLUMNS
    ]
    column_window = Window.partitionBy("column_name")

    def proportion(count_col: str) -> Column:
        smoothed = F.col(count_col) + _SMOOTHING
        return F.when(
            F.sum(count_col).over(column_window) > 0,
            smoothed / F.sum(smoothed).over(column_window),
        )

    return (
        features_df.filter(is_new.isNotNull())
        .select(is_new.alias("is_new"), F.inline(F.array(*column_buckets)))
        .groupBy("column_name", "bucket")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .withColumn(
            "term",
            (proportion("new") - proportion("old"))
            * F.ln(proportion("new") / proportion("old")),
        )
        .groupBy("column_name")
        .agg(F.count("*").alias("buckets"), F.sum("term").alias("psi"))
        .withColumn("drifted", F.col("psi") > threshold)
    )


def _bucketize(name: str, dtype: str) -> Column:
    value = F.col(quoted(name))
    if dtype == "string":
        return value
    number = F.nanvl(value.cast("double"), F.lit(None))
    return F.floor(
        F.signum(number) * F.log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT
    ).cast("string")
