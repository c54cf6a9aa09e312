"""Model performance and fairness metrics. Inputs have ``score`` and, where needed, the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.fraud.features import LABEL_COLUMN, indicator_name
from footfall.session import create_local_df

# A claim is flagged as fraud if its score is above this threshold.
DEFAULT_THRESHOLD = 0.5
# Indicator column for the sensitive group that bias metrics compare with all other rows.
DEFAULT_FACET = "customer_gender_female"

_NUM_SCORE_BINS = 1 << 16


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``row_count``, ``positives`` and the exact ``auc`` for each group.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. It is null if either class is absent. Pairs are counted with cumulative
    sums: within equal scores, then within narrow score bins, then across bins. As a result, no
    task sorts more than one bin, or one row per bin. ``weight`` names a frequency weight column.
    """
    label = F.col(LABEL_COLUMN)
    row_weight = F.lit(1) if weight is None else F.col(weight)
    positives = F.col("positives")
    negatives = F.col("negatives")

    def roll_up_counts(
        counts_df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        negatives_below = F.coalesce(
            F.sum(negatives).over(preceding_window), F.lit(0)
        ).cast("double")
        return (
            counts_df.withColumn("wins", F.col("wins") + positives * negatives_below)
            .groupBy(*partition_cols)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("positives", "negatives", "wins")
                ]
            )
        )

    score_counts_df = (
        scored_df.groupBy(*group_cols, "score")
        .agg(
            F.sum(row_weight * label).alias("positives"),
            F.sum(row_weight * (1 - label)).alias("negatives"),
        )
        .withColumn("wins", positives * (negatives / 2))
        .withColumn("band", F.floor(F.col("score") * _NUM_SCORE_BINS))
    )
    return roll_up_counts(
        roll_up_counts(score_counts_df, [*group_cols, "band"], "score"),
        group_cols,
        "band",
    ).select(
        *group_cols,
        F.coalesce(positives + negatives, F.lit(0)).alias("row_count"),
        F.coalesce(positives, F.lit(0)).alias("positives"),
        F.try_divide("wins", positives.cast("double") * negatives).alias("auc"),
    )


def compute_bias_metrics(
    scored_df: DataFrame,
    facet: str = DEFAULT_FACET,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the difference in positive proportions in predicted labels (DPPL).

    Returns one row with ``dppl`` and its components. The favourable outcome is a non-fraud
    prediction. ``dppl`` is the favourable rate where ``facet`` is 0 minus the rate where it is 1,
    or null if either group is empty.
    """
    in_facet = F.col(facet) == 1
    favourable = (F.col("score") <= threshold).cast("int")
    return scored_df.agg(
        F.count_if(in_facet).alias("facet_rows"),
        F.count_if(~in_facet).alias("other_rows"),
        F.avg(F.when(in_facet, favourable)).alias("facet_share"),
        F.avg(F.when(~in_facet, favourable)).alias("other_share"),
    ).withColumn("dppl", F.col("other_share") - F.col("facet_share"))


def compute_threshold_metrics(
    scored_df: DataFrame,
    facet: str = DEFAULT_FACET,
    threshold_pcts: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute the confusion matrix and DPPL at each threshold in a single pass.

    Rows are pre-aggregated by how many thresholds they exceed, so ``threshold_pcts`` must be in
    ascending order.
    """
    num_exceeded = sum(
        (F.col("score") > pct / 100).cast("int") for pct in threshold_pcts
    )
    counts_df = scored_df.groupBy(
        num_exceeded.alias("exceeded"),
        (F.col(LABEL_COLUMN) == 1).alias("fraud"),
        (F.col(facet) == 1).alias("in_facet"),
    ).count()
    # A zero-count row keeps every threshold in the output even when the input is empty.
    placeholder_df = create_local_df(
        counts_df.sparkSession, [(0, False, False, 0)], counts_df.schema.toDDL()
    )
    is_flagged = F.col("place") < F.col("exceeded")
    is_fraud = F.col("fraud")
    in_facet = F.col("in_facet")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def compute_favourable_rate(in_group: Column) -> Column:
        return F.try_divide(count_where(in_group & ~is_flagged), count_where(in_group))

    return (
        counts_df.union(placeholder_df)
        .select(
            "*",
            F.posexplode(F.lit(list(threshold_pcts))).alias("place", "threshold_pct"),
        )
        .groupBy("threshold_pct")
        .agg(
            count_where(is_flagged & is_fraud).alias("true_pos"),
            count_where(is_flagged & ~is_fraud).alias("false_pos"),
            count_where(~is_flagged & is_fraud).alias("false_neg"),
            count_where(~is_flagged & ~is_fraud).alias("true_neg"),
            (
                compute_favourable_rate(~in_facet) - compute_favourable_rate(in_facet)
            ).alias("dppl"),
        )
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score and the observed fraud rate for each equal-width score bin.

    AUC only measures ranking; calibration shows whether the scores are reliable probabilities.
    ``brier`` is the Brier score (mean squared error).
    """
    score_bin = F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1)).cast(
        "int"
    )
    return scored_df.groupBy(score_bin.alias("score_band")).agg(
        F.count("*").alias("row_count"),
        F.avg("score").alias("mean_score"),
        F.avg(LABEL_COLUMN).alias("fraud_rate"),
        F.avg((F.col("score") - F.col(LABEL_COLUMN)) ** 2).alias("brier"),
    )


def compute_fairness_metrics(
    scored_df: DataFrame, columns: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute one-vs-rest fairness metrics for each level of the nominal ``columns``.

    ``dppl`` is defined as in :func:`compute_bias_metrics`, and ``disparate_impact`` is the ratio of
    the same two rates. ``recall`` and ``false_alarm_rate`` show whether a disparity comes from
    actual fraud or from misclassification.
    """
    is_fraud = F.col(LABEL_COLUMN) == 1
    is_flagged = F.col("score") > threshold
    facets = F.posexplode(F.array(*map(indicator_name, columns))).alias(
        "column", "facet"
    )

    def sum_other_facets(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy("column")) - F.col(count_col)

    facet_share = F.col("favoured") / F.col("row_count")
    other_share = F.try_divide(
        sum_other_facets("favoured"), sum_other_facets("row_count")
    )
    return (
        scored_df.select(LABEL_COLUMN, "score", facets)
        .groupBy("column", "facet")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_flagged).alias("favoured"),
            F.avg(LABEL_COLUMN).alias("fraud_rate"),
            F.avg(F.when(is_fraud, is_flagged.cast("int"))).alias("recall"),
            F.avg(F.when(~is_fraud, is_flagged.cast("int"))).alias("false_alarm_rate"),
        )
        .withColumn("dppl", other_share - facet_share)
        .withColumn("disparate_impact", F.try_divide(facet_share, other_share))
        .drop("column", "favoured")
    )
