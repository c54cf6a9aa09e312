"""Approximate aggregations using fixed-size sketches, where exact results need a large shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.markers import is_alert
from footfall.functions.text import is_non_empty
from footfall.functions.times import HOUR, step, to_utc_date
from footfall.operators.events import with_client_time

# The number of per-task sketches combined in each intermediate merge.
_MERGE_FAN_IN = 256


def affected_users(events: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users, and users affected by an alert, per action and day.

    HyperLogLog sketches of ``2 ** precision`` registers give a standard error of 0.8% by default.
    A null day marks the rollup over all days, which merges the daily sketches without a rescan.
    """

    def estimate_distinct(name: str) -> Column:
        sketch = F.hll_union_agg(name)
        # Force a merge, because the estimator of an unmerged sketch depends on row order.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)

    user = F.col("user_id")
    daily_sketches = (
        events.filter(is_non_empty(user))
        .groupBy("action", to_utc_date("arrival_ts").alias("day"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(user, precision).alias("users"),
            F.hll_sketch_agg(F.when(is_alert(), user), precision).alias(
                "affected_users"
            ),
        )
    )
    return (
        daily_sketches.withColumn("arrival_day", F.explode(F.array("day", F.lit(None))))
        .groupBy("action", "arrival_day")
        .agg(
            F.sum("event_count").alias("event_count"),
            estimate_distinct("users"),
            estimate_distinct("affected_users"),
        )
    )


def estimate_lag_quantiles(events: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the hourly p50, p95 and p99 of ingestion lag, from the client to the log."""
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    estimates = F.percentile_approx(
        "lag_us", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        with_client_time(events)
        .filter(F.col("created_ts").isNotNull())
        .groupBy(step("arrival_ts", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("event_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def estimate_hot_paths(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every path with at least ``min_share`` of the requests, and none below half of that.

    ``hits`` comes from a frequent-items sketch whose error is under a quarter of ``min_share``.
    Per-task sketches are merged in two levels, so that no single task has to merge them all.
    """
    max_tracked = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketches = (
        requests.select(
            "path", (F.spark_partition_id() / _MERGE_FAN_IN).cast("int").alias("group")
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("requests"),
            F.expr(f"approx_top_k_accumulate(path, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail.
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.sum("requests").alias("total_requests"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_candidates})")),
            "total_requests",
        )
        .toDF("path", "hits", "total_requests")
        .filter(F.col("hits") >= F.col("total_requests") * (0.75 * min_share))
    )
