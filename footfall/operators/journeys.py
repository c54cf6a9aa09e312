"""User journey analytics: sessions, action transitions, funnels and retention.

Events can be heavily skewed towards one user, such as a crawler. To avoid sending all of a user's
events to one task, each operator first reduces them within time buckets or range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.markers import is_alert
from footfall.functions.text import is_non_empty
from footfall.functions.times import (
    MILLISECOND,
    MINUTE,
    elapsed_micros,
    get_time_bucket,
    to_utc_date,
    to_whole_units,
)

PURCHASE_STEPS = ("view_item", "add_to_cart", "checkout", "pay")
# Inactivity timeout that ends a session.
SESSION_GAP = 30 * MINUTE

_ORDER_COLUMNS = ("arrival_ts", "seq_no")


def _select_user_events(events: DataFrame) -> DataFrame:
    user_events = events.filter(is_non_empty(F.col("user_id")))
    return user_events.select(
        "user_id", *_ORDER_COLUMNS, "action", is_alert().alias("alert")
    )


def sessionize(events: DataFrame, session_gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session. A session ends after at least ``session_gap`` of inactivity."""
    # Each bucket is one session gap wide, so its events always belong to the same session.
    buckets = (
        _select_user_events(events)
        .groupBy("user_id", get_time_bucket("arrival_ts", session_gap).alias("slot"))
        .agg(
            F.min("arrival_ts").alias("started"),
            F.max("arrival_ts").alias("ended"),
            F.count("*").alias("event_count"),
            F.count_if("alert").alias("alerts"),
            F.max_by("alert", F.struct(*_ORDER_COLUMNS)).alias("ended_in_alert"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    return (
        buckets.withColumn(
            "after_pause",
            elapsed_micros(F.lag("ended").over(user_window), "started") >= session_gap,
        )
        .withColumn("visit", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("event_count").alias("event_count"),
            F.sum("alerts").alias("alerts"),
            F.max_by("ended_in_alert", "slot").alias("ended_in_alert"),
        )
        .drop("visit")
    )


def get_actions_before_alerts(events: DataFrame, depth: int = 3) -> DataFrame:
    """Return each alert with the user's previous ``depth`` actions and ``gap_ms`` since the last."""
    return _with_previous_actions(events, F.col("alert"), depth).drop("alert")


def count_transitions(events: DataFrame, session_gap: int = SESSION_GAP) -> DataFrame:
    """Count transitions between consecutive actions within a session.

    ``alerts`` counts the transitions that ended in an alert, and ``share`` is the pair's fraction
    of all transitions from ``from_action``.
    """
    count = F.col("transitions")
    return (
        _with_previous_actions(events, F.lit(True), 1)
        .filter(F.col("gap_ms") < session_gap // MILLISECOND)
        .groupBy(
            F.col("action_1").alias("from_action"), F.col("action").alias("to_action")
        )
        .agg(F.count("*").alias("transitions"), F.count_if("alert").alias("alerts"))
        .withColumn(
            "share", count / F.sum(count).over(Window.partitionBy("from_action"))
        )
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute retention by ``days_later`` for the cohort of users first seen on each UTC day.

    Cohorts are split by ``met_alert``: whether the user hit an error or a panic on their first day.
    """
    cohort_keys = ["cohort_day", "met_alert"]
    user_window = Window.partitionBy("user_id").orderBy("day")
    return (
        _select_user_events(events)
        .groupBy("user_id", to_utc_date("arrival_ts").alias("day"))
        .agg(F.bool_or("alert").alias("alert"))
        .withColumn("cohort_day", F.first("day").over(user_window))
        .withColumn("met_alert", F.first("alert").over(user_window))
        .groupBy(*cohort_keys, F.datediff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("users"))
        .withColumn(
            "retention",
            F.col("users") / F.max("users").over(Window.partitionBy(*cohort_keys)),
        )
    )


def _with_previous_actions(
    events: DataFrame, condition: Column, depth: int
) -> DataFrame:
    """Return rows matching ``condition``, with the user's previous ``depth`` actions and ``gap_ms``.

    Rows are range-partitioned evenly and lags are computed within each partition. That resolves all
    but a user's first rows in a partition. Those are resolved by a second window over only the
    boundary rows: the user's first and last rows in each partition.
    """

    def build_lag_struct(window: WindowSpec) -> Column:
        actions = [
            F.lag("action", offset).over(window).alias(f"action_{offset}")
            for offset in range(1, depth + 1)
        ]
        gap = elapsed_micros(F.lag("arrival_ts").over(window), "arrival_ts")
        return F.struct(*actions, to_whole_units(gap, MILLISECOND).alias("gap_ms"))

    partition_window = Window.partitionBy("user_id", "range").orderBy(*_ORDER_COLUMNS)
    is_head, is_tail = F.col("opens"), F.col("closes")
    # Boundary rows from all partitions form one group per user. Other rows stay grouped by partition.
    boundary_window = Window.partitionBy(
        "user_id", F.when(~is_head & ~is_tail, F.col("range"))
    )
    return (
        _select_user_events(events)
        .repartitionByRange("user_id", *_ORDER_COLUMNS)
        .withColumn("range", F.spark_partition_id())
        .withColumns(
            {
                "near": build_lag_struct(partition_window),
                "opens": F.lag("seq_no", depth).over(partition_window).isNull(),
                "closes": F.lead("seq_no", depth).over(partition_window).isNull(),
            }
        )
        .filter(condition | is_head | is_tail)
        .withColumn("far", build_lag_struct(boundary_window.orderBy(*_ORDER_COLUMNS)))
        .filter(condition)
        .withColumn("before", F.when(is_head, F.col("far")).otherwise(F.col("near")))
        .select("seq_no", "user_id", "action", "alert", "before.*")
    )


def compute_funnel(
    events: DataFrame,
    actions: Sequence[str] = PURCHASE_STEPS,
    bucket_size: int = MINUTE,
) -> DataFrame:
    """Count the ``users`` who reach each ``step``, and those who drop off there and then hit an alert.

    A step is reached by the earliest event with its action strictly after the previous step.
    Each time bucket is first reduced to the few candidate events that could reach a step, for every
    step at which the user might enter the bucket. A second pass over those candidates gives the
    actual step times.
    """
    steps = range(len(actions))
    is_step = F.col("action").isin(*actions)
    arrival_ts = F.col("arrival_ts")
    # Deduplicate funnel events, and collapse each user's alerts outside the funnel into one row.
    event_keys = [
        F.when(is_step, F.col(name)).alias(name) for name in ("action", "arrival_ts")
    ]
    funnel_events = (
        _select_user_events(events)
        .filter(is_step | F.col("alert"))
        .groupBy("user_id", *event_keys)
        .agg(F.max(F.when(F.col("alert"), arrival_ts)).alias("last_alert"))
        .withColumn("slot", get_time_bucket(arrival_ts, bucket_size))
    )
    step_structs = [
        F.struct(
            F.lit(actions[target]).alias("action"),
            _reached_column(start, target).alias("arrival_ts"),
        )
        for start in steps
        for target in steps[start:]
    ]
    reached_steps = F.filter(
        F.array_distinct(F.array(*step_structs)),
        lambda row: row["arrival_ts"].isNotNull(),
    )
    bucket_step_times = _compute_step_times(
        funnel_events, ["user_id", "slot"], actions, steps
    )
    candidates = bucket_step_times.select(
        "user_id", "last_alert", F.inline_outer(reached_steps)
    )

    def summarize_step(step: int) -> Column:
        converted = (
            _reached_column(0, step + 1).isNotNull()
            if step + 1 in steps
            else F.lit(True)
        )
        stopped_with_alert = ~converted & (
            F.col("last_alert") >= _reached_column(0, step)
        )
        return F.struct(
            F.lit(step + 1).alias("step"),
            F.lit(actions[step]).alias("action"),
            F.count(_reached_column(0, step)).alias("users"),
            F.count_if(stopped_with_alert).alias("stopped_with_alert"),
        )

    user_step_times = _compute_step_times(candidates, ["user_id"], actions, [0])
    return user_step_times.agg(
        F.array(*map(summarize_step, steps)).alias("steps")
    ).select(F.inline("steps"))


def _compute_step_times(
    df: DataFrame,
    group_keys: Sequence[str],
    actions: Sequence[str],
    start_steps: Sequence[int],
) -> DataFrame:
    """Compute ``last_alert`` and the time each step is reached from each start step, per group."""
    arrival_ts = F.col("arrival_ts")
    group_window = Window.partitionBy(*group_keys)
    column_names = []
    for offset in range(len(actions)):
        step_times = {}
        for start in start_steps:
            if (target := start + offset) < len(actions):
                matches_step = F.col("action") == actions[target]
                if offset:
                    matches_step &= arrival_ts > _reached_column(start, target - 1)
                step_times[f"reached_{start}_{target}"] = F.min(
                    F.when(matches_step, arrival_ts)
                ).over(group_window)
        df = df.withColumns(step_times)
        column_names += step_times
    return df.groupBy(*group_keys).agg(
        *[F.max(name).alias(name) for name in ("last_alert", *column_names)]
    )


def _reached_column(start: int, target: int) -> Column:
    return F.col(f"reached_{start}_{target}")
