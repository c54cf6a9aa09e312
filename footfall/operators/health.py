"""Exact health metrics for the services and for the event feed itself."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.markers import EXACT_ERROR_MARKER, is_alert, is_warning
from footfall.functions.text import is_non_empty
from footfall.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed_micros,
    step,
    to_whole_units,
)

# Matches the parts that vary between messages for the same error: UUIDs and numbers.
_UUID_OR_NUMBER_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9]+"


def count_errors_by_action(
    events: DataFrame, message: str = EXACT_ERROR_MARKER
) -> DataFrame:
    """Return ``error_count`` per ``action`` for events whose ``error_msg`` equals ``message``."""
    errors = events.filter(F.col("error_msg") == message)
    return errors.groupBy("action").agg(F.count("*").alias("error_count"))


def compute_hourly_health(events: DataFrame) -> DataFrame:
    """Compute event, distinct user, alert and warning counts and alert rate per hour and action."""
    per_user = events.groupBy(
        step("arrival_ts", HOUR).alias("arrival_hour"), "action", "user_id"
    )
    return (
        per_user.agg(
            F.count("*").alias("event_count"),
            F.count_if(is_alert()).alias("alerts"),
            F.count_if(is_warning()).alias("warnings"),
        )
        .groupBy("arrival_hour", "action")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count_if(is_non_empty(F.col("user_id"))).alias("users"),
            F.sum("alerts").alias("alerts"),
            F.sum("warnings").alias("warnings"),
        )
        .withColumn("alert_rate", F.col("alerts") / F.col("event_count"))
    )


def get_top_error_users(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` users per business by errors and panics, breaking ties by user id."""
    # Spark applies the row_number() limit within each task before the shuffle.
    rank_window = Window.partitionBy("biz_id").orderBy(F.desc("alerts"), "user_id")
    return (
        events.filter(is_alert() & is_non_empty(F.col("user_id")))
        .groupBy("biz_id", "user_id")
        .agg(F.count("*").alias("alerts"), F.max("arrival_ts").alias("last_alert"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= limit)
        .select("biz_id", "position", "user_id", "alerts", "last_alert")
    )


def count_error_signatures(events: DataFrame) -> DataFrame:
    """Count errors and panics by ``signature``, the full message with UUIDs and numbers masked as #.

    ``example_seq`` is the ``seq_no`` of the first event with that signature.
    """
    normalized_msg = F.trim(F.regexp_replace("error_msg", r"[ \t\r\n]+", " "))
    signature = F.regexp_replace(normalized_msg, _UUID_OR_NUMBER_PATTERN, "#").alias(
        "signature"
    )
    return (
        events.filter(is_alert())
        .groupBy(signature)
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct(F.nullif("user_id", F.lit(""))).alias("users"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
            F.min("seq_no").alias("example_seq"),
        )
    )


def detect_error_rate_spikes(
    events: DataFrame,
    lookback: int = DAY,
    min_z_score: float = 3.0,
    min_alerts: int = 5,
) -> DataFrame:
    """Flag spikes in each action's hourly alerts, relative to its baseline rate over ``lookback``.

    A fixed threshold misses failures in low-volume actions and always fires for high-volume ones.
    The binomial ``z_score`` handles both; it is null if the action has no events in the lookback.
    """
    hourly_window = Window.partitionBy("action").orderBy(F.unix_micros("arrival_hour"))
    lookback_frame = hourly_window.rangeBetween(-lookback, -1)
    # Laplace smoothing: add one alert and one healthy event so the rate is never exactly 0 or 1.
    baseline_rate = (F.sum("alerts").over(lookback_frame) + 1) / (
        F.sum("event_count").over(lookback_frame) + 2
    )
    alerts = F.col("alerts")
    expected = F.col("expected_alerts")
    stddev = F.sqrt(expected * (1 - expected / F.col("event_count")))
    is_spike = (F.col("z_score") >= min_z_score) & (alerts >= min_alerts)
    return (
        events.groupBy("action", step("arrival_ts", HOUR).alias("arrival_hour"))
        .agg(F.count("*").alias("event_count"), F.count_if(is_alert()).alias("alerts"))
        .withColumn("expected_alerts", F.col("event_count") * baseline_rate)
        .withColumn("z_score", (alerts - expected) / stddev)
        .withColumn("spike", is_spike.eqNullSafe(True))
    )


def detect_consumer_stalls(events: DataFrame, min_lag: int = MINUTE) -> DataFrame:
    """Return the periods in which consumer lag was at least ``min_lag``.

    A stall is a run of consecutive arrival minutes that contain delayed events. Events are
    pre-aggregated to one row per minute before the session window finds the runs.
    """
    lag = elapsed_micros("arrival_ts", "row_ts")
    return (
        events.filter(lag >= min_lag)
        .groupBy(step("arrival_ts", MINUTE).alias("minute"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_alert()).alias("alerts"),
            F.max(lag).alias("lag"),
        )
        .groupBy(F.session_window("minute", "90 seconds"))
        .agg(
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum("events").alias("delayed_events"),
            F.sum("alerts").alias("delayed_alerts"),
            to_whole_units(F.max("lag"), MILLISECOND).alias("max_lag_ms"),
        )
        .drop("session_window")
    )
