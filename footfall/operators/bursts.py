"""Burst detection: finding many warnings for one action within a short time window.

Warnings can be heavily skewed towards one action, so every operator pre-aggregates and partitions
by action and time, never by action alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.markers import (
    ALERT_MARKERS,
    WARNING_MARKERS,
    is_alert,
    is_warning,
)
from footfall.functions.text import is_non_empty
from footfall.functions.times import (
    MILLISECOND,
    MINUTE,
    elapsed_micros,
    step,
    get_time_bucket,
    to_whole_units,
)
from footfall.operators.keys import null_safe_join

# A burst is at least MIN_WARNINGS warnings within WINDOW.
MIN_WARNINGS = 10
WINDOW = MINUTE

# Output column -> source timestamp column. A burst must fall within one window on each of them.
TWO_TIME_COLUMNS = {"row_minute": "row_ts", "arrival_minute": "arrival_ts"}
THREE_TIME_COLUMNS = {**TWO_TIME_COLUMNS, "event_minute": "created_ts"}

COUNT_COLUMN = "action_warn_count"


def count_warnings(
    events: DataFrame,
    time_columns: Mapping[str, str] = TWO_TIME_COLUMNS,
    window: int = WINDOW,
    markers: Sequence[str] = WARNING_MARKERS,
) -> DataFrame:
    """Count warnings per action and tumbling window of each time column.

    Non-warning events produce one row with count 0 per window of the first time column, so a
    stream can tell that time has advanced. Warnings with a null timestamp count as non-warnings.
    """
    is_counted = is_warning(markers)
    for source in time_columns.values():
        is_counted &= F.col(source).isNotNull()
    (first_name, first_source), *others = time_columns.items()
    return (
        events.withColumn("_counts", is_counted)
        .groupBy(
            F.when(F.col("_counts"), F.col("action")).alias("action"),
            step(first_source, window).alias(first_name),
            *[
                F.when(F.col("_counts"), step(column, window)).alias(name)
                for name, column in others
            ],
        )
        .agg(F.count_if("_counts").alias(COUNT_COLUMN))
    )


def detect_tumbling_bursts(
    events: DataFrame,
    time_columns: Mapping[str, str] = TWO_TIME_COLUMNS,
    window: int = WINDOW,
    min_warnings: int = MIN_WARNINGS,
) -> DataFrame:
    """Return the bursts that fall within one tumbling window on every time column."""
    counts = count_warnings(events.filter(is_warning()), time_columns, window)
    return counts.filter(F.col(COUNT_COLUMN) >= min_warnings)


def detect_watermarked_bursts(
    events: DataFrame,
    watermark_delay: int,
    window: int = WINDOW,
    min_warnings: int = MIN_WARNINGS,
    markers: Sequence[str] = WARNING_MARKERS,
) -> DataFrame:
    """Detect bursts in a stream, windowed by both ``row_ts`` and ``arrival_ts``.

    A burst is emitted once ``row_ts`` is ``watermark_delay`` past the end of its window.

    Non-warning events are aggregated into one group per window rather than filtered out. Spark
    would push a filter below the watermark, and then only later warnings could close a burst.
    """
    warning_flag = is_warning(markers)
    return (
        events.withWatermark("row_ts", f"{watermark_delay} microseconds")
        .groupBy(
            F.when(warning_flag, F.col("action")).alias("action"),
            F.window("row_ts", f"{window} microseconds"),
            F.when(warning_flag, step("arrival_ts", window)).alias("arrival_minute"),
        )
        .agg(F.count_if(warning_flag).alias(COUNT_COLUMN))
        .filter(F.col(COUNT_COLUMN) >= min_warnings)
        .select(
            "action",
            F.col("window.start").alias("row_minute"),
            "arrival_minute",
            COUNT_COLUMN,
        )
    )


def get_burst_details(
    events: DataFrame, window: int = WINDOW, min_warnings: int = MIN_WARNINGS
) -> DataFrame:
    """Return the warnings in each tumbling burst, with the burst's windows and warning count."""
    windows = {name: step(source, window) for name, source in TWO_TIME_COLUMNS.items()}
    bursts = detect_tumbling_bursts(events, TWO_TIME_COLUMNS, window, min_warnings)
    return null_safe_join(
        events.filter(is_warning()).withColumns(windows), bursts, ["action", *windows]
    )


def detect_incidents(
    events: DataFrame, window: int = WINDOW, min_warnings: int = MIN_WARNINGS
) -> DataFrame:
    """Merge consecutive ``row_ts`` burst windows into incidents with warning, alert and user counts."""
    flagged_events = events.filter(is_warning() | is_alert()).select(
        "action",
        "user_id",
        get_time_bucket("row_ts", window).alias("slot"),
        is_warning().alias("warning"),
        is_alert().alias("alert"),
    )
    incident_window = Window.partitionBy("action", "run")
    row_number = F.row_number().over(Window.partitionBy("action").orderBy("slot"))
    burst_buckets = (
        flagged_events.filter("warning")
        .groupBy("action", "slot")
        .count()
        .filter(F.col("count") >= min_warnings)
        .withColumn("run", F.col("slot") - row_number)
        .select(
            "action",
            "slot",
            F.timestamp_micros(F.min("slot").over(incident_window) * window).alias(
                "started"
            ),
            F.timestamp_micros(
                (F.max("slot").over(incident_window) + 1) * window
            ).alias("ended"),
        )
    )
    return (
        null_safe_join(flagged_events, burst_buckets, ["action", "slot"])
        .groupBy("action", "started", "ended")
        .agg(
            F.count_if("warning").alias("warnings"),
            F.count_if("alert").alias("alerts"),
            F.count_distinct(F.nullif("user_id", F.lit(""))).alias("users"),
        )
    )


def count_warnings_by_timestamp(warnings: DataFrame) -> DataFrame:
    """Count ``warnings`` per ``action`` and exact ``row_ts``."""
    return warnings.groupBy("action", "row_ts").agg(F.count("*").alias("warnings"))


def detect_sliding_bursts(
    warnings: DataFrame, window: int = WINDOW, min_warnings: int = MIN_WARNINGS
) -> DataFrame:
    """Return warnings whose action has at least ``min_warnings`` in the trailing ``window``.

    Both window bounds are inclusive. The window covers the current time bucket up to the warning's
    offset and the previous bucket from that offset on. This takes two running sums, whereas a
    sliding frame would re-aggregate the whole window for every row.
    """
    timestamp_counts = count_warnings_by_timestamp(warnings).select(
        "*",
        F.pmod(F.unix_micros("row_ts"), F.lit(window)).alias("offset"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("age"),
    )
    is_current = F.col("age") == 0
    bucket_window = Window.partitionBy(
        "action", get_time_bucket("row_ts", window) + F.col("age")
    )
    offset_window = bucket_window.orderBy("offset", "age")
    running_frame = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_total = F.sum(F.col("warnings") * F.col("age")).over(full_frame)
    net_change = F.sum(
        F.when(is_current, F.col("warnings")).otherwise(-F.col("warnings"))
    )
    bursts = (
        timestamp_counts.withColumn(
            COUNT_COLUMN, previous_total + net_change.over(running_frame)
        )
        .filter(is_current & (F.col(COUNT_COLUMN) >= min_warnings))
        .select("action", "row_ts", COUNT_COLUMN)
    )
    return null_safe_join(
        warnings.select("seq_no", "action", "row_ts"), bursts, ["action", "row_ts"]
    )


def get_escalation_candidates(
    events: DataFrame,
    warning_markers: Sequence[str] = WARNING_MARKERS,
    alert_markers: Sequence[str] = ALERT_MARKERS,
) -> DataFrame:
    """Return the warnings and alerts that have both a user and an action, flagged by type."""
    has_user_and_action = is_non_empty(F.col("user_id")) & is_non_empty(F.col("action"))
    warning_flag = is_warning(warning_markers)
    alert_flag = is_alert(alert_markers)
    return events.filter(has_user_and_action & (warning_flag | alert_flag)).select(
        "seq_no",
        "user_id",
        "action",
        "arrival_ts",
        warning_flag.alias("warning"),
        alert_flag.alias("alert"),
    )


def find_escalations(
    warning_source: DataFrame,
    alert_source: DataFrame,
    window: int = WINDOW,
    alerts_per_share: int = 256,
) -> DataFrame:
    """Pair each warning with the alerts for the same user and action that follow within ``window``.

    Both inputs come from :func:`get_escalation_candidates`. An alert is joined only to warnings in
    the same or the previous time bucket. Skewed buckets are salted, with about
    ``alerts_per_share`` alerts per salt value.
    """
    join_keys = ["user_id", "action", "slot"]
    bucket = get_time_bucket("arrival_ts", window)
    alerts = alert_source.filter("alert").select(
        "user_id",
        "action",
        bucket.alias("slot"),
        F.col("seq_no").alias("alert_seq"),
        F.col("arrival_ts").alias("alert_ts"),
    )
    warnings = warning_source.filter("warning").select(
        "user_id",
        "action",
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        F.col("seq_no").alias("warning_seq"),
        F.col("arrival_ts").alias("warning_ts"),
    )
    skewed_keys = (
        alerts.groupBy(*join_keys)
        .agg(F.ceil(F.count("*") / alerts_per_share).alias("shares"))
        .filter(F.col("shares") > 1)
    )
    num_salts = F.coalesce("shares", F.lit(1))
    salted_alerts = null_safe_join(alerts, skewed_keys, join_keys, "left").select(
        *alerts.columns, F.pmod(F.xxhash64("alert_seq"), num_salts).alias("share")
    )
    replicated_warnings = null_safe_join(
        warnings, skewed_keys, join_keys, "left"
    ).select(
        *warnings.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("share")
    )
    gap = elapsed_micros("warning_ts", "alert_ts")
    return (
        salted_alerts.join(replicated_warnings, [*join_keys, "share"])
        .filter((gap > 0) & (gap <= window))
        .withColumn("gap_ms", to_whole_units(gap, MILLISECOND))
        .select("warning_seq", "alert_seq", "user_id", "action", "gap_ms")
    )
