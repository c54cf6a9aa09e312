"""Warning queries: burst detection with several window types, incidents and escalations."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import bursts, events
from footfall.schemas import EVENT_COLUMNS
from footfall.session import new_work_dir
from footfall.sources.feeds import read_table, read_table_stream
from footfall.streaming.bursts import (
    EscalationDetector,
    SlidingBurstDetector,
    StaggerBurstDetector,
    TumblingBurstDetector,
    WatermarkedBurstDetector,
)
from footfall.streaming.runner import BACKLOG, await_queries


def warning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored events that count as warnings for burst detection."""
    events_df = read_table(spark, data_dir, "behavior_events")
    return events.filter_warning_events(events_df).select("seq_no", *EVENT_COLUMNS)


def warning_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions in the log with ten or more warnings sharing a processing minute and an arrival minute."""
    work_dir = new_work_dir(spark, "warning-bursts")
    job = TumblingBurstDetector(spark, work_dir)
    records_df = read_table_stream(spark, data_dir, "event_records")
    await_queries(job.start_on_log(records_df, f"{work_dir}/restart", BACKLOG))
    job.close()
    return job.read()


def warning_bursts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts using a watermark to bound state. Only closed one-minute windows are emitted."""
    work_dir = new_work_dir(spark, "watermarked-bursts")
    job = WatermarkedBurstDetector(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "behavior_events"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.bursts.read()


def warning_bursts_three_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in one-minute tumbling windows over processing, arrival and client event time."""
    work_dir = new_work_dir(spark, "three-clock-bursts")
    job = TumblingBurstDetector(spark, work_dir, clocks=bursts.THREE_TIME_COLUMNS)
    events_df = events.with_client_time(
        read_table_stream(spark, data_dir, "behavior_events")
    )
    await_queries(job.start(events_df, f"{work_dir}/restart", BACKLOG))
    job.close()
    return job.read()


def warning_bursts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warning whose action has ten or more warnings in the trailing 60-second window."""
    work_dir = new_work_dir(spark, "sliding-bursts")
    job = SlidingBurstDetector(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "behavior_events"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.flagged.read()


def warning_bursts_stagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in 60-second stagger windows, which start at a warning, not a minute boundary."""
    work_dir = new_work_dir(spark, "stagger-bursts")
    job = StaggerBurstDetector(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "behavior_events"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.bursts()


def warning_escalation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alert to warnings for the same user and action in the preceding minute."""
    work_dir = new_work_dir(spark, "escalations")
    job = EscalationDetector(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "behavior_events"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.pairs.read()


def burst_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual warning events in each burst."""
    details_df = bursts.get_burst_details(
        read_table(spark, data_dir, "behavior_events")
    )
    return details_df.drop("arrival_ts", "row_ts")


def burst_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive burst minutes into incidents, with counts of alerts and affected users."""
    return bursts.detect_incidents(read_table(spark, data_dir, "behavior_events"))
