"""Ingestion queries: HTTP requests, the event log and its archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, step
from footfall.operators.events import parse_events, with_client_time
from footfall.operators.requests import count_outcomes_by_hour
from footfall.schemas import EVENT_COLUMNS, EVENT_DDL, UNCHECKED_EVENT_FIELDS
from footfall.session import new_work_dir
from footfall.sources.feeds import read_table, read_table_stream
from footfall.sources.raw_files import filter_by_suffix
from footfall.streaming.archive import Archiver, ArchiveReplay, BufferingArchiver
from footfall.streaming.ingest import (
    EventDeduplicator,
    EventPublisher,
    HitCountJob,
    RequestIngest,
)
from footfall.streaming.runner import BACKLOG, start_table_append, await_queries
from footfall.tables.archive import CompactedArchive
from footfall.tables.batches import BatchTable
from footfall.tables.hit_counter import HitCounter


def request_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gateway requests into the event log and read back the published events."""
    work_dir = new_work_dir(spark, "request-ingest")
    job = RequestIngest(spark, work_dir)
    job.hits.seed(read_table(spark, data_dir, "path_hits"))
    requests_df = read_table_stream(spark, data_dir, "http_requests", spread=True)
    await_queries(job.start(requests_df, f"{work_dir}/restart", BACKLOG))
    return parse_events(job.log.read(), UNCHECKED_EVENT_FIELDS).select(
        "record_key", *EVENT_COLUMNS
    )


def ingest_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour and outcome: unrouted, malformed, missing ID or published."""
    return count_outcomes_by_hour(
        read_table(spark, data_dir, "http_requests", spread=True)
    )


def path_hits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge request counts into the stored hit counter and return each path's total and increment."""
    initial_hits_df = read_table(spark, data_dir, "path_hits")
    counter = HitCounter(spark, new_work_dir(spark, "path-hits"))
    counter.seed(initial_hits_df)
    counter.add(read_table(spark, data_dir, "http_requests"), "requests")
    merged_df = counter.read().join(
        initial_hits_df.withColumnRenamed("hits", "before"), "path", "left"
    )
    return merged_df.select(
        "path", "hits", (F.col("hits") - F.zeroifnull("before")).alias("added")
    )


def path_hits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hit count and latest request time per path after processing the backlog."""
    work_dir = new_work_dir(spark, "path-hits-stream")
    job = HitCountJob(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "http_requests"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.hits.read()


def event_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events to a log and return the resulting keyed JSON records."""
    work_dir = new_work_dir(spark, "event-publish")
    job = EventPublisher(spark, work_dir)
    events_df = read_table_stream(spark, data_dir, "behavior_events", spread=True)
    await_queries(job.start(events_df, f"{work_dir}/restart", BACKLOG))
    return job.log.read().select("seq_no", "record_key", "payload")


def event_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record with the event schema and flag whether parsing succeeded."""
    work_dir = new_work_dir(spark, "event-scan")
    events_table = BatchTable(
        spark, f"{work_dir}/events", f"seq_no bigint, readable boolean, {EVENT_DDL}"
    )
    parsed_df = parse_events(
        read_table_stream(spark, data_dir, "event_records", spread=True)
    )
    await_queries(
        start_table_append(
            parsed_df, events_table, "scan", f"{work_dir}/restart", BACKLOG
        )
    )
    return events_table.read()


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by dropping resent events."""
    work_dir = new_work_dir(spark, "event-dedup")
    job = EventDeduplicator(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "behavior_events"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.passed.read()


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's client time and return its timestamp, minute, ISO 8601 string and delivery lag."""
    events_df = with_client_time(
        read_table(spark, data_dir, "behavior_events", spread=True)
    )
    return events_df.select(
        "seq_no", "created_ts", "created_minute", "created_iso", "lag_us"
    )


def raw_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to a compressed hourly archive and return the archived lines."""
    work_dir = new_work_dir(spark, "archive")
    job = Archiver(spark, work_dir)
    records_df = read_table_stream(
        spark, data_dir, "event_records", spread=step("arrival_ts", HOUR)
    )
    await_queries(job.start(records_df, f"{work_dir}/restart", BACKLOG))
    return job.lines()


def archive_flush_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive files produced by flushing after 60 seconds or 64 MB, whichever comes first."""
    work_dir = new_work_dir(spark, "buffered-archive")
    job = BufferingArchiver(spark, work_dir)
    await_queries(
        job.start(
            read_table_stream(spark, data_dir, "event_records"),
            f"{work_dir}/restart",
            BACKLOG,
        )
    )
    return job.files()


def archive_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small archive files by hour and return the compacted files."""
    archive = CompactedArchive(spark, new_work_dir(spark, "compacted-archive"))
    archive.add(
        filter_by_suffix(read_table(spark, data_dir, "raw_files"), ".gz"), "archive"
    )
    return archive.files()


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archive files as individual JSON records, quarantining malformed lines."""
    files_df = filter_by_suffix(
        read_table(spark, data_dir, "raw_files", spread=True), ".gz"
    )
    job = ArchiveReplay(spark, new_work_dir(spark, "archive-replay"))
    job.replay(files_df, "archive")
    return job.records.read()
