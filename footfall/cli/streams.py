"""CLI entry points for the event and price tick jobs."""

from argparse import Namespace
from datetime import UTC, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from footfall.cli.options import (
    BATCH_OPTION,
    OUTPUT_OPTION,
    RESTART_OPTION,
    CommandGroup,
    interval,
    option,
)
from footfall.functions.markers import ALERT_MARKERS, WARNING_MARKERS
from footfall.operators.bursts import MIN_WARNINGS, THREE_TIME_COLUMNS, TWO_TIME_COLUMNS
from footfall.operators.events import parse_events
from footfall.operators.ticks import nullify_empty_tickers, compute_window_averages
from footfall.schemas import ALERT_KEY
from footfall.sources.feeds import (
    read_feed_stream,
    filter_from_start_position,
    read_feed,
)
from footfall.sources.kafka import read_topic_stream, is_topic_url
from footfall.sources.raw_files import read_whole_files
from footfall.streaming.alerts import (
    AlertBackfill,
    AlertFilter,
    AlertHandler,
    DeduplicatingAlertPublisher,
)
from footfall.streaming.archive import (
    FLUSH_INTERVAL,
    Archiver,
    ArchiveReplay,
    BufferingArchiver,
)
from footfall.streaming.bursts import (
    EscalationDetector,
    SlidingBurstDetector,
    StaggerBurstDetector,
    TumblingBurstDetector,
    WatermarkedBurstDetector,
    parse_warning_candidates,
)
from footfall.streaming.ingest import (
    EventDeduplicator,
    EventPublisher,
    HitCountJob,
    RequestIngest,
)
from footfall.streaming.inspections import InspectingHandler
from footfall.streaming.runner import DEFAULT_INTERVAL, await_queries
from footfall.streaming.sending import MAX_ATTEMPTS, OutboxSender, make_callback_sender
from footfall.streaming.sql import ContinuousQuery
from footfall.streaming.ticks import TickAverager
from footfall.streaming.topology import LogConsumers, RequestAlertPipeline
from footfall.tables.alert_store import AlertStore
from footfall.tables.archive import CompactedArchive
from footfall.tables.hit_counter import HitCounter
from footfall.tables.outbox import TOPIC, Outbox
from footfall.tables.ticker_folders import COMMIT_DELAY_SECONDS, PartitionedTickerSink

commands = CommandGroup()

_SOURCE_OPTION = option("--source", "Parquet file or folder with the job's input")
_ARCHIVE_SOURCE_OPTION = option("--source", "folder of .gz archive files")
_CODEC_OPTION = option("--codec", "compression of the files", "gzip")
_BASE_STREAM_OPTIONS = (
    option(
        "--source", "Parquet file or folder; a log may also be kafka://host:port/topic"
    ),
    OUTPUT_OPTION,
    RESTART_OPTION,
    option("--max-batch-bytes", "most input per micro-batch", None, type=int),
)
_STREAM_OPTIONS = (*_BASE_STREAM_OPTIONS, interval(DEFAULT_INTERVAL))
_INITIAL_HITS_OPTION = option(
    "--initial-hits", "Parquet counts that the counter starts from", None
)
_INITIAL_ALERTS_OPTION = option(
    "--initial-alerts", "Parquet alerts that are stored already", None
)
_START_HELP = "where the first run starts: earliest, latest or an ISO-8601 time"
_START_OPTION = option("--start", _START_HELP, "earliest")
_TOPIC_OPTION = option("--topic", "topic of the outbox's messages", TOPIC)
_ALERT_MARKERS_OPTION = option(
    "--alert-markers", "texts that make a message an alert", ALERT_MARKERS
)
_WARNING_MARKERS_OPTION = option(
    "--warning-markers", "texts that make it a warning", WARNING_MARKERS
)
_FINAL_OPTION = option(
    "--final", "no input follows this backlog, so settle what is still open", False
)
_WINDOW_PRESETS = {"tumbling": TWO_TIME_COLUMNS, "three-clocks": THREE_TIME_COLUMNS}
_DETECTORS = {
    "watermarked": WatermarkedBurstDetector,
    "sliding": SlidingBurstDetector,
    "stagger": StaggerBurstDetector,
}


def _read_source_stream(
    spark: SparkSession, options: Namespace, table: str
) -> DataFrame:
    if is_topic_url(options.source):
        return read_topic_stream(
            spark, options.source, table, getattr(options, "start", "earliest")
        )
    return read_feed_stream(spark, options.source, table, options.max_batch_bytes)


def _build_stream_args(
    spark: SparkSession, options: Namespace, table: str
) -> tuple[DataFrame, str, str]:
    """Return the source stream, checkpoint location and trigger interval for a streaming job."""
    return _read_source_stream(spark, options, table), options.restart, options.interval


def _seed_hits(spark: SparkSession, options: Namespace, hits: HitCounter) -> None:
    if options.initial_hits:
        hits.seed(read_feed(spark, options.initial_hits, "path_hits"))


def _seed_alerts(spark: SparkSession, options: Namespace, store: AlertStore) -> None:
    if options.initial_alerts:
        store.seed(read_feed(spark, options.initial_alerts, "stored_alerts"))


@commands(*_STREAM_OPTIONS, _INITIAL_HITS_OPTION)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Count gateway requests per path and publish their events to the log."""
    job = RequestIngest(spark, options.output)
    _seed_hits(spark, options, job.hits)
    await_queries(job.start(*_build_stream_args(spark, options, "http_requests")))


@commands(*_STREAM_OPTIONS, _INITIAL_HITS_OPTION)
def count_hits(spark: SparkSession, options: Namespace) -> None:
    """Count gateway requests per path without publishing events."""
    job = HitCountJob(spark, options.output)
    _seed_hits(spark, options, job.hits)
    await_queries(job.start(*_build_stream_args(spark, options, "http_requests")))


@commands(*_STREAM_OPTIONS)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish structured events to a log of keyed JSON records."""
    await_queries(
        EventPublisher(spark, options.output).start(
            *_build_stream_args(spark, options, "behavior_events")
        )
    )


@commands(*_STREAM_OPTIONS)
def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Remove redelivered duplicates from a stream of structured events."""
    job = EventDeduplicator(spark, options.output)
    await_queries(job.start(*_build_stream_args(spark, options, "behavior_events")))


@commands(
    *_BASE_STREAM_OPTIONS,
    interval(FLUSH_INTERVAL),
    _CODEC_OPTION,
    option("--buffered", "shuffle to fill each file up to 60 seconds or 64 MB", False),
)
def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive the event log as compressed files partitioned by hour."""
    archiver_cls = BufferingArchiver if options.buffered else Archiver
    job = archiver_cls(spark, options.output, options.codec)
    await_queries(job.start(*_build_stream_args(spark, options, "event_records")))


@commands(_ARCHIVE_SOURCE_OPTION, OUTPUT_OPTION, BATCH_OPTION, _CODEC_OPTION)
def compact_archive(spark: SparkSession, options: Namespace) -> None:
    """Compact small archive files into a new archive with fewer, larger files."""
    files = read_whole_files(spark, options.source, "*.gz")
    CompactedArchive(spark, options.output, options.codec).add(files, options.batch)


@commands(_ARCHIVE_SOURCE_OPTION, OUTPUT_OPTION, BATCH_OPTION)
def replay_archive(spark: SparkSession, options: Namespace) -> None:
    """Split archive files into individual JSON records."""
    files = read_whole_files(spark, options.source, "*.gz")
    ArchiveReplay(spark, options.output).replay(files, options.batch)


@commands(
    *_STREAM_OPTIONS,
    option("--start", _START_HELP, "latest"),
    option(
        "--name", "name of the destination below the output folder", "abnormal_events"
    ),
    _ALERT_MARKERS_OPTION,
)
def filter_alerts(spark: SparkSession, options: Namespace) -> None:
    """Write error and panic events from the event log to a named table."""
    job = AlertFilter(spark, options.output, options.name, options.alert_markers)
    await_queries(
        job.start(*_build_stream_args(spark, options, "event_records"), options.start)
    )


@commands(
    *_STREAM_OPTIONS,
    option("--start", _START_HELP, "latest"),
    option("--name", "name of the destination below the output folder"),
    option("--statement", "file with a SELECT over the view 'events'", type=Path),
)
def follow_sql(spark: SparkSession, options: Namespace) -> None:
    """Stream the results of a Spark SQL query over the event log into a named table."""
    records = _read_source_stream(spark, options, "event_records")
    event_log = filter_from_start_position(
        records, options.start, options.restart, options.name
    )
    job = ContinuousQuery(
        event_log, options.statement.read_text(), options.output, options.name
    )
    await_queries(job.start(options.restart, options.interval))


@commands(
    *_STREAM_OPTIONS,
    _INITIAL_ALERTS_OPTION,
    _START_OPTION,
    _ALERT_MARKERS_OPTION,
    _TOPIC_OPTION,
)
def detect_alerts(spark: SparkSession, options: Namespace) -> None:
    """Store and publish alerts for errors and panics in the event log."""
    job = AlertHandler(spark, options.output, options.alert_markers, options.topic)
    _seed_alerts(spark, options, job.store)
    await_queries(
        job.start_detection(
            *_build_stream_args(spark, options, "event_records"), options.start
        )
    )


@commands(*_STREAM_OPTIONS, _INITIAL_ALERTS_OPTION, _TOPIC_OPTION)
def deliver_alerts(spark: SparkSession, options: Namespace) -> None:
    """Store, publish and acknowledge alerts delivered by an upstream system."""
    job = AlertHandler(spark, options.output, topic=options.topic)
    _seed_alerts(spark, options, job.store)
    await_queries(
        job.start_delivery(*_build_stream_args(spark, options, "alert_deliveries"))
    )


@commands(
    *_STREAM_OPTIONS,
    option("--inspections", "Parquet file or folder with the feed of inspections"),
    option(
        "--at-once", "answer deliveries without waiting for the inspection feed", False
    ),
    _INITIAL_ALERTS_OPTION,
    _TOPIC_OPTION,
    _FINAL_OPTION,
)
def inspect_alerts(spark: SparkSession, options: Namespace) -> None:
    """Store and publish delivered alerts, blocking updates to those in the inspection feed."""
    job = InspectingHandler(
        spark, options.output, options.topic, in_step=not options.at_once
    )
    _seed_alerts(spark, options, job.store)
    deliveries = _read_source_stream(spark, options, "alert_deliveries")
    inspections = read_feed_stream(spark, options.inspections, "alert_inspections")
    await_queries(job.start(deliveries, inspections, options.restart, options.interval))
    if options.final:
        job.close()


@commands(*_STREAM_OPTIONS, _INITIAL_ALERTS_OPTION, _TOPIC_OPTION)
def announce_once(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate delivered alerts and publish each one once."""
    existing_alerts = options.initial_alerts and read_feed(
        spark, options.initial_alerts, "stored_alerts"
    )
    job = DeduplicatingAlertPublisher(
        spark, options.output, existing_alerts, options.topic
    )
    await_queries(job.start(*_build_stream_args(spark, options, "alert_deliveries")))


@commands(
    option("--sender", "function of a topic and a message, as package.module:name"),
    option("--max-attempts", "how often a message is tried", MAX_ATTEMPTS),
    option(
        "--backoff",
        "seconds before the first retry; later ones wait twice as long",
        1.0,
    ),
    OUTPUT_OPTION,
    RESTART_OPTION,
    interval(DEFAULT_INTERVAL),
)
def send_alerts(spark: SparkSession, options: Namespace) -> None:
    """Send messages from the outbox in the output directory, and record every attempt."""
    sender = make_callback_sender(resolve_name(options.sender))
    job = OutboxSender(
        spark, options.output, sender, options.max_attempts, options.backoff
    )
    await_queries(
        job.start(
            Outbox(spark, f"{options.output}/outbox"), options.restart, options.interval
        )
    )


@commands(
    option("--source", "Parquet with the alerts' event_id and created_at"),
    OUTPUT_OPTION,
    BATCH_OPTION,
)
def mark_inspected(spark: SparkSession, options: Namespace) -> None:
    """Mark alerts as inspected in a store with no active writer; otherwise use inspect-alerts."""
    keys = read_feed(spark, options.source, "stored_alerts").select(*ALERT_KEY)
    now = datetime.now(UTC).isoformat(timespec="seconds")
    AlertHandler(spark, options.output).store.mark_inspected(keys, now, options.batch)


@commands(_ARCHIVE_SOURCE_OPTION, OUTPUT_OPTION, BATCH_OPTION)
def backfill_alerts(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing alerts from the archive into the store in the output directory."""
    files = read_whole_files(spark, options.source, "*.gz")
    AlertBackfill(spark, options.output).recover(files, options.batch)


@commands(
    *_STREAM_OPTIONS,
    _INITIAL_ALERTS_OPTION,
    _START_OPTION,
    _ALERT_MARKERS_OPTION,
    _TOPIC_OPTION,
)
def fan_out(spark: SparkSession, options: Namespace) -> None:
    """Run the archiver and the alert detector on the same event log."""
    job = LogConsumers(spark, options.output, options.alert_markers, options.topic)
    _seed_alerts(spark, options, job.alerts.store)
    await_queries(
        *job.start(*_build_stream_args(spark, options, "event_records"), options.start)
    )


@commands(
    *_STREAM_OPTIONS,
    _INITIAL_HITS_OPTION,
    _INITIAL_ALERTS_OPTION,
    _ALERT_MARKERS_OPTION,
    _TOPIC_OPTION,
)
def requests_to_alerts(spark: SparkSession, options: Namespace) -> None:
    """Run the end-to-end pipeline from gateway requests to the archive and alerts."""
    job = RequestAlertPipeline(
        spark, options.output, options.alert_markers, options.topic
    )
    _seed_hits(spark, options, job.ingest.hits)
    _seed_alerts(spark, options, job.consumers.alerts.store)
    await_queries(*job.start(*_build_stream_args(spark, options, "http_requests")))


@commands(
    *_STREAM_OPTIONS,
    option(
        "--window",
        "kind of window",
        "tumbling",
        choices=(*_WINDOW_PRESETS, *_DETECTORS),
    ),
    option("--min-warnings", "warnings that make a burst", MIN_WARNINGS),
    _START_OPTION,
    _WARNING_MARKERS_OPTION,
    _FINAL_OPTION,
)
def detect_bursts(spark: SparkSession, options: Namespace) -> None:
    """Report actions in the event log with a burst of warnings in a one-minute window."""
    records = _read_source_stream(spark, options, "event_records")
    markers = options.warning_markers
    detector_args = (spark, options.output, options.min_warnings)
    start_args = (
        options.restart,
        options.interval,
    )
    if detector_cls := _DETECTORS.get(options.window):
        event_log = filter_from_start_position(
            records, options.start, options.restart, options.window
        )
        await_queries(
            detector_cls(*detector_args, markers=markers).start(
                parse_warning_candidates(event_log, markers), *start_args
            )
        )
        return
    job = TumblingBurstDetector(
        *detector_args, clocks=_WINDOW_PRESETS[options.window], markers=markers
    )
    await_queries(job.start_on_log(records, *start_args, options.start))
    if options.final:
        job.close()


@commands(
    *_STREAM_OPTIONS, _START_OPTION, _WARNING_MARKERS_OPTION, _ALERT_MARKERS_OPTION
)
def detect_escalations(spark: SparkSession, options: Namespace) -> None:
    """Join alerts in the event log to the warnings that occurred shortly before them."""
    records = _read_source_stream(spark, options, "event_records")
    events = parse_events(
        filter_from_start_position(
            records, options.start, options.restart, "escalation"
        )
    )
    marker_kwargs = {
        "warning_markers": options.warning_markers,
        "alert_markers": options.alert_markers,
    }
    job = EscalationDetector(spark, options.output, **marker_kwargs)
    await_queries(job.start(events, options.restart, options.interval))


@commands(
    *_STREAM_OPTIONS,
    _START_OPTION,
    option(
        "--commit-delay", "seconds from a write to its commit", COMMIT_DELAY_SECONDS
    ),
)
def average_ticks(spark: SparkSession, options: Namespace) -> None:
    """Aggregate the JSON price log into one-minute averages, as CSV partitioned by ticker."""
    job = TickAverager(spark, options.output)
    job.run(
        *_build_stream_args(spark, options, "tick_records"),
        options.start,
        options.commit_delay,
    )


@commands(_SOURCE_OPTION, OUTPUT_OPTION)
def backfill_ticks(spark: SparkSession, options: Namespace) -> None:
    """Recompute the averages from stored ticks and overwrite the affected ticker partitions."""
    ticks = nullify_empty_tickers(read_feed(spark, options.source, "ticks"))
    PartitionedTickerSink(spark, f"{options.output}/averages").replace(
        compute_window_averages(ticks)
    )
