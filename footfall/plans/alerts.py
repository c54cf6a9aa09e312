"""Queries on error and panic alerts: detection, storage, notification and inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, step
from footfall.operators import alerts, events, triage
from footfall.schemas import ALERT_KEY, EVENT_COLUMNS
from footfall.session import new_work_dir
from footfall.sources.feeds import read_table, read_table_stream
from footfall.sources.raw_files import filter_by_suffix
from footfall.streaming.alerts import (
    AlertBackfill,
    AlertFilter,
    AlertHandler,
    DeduplicatingAlertPublisher,
)
from footfall.streaming.inspections import InspectingHandler
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.streaming.sending import MAX_ATTEMPTS, OutboxSender, make_simulated_sender
from footfall.streaming.topology import LogConsumers, RequestAlertPipeline
from footfall.tables.alert_store import AlertStore
from footfall.tables.outbox import TOPIC


def abnormal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events that report an error or a panic, using the streaming detector's rule."""
    history = read_table(spark, data_dir, "behavior_events")
    return events.abnormal_events(history).select("seq_no", *EVENT_COLUMNS)


def alerts_from_start_time(
    spark: SparkSession, data_dir: str, position: str = "2024-02-29T00:00:00Z"
) -> DataFrame:
    """Run the streaming filter on the log from ``position`` and return the errors and panics."""
    work_dir = new_work_dir(spark, "alert-filter")
    job = AlertFilter(spark, work_dir)
    records = read_table_stream(spark, data_dir, "event_records", spread=True)
    await_queries(job.start(records, f"{work_dir}/restart", BACKLOG, position))
    return job.matches.read()


def alert_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on the log and return the alert store with each alert's notification count."""
    work_dir = new_work_dir(spark, "alert-detection")
    job = AlertHandler(spark, work_dir)
    job.store.seed(read_table(spark, data_dir, "stored_alerts"))
    records = read_table_stream(spark, data_dir, "event_records", spread=True)
    await_queries(job.start_detection(records, f"{work_dir}/restart", BACKLOG))
    notification_counts = job.outbox.read().groupBy(*ALERT_KEY).count()
    return (
        job.store.read()
        .join(notification_counts, list(ALERT_KEY), "left")
        .select(
            *EVENT_COLUMNS, "inspected_at", F.zeroifnull("count").alias("notifications")
        )
    )


def alert_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish the accepted deliveries, and return the result of every delivery."""
    work_dir = new_work_dir(spark, "alert-delivery")
    job = AlertHandler(spark, work_dir)
    job.store.seed(read_table(spark, data_dir, "stored_alerts"))
    deliveries = read_table_stream(spark, data_dir, "alert_deliveries", spread=True)
    await_queries(job.start_delivery(deliveries, f"{work_dir}/restart", BACKLOG))
    return job.statuses.read().select("seq_no", "record_id", "result", "reason")


def alert_inspection_job(
    spark: SparkSession, data_dir: str, topic: str = TOPIC
) -> DataFrame:
    """Apply deliveries and inspections in order; return the store with each alert's deliveries."""
    work_dir = new_work_dir(spark, "alert-inspection")
    job = InspectingHandler(spark, work_dir, topic)
    job.store.seed(read_table(spark, data_dir, "stored_alerts"))
    deliveries = read_table_stream(spark, data_dir, "alert_deliveries", spread=True)
    inspections = read_table_stream(spark, data_dir, "alert_inspections")
    await_queries(job.start(deliveries, inspections, f"{work_dir}/restart", BACKLOG))
    job.close()
    return job.account()


def alert_send_retry(
    spark: SparkSession,
    data_dir: str,
    topic: str = TOPIC,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return all send attempts for the stored deliveries, with responses from ``send_outcomes``."""
    work_dir = new_work_dir(spark, "alert-sending")
    job = AlertHandler(spark, work_dir, topic=topic)
    job.store.seed(read_table(spark, data_dir, "stored_alerts"))
    deliveries = read_table_stream(spark, data_dir, "alert_deliveries", spread=True)
    await_queries(job.start_delivery(deliveries, f"{work_dir}/restart", BACKLOG))
    service = make_simulated_sender(read_table(spark, data_dir, "send_outcomes"))
    sender = OutboxSender(spark, work_dir, service, max_attempts)
    await_queries(sender.start(job.outbox, f"{work_dir}/restart", BACKLOG))
    return sender.ledger.read().select(
        "seq_no", "attempt_no", "topic", "message", "outcome", "status"
    )


def event_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one log to the archive and the alert detector, and return hourly output counts."""
    work_dir = new_work_dir(spark, "event-fanout")
    job = LogConsumers(spark, work_dir)
    job.alerts.store.seed(read_table(spark, data_dir, "stored_alerts"))
    records = read_table_stream(
        spark, data_dir, "event_records", spread=step("arrival_ts", HOUR)
    )
    await_queries(*job.start(records, f"{work_dir}/restart", BACKLOG))
    return job.hourly_account()


def request_to_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request-to-alert pipeline and return the alerts it wrote, flagging new ones."""
    work_dir = new_work_dir(spark, "request-to-alert")
    job = RequestAlertPipeline(spark, work_dir)
    store = job.consumers.alerts.store
    existing_alerts = read_table(spark, data_dir, "stored_alerts")
    store.seed(existing_alerts)
    requests = read_table_stream(spark, data_dir, "http_requests", spread=True)
    await_queries(*job.start(requests, f"{work_dir}/restart", BACKLOG))
    return (
        store.read()
        .filter(F.col("seq_no").isNotNull())
        .join(
            existing_alerts.select(*ALERT_KEY, F.lit(True).alias("known")),
            list(ALERT_KEY),
            "left",
        )
        .select(*EVENT_COLUMNS, F.col("known").isNull().alias("is_new"))
    )


def delivery_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into an event, or report why decoding failed."""
    decoded = alerts.decode_deliveries(
        read_table(spark, data_dir, "alert_deliveries", spread=True)
    )
    return decoded.select("seq_no", "status", *EVENT_COLUMNS)


def delivery_batch_abort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's result when a rejected write aborts the rest of its batch."""
    inspected = alerts.inspected_keys(read_table(spark, data_dir, "stored_alerts"))
    deliveries = read_table(spark, data_dir, "alert_deliveries", spread=True)
    return alerts.abort_after_first_rejection(deliveries, inspected)


def stuck_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are repeatedly redelivered although the store will never accept them."""
    inspected = alerts.inspected_keys(read_table(spark, data_dir, "stored_alerts"))
    deliveries = read_table(spark, data_dir, "alert_deliveries", spread=True)
    return alerts.find_stuck_deliveries(deliveries, inspected)


def alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the alert store and return each row with its merge outcome."""
    existing_alerts = read_table(spark, data_dir, "stored_alerts")
    store = AlertStore(spark, new_work_dir(spark, "alert-upsert"))
    store.seed(existing_alerts)
    deliveries = read_table(spark, data_dir, "alert_deliveries", spread=True)
    store.upsert(alerts.get_delivered_alerts(deliveries), "merge")
    upsert_keys = store.written_keys()
    store.compact()
    return alerts.with_merge_outcome(
        store.read().drop("seq_no"), existing_alerts, upsert_keys
    )


def alert_notify_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each new alert once, deduplicating redeliveries, and return the outbox."""
    work_dir = new_work_dir(spark, "alert-announce")
    job = DeduplicatingAlertPublisher(
        spark, work_dir, announced=read_table(spark, data_dir, "stored_alerts")
    )
    deliveries = read_table_stream(spark, data_dir, "alert_deliveries", spread=True)
    await_queries(job.start(deliveries, f"{work_dir}/restart", BACKLOG))
    return job.outbox.read().select(*ALERT_KEY, "seq_no", "record_id", "message")


def alert_backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the store from the archive and return the missing alerts that were inserted."""
    work_dir = new_work_dir(spark, "alert-backfill")
    job = AlertBackfill(spark, work_dir)
    job.store.seed(read_table(spark, data_dir, "stored_alerts"))
    files = filter_by_suffix(
        read_table(spark, data_dir, "raw_files", spread=True), ".gz"
    )
    return job.recover(files, "backfill")


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored alerts, ranked newest first for pagination."""
    return triage.rank_newest_first(read_table(spark, data_dir, "stored_alerts"))


def alert_inspection_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize uninspected alerts per business and action."""
    return triage.summarize_inspection_backlog(
        read_table(spark, data_dir, "stored_alerts")
    )


def alert_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the event history to find missing, stale or store-only alerts."""
    history = read_table(spark, data_dir, "behavior_events")
    return triage.reconcile(history, read_table(spark, data_dir, "stored_alerts"))


def alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts by shared users and objects, so that each incident is inspected once."""
    return triage.group_alerts(read_table(spark, data_dir, "behavior_events"))
