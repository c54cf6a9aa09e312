"""Test recovery when a stream crashes after writing a micro-batch but before Spark commits it."""

import pytest
from pyspark.sql.streaming import DataStreamWriter

from footfall.streaming.alerts import AlertHandler, DeduplicatingAlertPublisher
from footfall.streaming.archive import BufferingArchiver
from footfall.streaming.bursts import (
    EscalationDetector,
    SlidingBurstDetector,
    StaggerBurstDetector,
    TumblingBurstDetector,
    WatermarkedBurstDetector,
)
from footfall.streaming.ingest import EventDeduplicator, RequestIngest
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.streaming.ticks import start_averaging
from footfall.tables.ticker_folders import PartitionedTickerSink
from tests.support.events import (
    ERROR,
    WARNING,
    delivery,
    event,
    record,
    request,
    assert_queries_crash,
)
from tests.support.tables import at, collect_tuples

ROW_FACTORIES = {
    "behavior_events": event,
    "event_records": record,
    "alert_deliveries": delivery,
    "http_requests": request,
}
# Job class -> (input table, output reader, expected row count after both batches below).
JOBS = {
    EventDeduplicator: ("behavior_events", lambda job: job.passed.read(), 13),
    WatermarkedBurstDetector: ("behavior_events", lambda job: job.bursts.read(), 1),
    TumblingBurstDetector: ("behavior_events", lambda job: job.bursts.read(), 1),
    SlidingBurstDetector: ("behavior_events", lambda job: job.flagged.read(), 3),
    StaggerBurstDetector: ("behavior_events", lambda job: job.bursts(), 1),
    EscalationDetector: ("behavior_events", lambda job: job.pairs.read(), 66),
    BufferingArchiver: ("event_records", lambda job: job.lines(), 13),
    DeduplicatingAlertPublisher: (
        "alert_deliveries",
        lambda job: job.outbox.read(),
        13,
    ),
    RequestIngest: ("http_requests", lambda job: job.log.read(), 13),
}


@pytest.fixture
def dying_after_a_write(monkeypatch):
    """Make the next stream fail immediately after processing its first micro-batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("made-up crash")

        monkeypatch.undo()
        return original_foreach_batch(writer, process_batch_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


def make_burst_rows(table):
    """Build two batches of warning-and-alert events: twelve within a minute, then a later one."""
    rows = [
        ROW_FACTORIES[table](second, f"{WARNING} {ERROR}", second)
        for second in [*range(12), 500]
    ]
    return rows[:6], rows[6:]


@pytest.mark.parametrize("make", JOBS)
def test_batch_replay_is_idempotent(
    spark, feed, output, restart, dying_after_a_write, make
):
    table, read_output, expected_count = JOBS[make]
    source, (first_batch, second_batch) = feed(table), make_burst_rows(table)
    assert_queries_crash(
        make(spark, output).start(source.deliver(first_batch), restart, BACKLOG)
    )
    job = make(spark, output)
    await_queries(job.start(source.deliver(second_batch), restart, BACKLOG))
    assert read_output(job).count() == expected_count


def test_replayed_alerts_are_not_republished(
    spark, feed, output, restart, dying_after_a_write
):
    source = feed("event_records")
    job = AlertHandler(spark, output)
    first_batch, second_batch = make_burst_rows("event_records")
    assert_queries_crash(
        job.start_detection(source.deliver(first_batch), restart, BACKLOG)
    )
    await_queries(job.start_detection(source.deliver(second_batch), restart, BACKLOG))
    assert job.outbox.read().count() == job.store.read().count() == 13


def test_replayed_ticks_are_averaged_once(
    spark, feed, output, restart, dying_after_a_write
):
    def start_query(*seconds):
        ticks = [
            {"ticker": "A", "price": second, "event_time": at(second)}
            for second in seconds
        ]
        return start_averaging(source.deliver(ticks), sink, restart, BACKLOG)

    source = feed("ticks")
    sink = PartitionedTickerSink(spark, output)
    assert_queries_crash(start_query(10, 20))
    await_queries(start_query(30, 500))
    sink.commit(delay=0)
    assert collect_tuples(sink.read(), "price", "tick_count") == [(20.0, 3)]
