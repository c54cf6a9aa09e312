import json

from footfall.plans import events
from footfall.streaming.ingest import (
    EventDeduplicator,
    EventPublisher,
    HitCountJob,
    RequestIngest,
)
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.tables.hit_counter import HitCounter
from tests.support.awkward import COLUMNS, JSON_NAMES
from tests.support.events import crash_once, event, request, assert_queries_crash
from tests.support.tables import at, make_df, load, collect_rows, collect_tuples


def test_published_json_round_trips_to_source_events(spark, data_dir):
    published = collect_rows(events.event_json_publish(spark, data_dir))
    assert not any(
        "\n" in row["payload"] or "\r" in row["payload"] for row in published
    )
    actual = [
        (row["seq_no"], row["record_key"], json.loads(row["payload"]))
        for row in published
    ]
    assert sorted(actual) == sorted(
        (row["seq_no"], row["event_id"], dict(zip(JSON_NAMES, map(row.get, COLUMNS))))
        for row in load(data_dir, "behavior_events")
        if row["event_id"]
    )


def test_publisher_resumes_and_quarantines(spark, feed, output, restart):
    source = feed("behavior_events")
    for rows in [event(1), event(2, event_id="")], [event(3), event(4, event_id=None)]:
        job = EventPublisher(spark, output)
        await_queries(job.start(source.deliver(rows), restart, BACKLOG))
    assert collect_tuples(job.log.read(), "record_key") == [("e1",), ("e3",)]
    assert collect_tuples(job.quarantine.read(), "seq_no", "reason") == [
        (2, "no_id"),
        (4, "no_id"),
    ]


def test_ingest_recovers_from_crash_between_writes(
    spark, feed, output, restart, monkeypatch
):
    source = feed("http_requests")
    job = RequestIngest(spark, output)
    job.hits.seed(make_df(spark, "path_hits", [{"path": "/event", "hits": 100}]))
    first_batch = [
        request(1),
        request(2, body="{cut"),
        request(3, event_id=0),
        request(4, path="/"),
    ]
    crash_once(monkeypatch, job.quarantine)
    assert_queries_crash(job.start(source.deliver(first_batch), restart, BACKLOG))
    await_queries(
        job.start(source.deliver([request(5, event_id="0")]), restart, BACKLOG)
    )

    assert collect_tuples(job.hits.read(), "path", "hits") == [
        ("/", 1),
        ("/event", 104),
    ]
    assert collect_tuples(job.log.read(), "record_key") == [("0",), ("e1",)]
    quarantined = collect_tuples(job.quarantine.read(), "request_id", "reason")
    assert quarantined == [(2, "bad_body"), (3, "no_id")]


def test_hit_counts_are_readable_while_stream_runs(spark, feed, output, restart):
    source = feed("http_requests")
    job = HitCountJob(spark, output)
    query = job.start(source.stream(), restart, "0 seconds")
    try:
        for count, seconds in enumerate([50, 10], start=1):
            source.deliver([request(count, seconds=seconds)])
            query.processAllAvailable()
            assert collect_tuples(job.hits.read()) == [("/event", count, at(50))]
    finally:
        query.stop()
    await_queries(job.start(source.deliver([request(3, seconds=70)]), restart, BACKLOG))
    assert collect_tuples(job.hits.read()) == [("/event", 3, at(70))]


def test_hit_counter_is_idempotent_per_batch(spark, output):
    requests_df = make_df(spark, "http_requests", [request(1), request(2)])
    for batch_id in "monday", "monday", "tuesday":
        HitCounter(spark, output).add(requests_df, batch_id)
    assert collect_tuples(HitCounter(spark, output).read(), "hits") == [(4,)]


def test_deduplicates_events_across_restarts(spark, feed, output, restart):
    source = feed("behavior_events")
    first_batch = [
        event(2, event_id="a"),
        event(1, event_id="a"),
        event(3, event_id=""),
    ]
    second_batch = [
        event(4, event_id="a"),
        event(5, event_id=""),
        event(6, event_id="a", created_at="x"),
    ]
    for rows in first_batch, second_batch:
        job = EventDeduplicator(spark, output)
        await_queries(job.start(source.deliver(rows), restart, BACKLOG))
    assert collect_tuples(job.passed.read(), "seq_no") == [(1,), (3,), (5,), (6,)]


def test_replayed_batch_is_not_dropped_as_duplicate(
    spark, feed, output, restart, monkeypatch
):
    source = feed("behavior_events")
    job = EventDeduplicator(spark, output)
    crash_once(monkeypatch, job.passed._files, "move")
    assert_queries_crash(
        job.start(source.deliver([event(5), event(6, event_id="e5")]), restart, BACKLOG)
    )
    late_duplicates = [event(1, event_id="e5"), event(2, event_id="e5")]
    await_queries(
        job.start(source.deliver([*late_duplicates, event(7)]), restart, BACKLOG)
    )
    assert collect_tuples(job.passed.read(), "seq_no") == [(5,), (7,)]
