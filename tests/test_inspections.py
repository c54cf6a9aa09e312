import pytest

from footfall.plans.alerts import alert_inspection_job
from footfall.streaming.inspections import InspectingHandler
from footfall.streaming.runner import BACKLOG, await_queries
from tests.support.brute_force import load_decoded_deliveries, get_event_key
from tests.support.events import crash_once, delivery, event, assert_queries_crash
from tests.support.tables import assert_same_rows, make_df, load, collect_tuples


def make_inspection(inspection_id, after_seq_no, event_id):
    """Build a synthetic ``alert_inspections`` row."""
    position = {"inspection_id": inspection_id, "after_seq_no": after_seq_no}
    return position | {
        "event_id": event_id,
        "created_at": "noon",
        "inspected_at": f"i{inspection_id}",
    }


def test_alert_store_matches_sequential_replay(spark, sample_dir):
    zero_counts = {"accepted": 0, "refused": 0}
    store = {
        get_event_key(row): row | zero_counts
        for row in load(sample_dir, "stored_alerts")
    }
    steps = [
        ((row["seq_no"], 0, 0), row["event"])
        for row in load_decoded_deliveries(sample_dir)
    ]
    inspections = load(sample_dir, "alert_inspections")
    steps += [
        ((row["after_seq_no"], 1, row["inspection_id"]), row) for row in inspections
    ]
    for (_, is_inspection, _), row in sorted(steps, key=lambda step: step[0]):
        alert = store.get(get_event_key(row))
        if is_inspection:
            if alert and alert["inspected_at"] is None:
                alert["inspected_at"] = row["inspected_at"]
        elif alert and alert["inspected_at"] is not None:
            alert["refused"] += 1
        elif all(get_event_key(row)):
            accepted = (alert or zero_counts)["accepted"] + 1
            store[get_event_key(row)] = row | {
                "inspected_at": None,
                "accepted": accepted,
                "refused": 0,
            }
    assert_same_rows(alert_inspection_job(spark, sample_dir), list(store.values()))


@pytest.mark.parametrize(
    "first_cut", [(5, 1), (1, 6)], ids=["deliveries_ahead", "inspections_ahead"]
)
def test_output_is_unaffected_by_feed_lag_or_crash(
    spark, feed, output, restart, monkeypatch, first_cut
):
    deliveries = [delivery(n, f"v{n}", event_id="new") for n in (10, 20, 30)]
    deliveries += [delivery(40, event_id="frozen"), delivery(50, payload=b"{cut")]
    inspections = [
        make_inspection(1, 5, "new"),
        make_inspection(2, 20, "new"),
        make_inspection(3, 20, "new"),
    ]
    inspections += [
        make_inspection(4, 21, None),
        make_inspection(5, 22, "frozen"),
        make_inspection(6, 99, "old"),
    ]
    job = InspectingHandler(spark, output)
    feeds = (
        feed("alert_deliveries"),
        feed("alert_inspections"),
    )
    stored_alerts = [
        event(1, "kept", event_id="frozen", inspected_at=""),
        event(2, "kept", event_id="old"),
    ]
    job.store.seed(make_df(spark, "stored_alerts", stored_alerts))

    def start_job(*batches):
        return job.start(
            *(source.deliver(batch) for source, batch in zip(feeds, batches)),
            restart,
            BACKLOG,
        )

    await_queries(start_job(deliveries[: first_cut[0]], inspections[: first_cut[1]]))
    crash_once(monkeypatch, job.outbox)
    assert_queries_crash(
        start_job(deliveries[first_cut[0] :], inspections[first_cut[1] :])
    )
    await_queries(start_job([], []))
    job.close()

    assert collect_tuples(
        job.account(), "event_id", "error_msg", "inspected_at", "accepted", "refused"
    ) == [
        ("frozen", "kept", "", 0, 1),
        ("new", "v20", "i2", 2, 1),
        ("old", "kept", "i6", 0, 0),
    ]
    assert collect_tuples(job.outbox.read(), "seq_no") == [(10,), (20,)]
    assert collect_tuples(
        job.quarantine.read(), "inspection_id", "seq_no", "reason"
    ) == [
        (None, 30, "inspected"),
        (None, 40, "inspected"),
        (None, 50, "undecodable"),
        (1, None, "no_alert"),
        (3, None, "already_inspected"),
        (4, None, "no_alert"),
        (5, None, "already_inspected"),
    ]


def test_alert_inspected_mid_stream_rejects_next_delivery(spark, feed, output, restart):
    deliveries = feed("alert_deliveries")
    inspections = feed("alert_inspections")
    job = InspectingHandler(spark, output, in_step=False)
    query = job.start(deliveries.stream(), inspections.stream(), restart, "0 seconds")
    try:
        for source, row in (
            (deliveries, delivery(1, "first")),
            (inspections, make_inspection(1, 1, "e1")),
            (deliveries, delivery(2, "second", event_id="e1")),
        ):
            source.deliver([row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.account(), "error_msg", "inspected_at", "refused") == [
        ("first", "i1", 1)
    ]
