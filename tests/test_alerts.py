import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from footfall.plans import alerts
from footfall.session import create_local_df
from footfall.streaming.alerts import (
    AlertBackfill,
    AlertFilter,
    AlertHandler,
    DeduplicatingAlertPublisher,
)
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.streaming.sending import (
    OutboxSender,
    make_callback_sender,
    make_simulated_sender,
)
from footfall.streaming.topology import LogConsumers, RequestAlertPipeline
from tests.support import brute_force
from tests.support.awkward import COLUMNS
from tests.support.brute_force import load_decoded_deliveries, get_event_key
from tests.support.events import (
    ERROR,
    crash_once,
    delivery,
    event,
    payload,
    record,
    request,
    assert_queries_crash,
)
from tests.support.tables import assert_same_rows, at, make_df, load, collect_tuples


def load_stored_alerts_by_key(data_dir):
    return {get_event_key(alert): alert for alert in load(data_dir, "stored_alerts")}


def classify_deliveries(data_dir):
    stored_alerts = load_stored_alerts_by_key(data_dir)
    for row in load_decoded_deliveries(data_dir):
        key = get_event_key(row["event"])
        if row["status"] != "decoded":
            yield row, "Ok", "undecodable"
        elif not all(key):
            yield row, "DeliveryFailed", "empty_key"
        elif stored_alerts.get(key, {}).get("inspected_at") is not None:
            yield row, "DeliveryFailed", "inspected"
        else:
            yield row, "Ok", "stored"


def select_fields(row, *names):
    return {name: row[name] for name in names}


def test_decoding_matches_brute_force(spark, data_dir):
    rows = load_decoded_deliveries(data_dir)
    expected = [select_fields(row, "seq_no", "status") | row["event"] for row in rows]
    assert_same_rows(alerts.delivery_decode(spark, data_dir), expected)


def test_statuses_match_brute_force(spark, data_dir):
    expected = [
        select_fields(row, "seq_no", "record_id") | {"result": result, "reason": reason}
        for row, result, reason in classify_deliveries(data_dir)
    ]
    assert_same_rows(alerts.alert_delivery_job(spark, data_dir), expected)


def test_batch_abort_matches_brute_force(spark, data_dir):
    first_failure_by_batch, expected = {}, []
    for row, result, _ in classify_deliveries(data_dir):
        blocked_by = first_failure_by_batch.get(row["batch_id"])
        if blocked_by is not None:
            result = "NotProcessed"
        elif result == "DeliveryFailed":
            first_failure_by_batch[row["batch_id"]] = row["seq_no"]
        response = {"result": result, "blocked_by": blocked_by}
        expected.append(
            select_fields(row, "seq_no", "batch_id", "record_id") | response
        )
    assert_same_rows(alerts.delivery_batch_abort(spark, data_dir), expected)


def test_stuck_deliveries_match_brute_force(spark, data_dir):
    attempts, latest_results = defaultdict(list), {}
    for row, result, reason in classify_deliveries(data_dir):
        attempts[row["record_id"]].append(row["delivered_ts"])
        latest_results[row["record_id"]] = result, reason
    expected = [
        (record_id, reason, len(timestamps), min(timestamps), max(timestamps))
        for record_id, (result, reason) in latest_results.items()
        if result == "DeliveryFailed" and len(timestamps := attempts[record_id]) > 1
    ]
    assert (
        collect_tuples(alerts.stuck_deliveries(spark, data_dir))
        == sorted(expected)
        != []
    )


def test_upsert_matches_brute_force(spark, data_dir):
    before = load_stored_alerts_by_key(data_dir)
    after = {key: alert | {"outcome": "untouched"} for key, alert in before.items()}
    for row, _, reason in classify_deliveries(data_dir):
        key = get_event_key(row["event"])
        if reason == "inspected":
            after[key]["outcome"] = "protected"
        elif reason == "stored":
            outcome = "replaced" if key in before else "inserted"
            after[key] = row["event"] | {"inspected_at": None, "outcome": outcome}
    assert_same_rows(alerts.alert_upsert(spark, data_dir), list(after.values()))


def test_deduplicated_notifications_match_brute_force(spark, data_dir):
    notified_keys = set(load_stored_alerts_by_key(data_dir))
    expected = []
    for row in load_decoded_deliveries(data_dir):
        key = get_event_key(row["event"])
        if all(key) and key not in notified_keys:
            notified_keys.add(key)
            delivery_fields = select_fields(row, "seq_no", "record_id", "message")
            expected.append(
                select_fields(row["event"], "event_id", "created_at") | delivery_fields
            )
    assert_same_rows(alerts.alert_notify_once(spark, data_dir), expected)


def test_backfill_matches_brute_force(spark, data_dir):
    stored_alerts = load_stored_alerts_by_key(data_dir)
    recovered = {}
    files = brute_force.raw_files(data_dir, ".gz")
    for file in sorted(
        files, key=lambda file: (file["modified_ts"], file["file_path"])
    ):
        for raw in brute_force.split_file(file["content"])[0]:
            fields = brute_force.parse_object(brute_force.decode_with_replacement(raw))
            if fields.get("createdAt") is None:
                fields["createdAt"] = fields.get("createdTime")
            row = {}
            for column in COLUMNS:
                text = (
                    brute_force.as_text(
                        fields.get(brute_force.COLUMN_TO_JSON_NAME[column])
                    )
                    or ""
                )
                row[column] = text[: brute_force.COLUMN_WIDTHS[column]]
            key = get_event_key(row)
            if (
                brute_force.is_alert(row["error_msg"])
                and all(key)
                and key not in stored_alerts
            ):
                recovered[key] = row | select_fields(file, "file_path")
    assert_same_rows(
        alerts.alert_backfill_from_archive(spark, data_dir), list(recovered.values())
    )


def test_backfill_preserves_existing_rows_and_is_idempotent(spark, output):
    job = AlertBackfill(spark, output)
    job.store.seed(make_df(spark, "stored_alerts", [event(1, "kept")]))
    content = (payload(event(1, ERROR)) + payload(event(2, ERROR))).encode()
    files_df = make_df(spark, "raw_files", [{"file_path": "f", "content": content}])
    assert job.recover(files_df, "first").count() == 1
    assert job.recover(files_df, "second").count() == 0
    assert collect_tuples(job.store.read(), "event_id", "error_msg") == [
        ("e1", "kept"),
        ("e2", ERROR),
    ]


def test_replayed_batch_reuses_original_classification(
    spark, feed, output, restart, monkeypatch
):
    source = feed("event_records")
    job = AlertHandler(spark, output)
    first_batch = [
        record(1, ERROR),
        record(2, payload="{cut"),
        record(3, ERROR, created_at=None),
    ]
    crash_once(monkeypatch, job.outbox)
    assert_queries_crash(
        job.start_detection(source.deliver([*first_batch, record(4)]), restart, BACKLOG)
    )
    assert (job.store.read().count(), job.outbox.read().count()) == (1, 0)

    key_df = create_local_df(
        spark, [("e1", "noon")], "event_id string, created_at string"
    )
    job.store.mark_inspected(key_df, "today", "inspection")
    second_batch = [record(5, "again [panic]", event_id="e1")]
    await_queries(job.start_detection(source.deliver(second_batch), restart, BACKLOG))

    assert collect_tuples(job.store.read(), "error_msg", "inspected_at") == [
        (ERROR, "today")
    ]
    [(message,)] = collect_tuples(job.outbox.read(), "message")
    assert json.loads(message) == json.loads(first_batch[0]["payload"])
    reasons = collect_tuples(job.quarantine.read(), "seq_no", "reason")
    assert reasons == [(2, "undecodable"), (3, "empty_key"), (5, "inspected")]


def test_deliveries_are_processed_despite_send_failures(spark, feed, output, restart):
    def send(topic, message):
        if "second" in message:
            raise ConnectionError("made-up outage")

    rows = [delivery(1, "first"), delivery(2, "second", event_id="e1")]
    # Synthetic payload with invalid UTF-8.
    rows.append(delivery(3, payload=b"\xff"))
    job = AlertHandler(spark, output)
    sender = OutboxSender(spark, output, make_callback_sender(send), 2)
    await_queries(
        job.start_delivery(feed("alert_deliveries").deliver(rows), restart, BACKLOG)
    )
    for _ in range(2):
        await_queries(sender.start(job.outbox, restart, BACKLOG))

    assert collect_tuples(job.statuses.read(), "result") == [("Ok",)] * 3
    assert collect_tuples(job.store.read(), "error_msg") == [("second",)]
    assert collect_tuples(job.quarantine.read(), "payload") == [(b"\xff",)]
    assert collect_tuples(
        sender.ledger.read(), "message", "attempt_no", "outcome", "status"
    ) == [
        (rows[0]["payload"].decode(), 1, "ok", "sent"),
        (
            rows[1]["payload"].decode(),
            1,
            "ConnectionError('made-up outage')",
            "retried",
        ),
        (
            rows[1]["payload"].decode(),
            2,
            "ConnectionError('made-up outage')",
            "given_up",
        ),
    ]
    assert collect_tuples(sender.given_up.read(), "seq_no", "topic") == [
        (2, "abnormal-events")
    ]


def test_send_ledger_matches_brute_force(spark, sample_dir):
    rows = load(sample_dir, "send_outcomes")
    outcomes = {(row["seq_no"], row["attempt_no"]): row["outcome"] for row in rows}
    expected = []
    for row, _, reason in classify_deliveries(sample_dir):
        for attempt in (1, 2, 3) if reason == "stored" else ():
            outcome = outcomes.get((row["seq_no"], attempt))
            status = (
                "sent" if outcome == "ok" else "given_up" if attempt == 3 else "retried"
            )
            outcome = "no_reply" if outcome is None else outcome
            expected.append(
                (row["seq_no"], attempt, "urgent", row["message"], outcome, status)
            )
            if status == "sent":
                break
    assert (
        collect_tuples(alerts.alert_send_retry(spark, sample_dir, "urgent")) == expected
    )


def test_recorded_attempt_is_not_repeated_after_restart(spark, feed, output, restart):
    def send(attempts_df):
        attempt_numbers.append(attempts_df.first().attempt_no)
        if len(attempt_numbers) == 2:
            raise OSError("made-up crash")
        return make_simulated_sender(make_df(spark, "send_outcomes", []))(attempts_df)

    attempt_numbers = []
    job = AlertHandler(spark, output)
    sender = OutboxSender(spark, output, send)
    await_queries(
        job.start_delivery(
            feed("alert_deliveries").deliver([delivery(1)]), restart, BACKLOG
        )
    )
    assert_queries_crash(sender.start(job.outbox, restart, BACKLOG))
    await_queries(sender.start(job.outbox, restart, BACKLOG))
    assert attempt_numbers == [1, 2, 2, 3]
    assert collect_tuples(sender.ledger.read(), "attempt_no", "outcome") == [
        (n, "no_reply") for n in (1, 2, 3)
    ]
    with pytest.raises(ValueError, match="topic"):
        AlertHandler(spark, output, topic="")


def test_detection_emits_one_alert_per_error_event(spark, feed, output, restart):
    rows = [record(seq_no, ERROR if seq_no < 10 else "") for seq_no in range(20)]
    job = AlertHandler(spark, output)
    await_queries(
        job.start_detection(feed("event_records").deliver(rows), restart, BACKLOG)
    )
    expected = [(f"e{seq_no}",) for seq_no in range(10)]
    assert (
        collect_tuples(job.store.read(), "event_id")
        == collect_tuples(job.outbox.read(), "event_id")
        == expected
    )


def test_detection_resumes_from_checkpoint_when_markers_change(
    spark, feed, output, restart
):
    source = feed("event_records")
    first_batch = [record(1, ERROR, -1), record(2, ERROR), record(3, "[Fault]")]
    second_batch = [record(4, "[Fault]", -1), record(5, ERROR), record(6, "[Fault]")]
    for rows, markers, start in (first_batch, [ERROR], "2024-02-29"), (
        second_batch,
        ["[Fault]"],
        "earliest",
    ):
        job = AlertHandler(spark, output, markers)
        await_queries(
            job.start_detection(source.deliver(rows), restart, BACKLOG, start)
        )
    assert collect_tuples(job.outbox.read(), "seq_no") == [(2,), (6,)]


def test_deduplication_state_persists_across_restarts(spark, feed, output, restart):
    source = feed("alert_deliveries")
    for rows in [delivery(1)], [delivery(2, event_id="e1"), delivery(3)]:
        job = DeduplicatingAlertPublisher(spark, output)
        await_queries(job.start(source.deliver(rows), restart, BACKLOG))
    assert collect_tuples(job.outbox.read(), "seq_no") == [(1,), (3,)]


def test_initial_start_position_persists_across_restarts(spark, feed, output, restart):
    source = feed("event_records")
    job = AlertFilter(spark, output)
    await_queries(
        job.start(source.deliver([record(1, ERROR)]), restart, BACKLOG, "latest")
    )
    downtime_ts = datetime.now(UTC) - timedelta(milliseconds=1)
    rows = [record(2, ERROR, arrival_ts=downtime_ts), record(3, ERROR)]
    await_queries(job.start(source.deliver(rows), restart, BACKLOG, "latest"))
    await_queries(
        job.start(source.deliver([record(4, ERROR)]), restart, BACKLOG, "earliest")
    )
    assert collect_tuples(job.matches.read(), "seq_no") == [(2,)]


def test_stopped_consumer_catches_up_independently(spark, feed, output, restart):
    source = feed("event_records")
    job = LogConsumers(spark, output)
    rows = [record(seq_no, ERROR if seq_no % 2 else "fine") for seq_no in range(20)]
    await_queries(*job.start(source.deliver(rows[:6]), restart, BACKLOG))
    await_queries(job.archive.start(source.deliver(rows[6:]), restart, BACKLOG))
    assert collect_tuples(job.hourly_account()) == [(at(0), 20, 3, 0)]
    await_queries(*job.start(source.stream(), restart, BACKLOG))
    assert collect_tuples(job.hourly_account()) == [(at(0), 20, 10, 0)]


def test_all_stages_resume_after_live_run(spark, feed, output, restart):
    source = feed("http_requests")
    job = RequestAlertPipeline(spark, output)
    ingest, archive, detection = job.start(source.stream(), restart, "0 seconds")
    try:
        source.deliver([request(1, ERROR), request(2)])
        ingest.processAllAvailable()
        detection.processAllAvailable()
        assert job.consumers.alerts.store.read().count() == 1
    finally:
        for query in ingest, archive, detection:
            query.stop()
    job = RequestAlertPipeline(spark, output)
    await_queries(*job.start(source.deliver([request(3, ERROR)]), restart, BACKLOG))
    assert collect_tuples(job.ingest.hits.read(), "hits") == [(3,)]
    assert collect_tuples(job.consumers.hourly_account()) == [(at(0), 3, 2, 0)]
