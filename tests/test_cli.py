"""End-to-end tests that run jobs through the CLI and chain their outputs."""

import json
from pathlib import Path

import pytest

from footfall.cli import main
from footfall.plans import bursts_sql, reports_sql
from footfall.plans.warehouse import new_table_name
from footfall.sources.csv_exports import write_csv
from footfall.sources.feeds import read_table
from footfall.streaming.bursts import TumblingBurstDetector
from footfall.tables.alert_store import AlertStore
from footfall.tables.ticker_folders import PartitionedTickerSink
from tests.support.events import ERROR, record
from tests.support.tables import assert_same_rows, run_sql, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command, expanding @ to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split(), spark)


@pytest.mark.parametrize(
    "command, table, written",
    [
        ("ingest", "http_requests", "log"),
        ("count-hits", "http_requests", "hits"),
        ("publish", "behavior_events", "log"),
        ("deduplicate", "behavior_events", "events"),
        ("archive --buffered", "event_records", "raw"),
        ("filter-alerts --start earliest --name found", "event_records", "found"),
        (
            "detect-alerts --start 2024-01-01 --alert-markers [error] --topic t",
            "event_records",
            "outbox",
        ),
        ("deliver-alerts", "alert_deliveries", "statuses"),
        ("inspect-alerts --inspections @none --final", "alert_deliveries", "outbox"),
        ("announce-once", "alert_deliveries", "outbox"),
        ("fan-out", "event_records", "raw"),
        ("detect-bursts --window sliding", "event_records", "flagged"),
        ("detect-bursts --window watermarked", "event_records", "bursts"),
        ("detect-escalations", "event_records", "pairs"),
        ("average-ticks --commit-delay 0", "tick_records", "averages"),
    ],
)
def test_streaming_command_processes_backlog(
    run, awkward_dir, tmp_path, command, table, written
):
    source_args = f"--source {awkward_dir}/{table}.parquet"
    (tmp_path / "none").mkdir()
    assert (
        run(
            f"{command} {source_args} --output @out --restart @restart --interval backlog"
        )
        == 0
    )
    assert list((tmp_path / "out" / written).rglob("part-*"))


def test_bursts_match_reference_sql_with_small_micro_batches(
    spark, run, awkward_dir, tmp_path
):
    source_args = f"--source {awkward_dir}/event_records.parquet --max-batch-bytes 1"
    run(
        f"detect-bursts {source_args} --output @out --restart @restart --interval backlog --final"
    )
    assert len(list((tmp_path / "restart" / "tumbling" / "commits").glob("[0-9]"))) == 3
    actual_df = TumblingBurstDetector(spark, f"{tmp_path}/out").read()
    assert_same_rows(actual_df, run_sql(awkward_dir, bursts_sql.TWO_TIMESTAMP_BURSTS))


def test_requests_to_archive_to_warehouse_end_to_end(spark, run, awkward_dir, tmp_path):
    stream_args = "--restart @restart --interval backlog"
    batch_table = new_table_name()
    stream_table = new_table_name()
    run(
        f"requests-to-alerts --source {awkward_dir}/http_requests.parquet --output @live {stream_args}"
    )
    run(
        f"error-report --source @live/raw --table {batch_table} --output @loaded --batch first"
    )
    run(
        f"follow-archive --source @live/raw --table {stream_table} --output @followed {stream_args}"
    )
    run(f"repair-rejects --table {batch_table} --output @loaded")
    run("backfill-alerts --source @live/raw --output @recovered --batch first")

    published_count = spark.read.parquet(f"{tmp_path}/live/ingest/log").count()
    assert (
        spark.table(batch_table).count()
        == spark.table(stream_table).count()
        == published_count
    )
    assert not spark.read.parquet(f"{tmp_path}/loaded/errors_by_action").isEmpty()
    live_store = AlertStore(spark, f"{tmp_path}/live/alerts/store")
    backfilled_store = AlertStore(spark, f"{tmp_path}/recovered/store")
    assert (
        collect_tuples(backfilled_store.keys())
        == collect_tuples(live_store.keys())
        != []
    )


def test_backfill_adds_windows_left_open_by_stream(spark, run, awkward_dir, tmp_path):
    source_args = f"--source {awkward_dir}/tick_records.parquet --commit-delay 0"
    averages_sink = PartitionedTickerSink(spark, f"{tmp_path}/out/averages")
    run(
        f"average-ticks {source_args} --output @out --restart @restart --interval backlog"
    )
    closed_windows = set(
        collect_tuples(averages_sink.read(), "ticker", "event_time", "tick_count")
    )
    run("backfill-ticks --source @out/ticks --output @out")
    assert closed_windows < set(
        collect_tuples(averages_sink.read(), "ticker", "event_time", "tick_count")
    )


def test_alerts_are_sent_and_inspected(spark, run, awkward_dir, tmp_path):
    stream_args = "--output @alerts --restart @restart --interval backlog"
    run(f"detect-alerts --source {awkward_dir}/event_records.parquet {stream_args}")
    run(f"send-alerts --sender operator:concat {stream_args}")
    run("mark-inspected --source @alerts/ledger --output @alerts --batch monday")

    message_count = spark.read.parquet(f"{tmp_path}/alerts/outbox").count()
    ledger_df = spark.read.parquet(f"{tmp_path}/alerts/ledger")
    assert collect_tuples(ledger_df.groupBy("status").count()) == [
        ("sent", message_count)
    ]
    alerts_df = AlertStore(spark, f"{tmp_path}/alerts/store").read()
    assert alerts_df.count() == alerts_df.dropna(subset="inspected_at").count() > 0


def test_compacted_archive_replays_same_records(spark, run, awkward_dir, tmp_path):
    source_args = f"--source {awkward_dir}/event_records.parquet"
    run(f"archive {source_args} --output @small --restart @restart --interval backlog")
    run("compact-archive --source @small/raw --output @large --batch all")
    replayed = []
    for archive in "small", "large":
        run(f"replay-archive --source @{archive}/raw --output @{archive} --batch all")
        replayed.append(
            collect_tuples(
                spark.read.parquet(f"{tmp_path}/{archive}/records"), "payload"
            )
        )
    assert replayed[0] == replayed[1] != []


def test_sql_filter_appends_across_restarts(spark, run, feed, tmp_path):
    (tmp_path / "pump.sql").write_text(
        "SELECT event_id FROM events WHERE error_msg LIKE '[e%'"
    )
    source = feed("event_records")
    command = "follow-sql --source @event_records --statement @pump.sql --name found --start earliest"
    for rows in [record(1, ERROR), record(2)], [record(3, ERROR)]:
        source.deliver(rows)
        run(f"{command} --output @out --restart @restart --interval backlog")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out/found"), "event_id") == [
        ("e1",),
        ("e3",),
    ]


def test_named_query_writes_results(spark, run, awkward_dir, tmp_path):
    run(f"query --name errors_by_action --data {awkward_dir} --output @report")
    expected = run_sql(awkward_dir, reports_sql.ERRORS_BY_ACTION)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), expected)


def test_csv_exports_to_predictions_end_to_end(spark, run, awkward_dir, tmp_path):
    for table in "claims", "policyholders":
        write_csv(read_table(spark, awkward_dir, table), f"{tmp_path}/{table}")
    input_args = "--claims @claims --holders @policyholders"
    run(f"prepare {input_args} --output @datasets --test-share 0.2")
    run("train --datasets @datasets --output @model --max-rounds 2 --max-depth 2")
    input_args += " --model @model"
    assert run(f"evaluate {input_args} --output @lenient --min-auc 0.1") == 0
    assert run(f"evaluate {input_args} --output @strict --min-auc 0.999") == 1
    run(f"bias {input_args} --output @reports --register-in @registry")
    run(f"explain {input_args} --output @reports --register-in @registry")
    assert run(f"check-drift {input_args} --output @drift --registry @registry") == 0
    run(f"score {input_args} --output @scored --batch first")

    groups = json.loads(Path(tmp_path, "reports", "bias.json").read_text())["groups"]
    predictions_df = spark.read.parquet(f"{tmp_path}/scored/predictions")
    assert predictions_df.count() == groups["facet_rows"] + groups["other_rows"]
