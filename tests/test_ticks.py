import json
import time
from collections import Counter
from pathlib import Path

import pytest

from footfall.operators.ticks import compute_window_averages
from footfall.plans import ticks, ticks_sql
from footfall.session import session_setting
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.streaming.ticks import AVERAGES_SCHEMA, TickAverager, start_averaging
from footfall.tables.batches import BatchTable
from footfall.tables.ticker_folders import PartitionedTickerSink
from tests.support.tables import at, make_df, run_sql, collect_tuples


def tick(seconds, price, ticker="A"):
    return {
        "ticker": ticker,
        "price": price,
        "event_time": at(seconds),
        "arrival_ts": at(seconds),
    }


def tick_record(seconds, price, ticker="A"):
    payload = {
        "ticker": ticker,
        "price": price,
        "event_time": at(seconds).isoformat()[:19],
    }
    return {
        "seq_no": seconds,
        "payload": json.dumps(payload),
        "arrival_ts": at(seconds),
    }


def list_committed_partitions(path):
    return sorted(marker.parent.name for marker in Path(path).glob("ticker=*/_SUCCESS"))


def compute_averages(spark, *rows):
    return compute_window_averages(make_df(spark, "ticks", list(rows)))


@pytest.mark.parametrize("idle_batches", ["true", "false"])
def test_late_ticks_are_included_until_window_closes(
    spark, feed, output, restart, idle_batches
):
    batches = [
        [tick(10, 10), tick(59.999, 20), tick(60, 40), tick(64.999, 60)],
        [tick(30, 30), tick(65, 80)],
        [tick(40, 1000), tick(126, 5)],
        [tick(127, 5)],
    ]
    source = feed("ticks")
    table = BatchTable(spark, output, AVERAGES_SCHEMA)
    with session_setting(
        spark, "spark.sql.streaming.noDataMicroBatches.enabled", idle_batches
    ):
        for rows in batches:
            await_queries(
                start_averaging(source.deliver(rows), table, restart, BACKLOG)
            )
    assert collect_tuples(table.read()) == [
        ("A", at(60), 20.0, 3),
        ("A", at(120), 60.0, 3),
    ]


def test_job_resumes_from_checkpoint_and_commits_partitions(
    spark, feed, output, restart
):
    source = feed("tick_records")
    first_batch = [
        tick_record(-1, 9),
        tick_record(10, 1, "B/W"),
        tick_record(11, "text"),
    ]
    second_batch = [
        tick_record(20, 3, "B/W"),
        tick_record(30, 5, ""),
        tick_record(70, 7),
    ]
    for rows in first_batch, second_batch, []:
        job = TickAverager(spark, output)
        job.run(
            source.deliver(rows),
            restart,
            BACKLOG,
            "2024-02-29T00:00:00",
            commit_delay=0.2,
        )
    averages = collect_tuples(job.averages.read(), "ticker", "event_time", "price")
    assert averages == [(None, at(60), 5.0), ("B/W", at(60), 2.0)]
    assert len(list_committed_partitions(job.averages.path)) == 2
    assert collect_tuples(job.quarantine.read(), "seq_no", "reason") == [
        (11, "bad_price")
    ]


def test_batch_is_invisible_until_commit_delay_elapses(spark, output):
    def read_csv_prices():
        files = Path(output).glob("ticker=*/*.csv")
        return sorted(
            line[:3] for file in files for line in file.read_text().splitlines()[1:]
        )

    sink = PartitionedTickerSink(spark, output)
    sink.append(compute_averages(spark, tick(0, 1)), "first")
    assert (sink.commit(), list_committed_partitions(output), read_csv_prices()) == (
        1,
        [],
        [],
    )
    assert (sink.commit(delay=0), list_committed_partitions(output)) == (
        0,
        ["ticker=A"],
    )

    start_time = time.time()
    for batch_id in "second", "second", "first":
        sink.append(compute_averages(spark, tick(60, 2), tick(60, 3, "B")), batch_id)
    assert (sink.commit(), read_csv_prices()) == (1, ["1.0"])
    assert collect_tuples(sink.read_pending(), "price") == [(2.0,), (3.0,)]
    sink.commit_all(delay=3)
    assert time.time() >= start_time + 3 and read_csv_prices() == ["1.0", "2.0", "3.0"]


def test_commit_report_reflects_commit_delay(spark, awkward_dir):
    window_counts = Counter(
        row["ticker"] for row in run_sql(awkward_dir, ticks_sql.CLOSED_AVERAGES)
    )
    report = collect_tuples(ticks.tick_partition_commit(spark, awkward_dir, delay=8))
    assert set(report) == {
        (ticker, count, 0, count) for ticker, count in window_counts.items()
    }


def test_backfill_overwrites_only_affected_ticker_partitions(spark, output):
    sink = PartitionedTickerSink(spark, output)
    sink.append(
        compute_averages(spark, tick(0, 1, "007"), tick(60, 1, "007"), tick(0, 2)),
        "live",
    )
    sink.commit(delay=0)
    for _ in range(2):
        sink.replace(compute_averages(spark, tick(0, 1, "007"), tick(1, 5, "007")))
    assert collect_tuples(sink.read(), "ticker", "price") == [("007", 3.0), ("A", 2.0)]
    assert list_committed_partitions(output) == ["ticker=007", "ticker=A"]


def test_resumed_stream_overwrites_partial_window_from_backfill(
    spark, feed, output, restart
):
    source = feed("tick_records")
    job = TickAverager(spark, output)
    job.run(
        source.deliver([tick_record(10, 1), tick_record(70, 2)]),
        restart,
        BACKLOG,
        commit_delay=0,
    )
    job.averages.replace(compute_window_averages(job.ticks.read()))
    job.run(
        source.deliver([tick_record(80, 4), tick_record(200, 9)]),
        restart,
        BACKLOG,
        commit_delay=0,
    )
    assert collect_tuples(job.averages.read()) == [
        ("A", at(60), 1.0, 1),
        ("A", at(120), 3.0, 2),
    ]
