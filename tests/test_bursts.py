import random
from collections import defaultdict

import pytest

from footfall.functions.times import SECOND
from footfall.operators import bursts
from footfall.operators.events import with_client_time
from footfall.operators.stagger import compute_stagger_windows
from footfall.plans import bursts_sql
from footfall.session import session_setting
from footfall.sources.feeds import read_table
from footfall.streaming.bursts import (
    EscalationDetector,
    SlidingBurstDetector,
    StaggerBurstDetector,
    TumblingBurstDetector,
    WatermarkedBurstDetector,
    parse_warning_candidates,
)
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.streaming.sql import ContinuousQuery
from tests.support.events import (
    WARNING,
    crash_once,
    event,
    record,
    assert_queries_crash,
)
from tests.support.tables import (
    assert_same_rows,
    at,
    make_df,
    load,
    run_sql,
    collect_tuples,
)


def three_clock_detector(spark, output):
    return TumblingBurstDetector(spark, output, clocks=bursts.THREE_TIME_COLUMNS)


def closed_bursts(job):
    job.close()
    return job.read()


DETECTORS = {
    "tumbling": (
        three_clock_detector,
        closed_bursts,
        bursts_sql.THREE_TIMESTAMP_BURSTS,
    ),
    "sliding": (
        SlidingBurstDetector,
        lambda job: job.flagged.read(),
        bursts_sql.SLIDING_BURSTS,
    ),
    "stagger": (
        StaggerBurstDetector,
        lambda job: job.bursts(),
        bursts_sql.STAGGER_BURSTS,
    ),
    "escalation": (
        EscalationDetector,
        lambda job: job.pairs.read(),
        bursts_sql.ESCALATIONS,
    ),
}


@pytest.mark.parametrize(
    "order", ["row_ts", "seq_no"], ids=["in_time_order", "out_of_order"]
)
@pytest.mark.parametrize("kind", DETECTORS)
def test_results_are_independent_of_batch_boundaries_and_restarts(
    spark, awkward_dir, feed, output, restart, kind, order
):
    make_detector, read_result, reference_sql = DETECTORS[kind]
    rows = sorted(load(awkward_dir, "behavior_events"), key=lambda row: row[order])
    source = feed("behavior_events")
    for batch in rows[:500], [], rows[500:900], rows[900:]:
        job = make_detector(spark, output)
        await_queries(
            job.start(with_client_time(source.deliver(batch)), restart, BACKLOG)
        )
    assert_same_rows(read_result(job), run_sql(awkward_dir, reference_sql))


def test_non_warning_events_close_burst_exactly_once(
    spark, feed, output, restart, monkeypatch
):
    def start_stream(*rows):
        return job.start(
            parse_warning_candidates(source.deliver(list(rows))), restart, BACKLOG
        )

    source = feed("event_records")
    job = TumblingBurstDetector(spark, output)
    for seq_nos in range(6), range(6, 10):
        await_queries(
            start_stream(*[record(seq_no, WARNING, seq_no) for seq_no in seq_nos])
        )
    assert collect_tuples(job.bursts.read()) == []

    crash_once(monkeypatch, job.bursts)
    assert_queries_crash(start_stream(record(10, "fine", 60)))
    await_queries(start_stream(record(11, "fine", 30), record(12, "fine", 200)))
    assert job.bursts.read().count() == 1
    job.close()
    assert collect_tuples(job.bursts.read()) == [("pay", at(0), at(0), 10)]


def test_burst_is_written_once_when_warnings_arrive_after_close(
    spark, feed, output, restart
):
    source = feed("event_records")
    job = TumblingBurstDetector(spark, output)
    for seq_nos in range(10), [10], [70]:
        rows = [record(seq_no, WARNING, seq_no) for seq_no in seq_nos]
        await_queries(job.start_on_log(source.deliver(rows), restart, BACKLOG))
        job.close()
    assert collect_tuples(spark.read.parquet(job.bursts.path).drop("batch")) == [
        ("pay", at(0), at(0), 10)
    ]
    assert (
        collect_tuples(job.corrections.read())
        == collect_tuples(job.read())
        == [("pay", at(0), at(0), 11)]
    )


def test_open_window_counts_and_stream_position_survive_marker_change(
    spark, feed, output, restart
):
    source = feed("event_records")
    first_batch = [record(seq_no, WARNING, seq_no) for seq_no in range(8)]
    second_batch = [
        record(seq_no, "[WARNING]", seq_no) for seq_no in [0, *range(10, 15), 60]
    ]
    for rows, marker in (first_batch, " WARNNING "), (
        second_batch + first_batch,
        "[WARNING]",
    ):
        job = TumblingBurstDetector(spark, output, markers=[marker])
        await_queries(
            job.start_on_log(
                source.deliver(rows), restart, BACKLOG, "2024-02-29T00:00:02"
            )
        )
    assert collect_tuples(job.bursts.read()) == [("pay", at(0), at(0), 11)]


def test_non_warning_events_advance_watermark_across_restarts(
    spark, feed, output, restart
):
    def process_batch(*rows):
        await_queries(job.start(source.deliver(list(rows)), restart, BACKLOG))
        return collect_tuples(job.bursts.read())

    source = feed("behavior_events")
    job = WatermarkedBurstDetector(spark, output)
    warnings = [event(seq_no, WARNING, seq_no) for seq_no in range(10)]
    assert process_batch(*warnings[:6], event(10, "fine", 64)) == []
    assert process_batch(*warnings[6:], event(11, "fine", 65)) == [
        ("pay", at(0), at(0), 10)
    ]
    assert process_batch(*warnings) == [("pay", at(0), at(0), 10)]


def test_continuous_query_supports_windowed_aggregation(feed, output, restart):
    statement = """
        SELECT window.start, count_if(error_msg LIKE '% WARNNING %')
        FROM events GROUP BY window(row_ts, '1 minute')"""
    rows = [
        record(1, WARNING),
        record(2, WARNING, 59),
        record(3, "fine"),
        record(4, "fine", 65),
    ]
    job = ContinuousQuery(
        feed("event_records").deliver(rows), statement, output, "counts"
    )
    await_queries(job.start(restart, BACKLOG))
    assert collect_tuples(job.rows.read()) == [(at(0), 2)]


def test_burst_requires_same_window_on_both_timestamps(spark):
    same_window = [event(seq_no, WARNING, 70) for seq_no in range(10)]
    cross_window = [row | {"arrival_ts": at(55 + row["seq_no"])} for row in same_window]
    for rows, expected in (same_window, 1), (same_window[:9], 0), (cross_window, 0):
        assert (
            bursts.detect_tumbling_bursts(
                make_df(spark, "behavior_events", rows)
            ).count()
            == expected
        )


@pytest.mark.parametrize("windows_per_block", [1, 3, 30])
def test_stagger_windows_match_sequential_scan(spark, windows_per_block):
    rng = random.Random(windows_per_block)
    times_by_action = {
        "dense": [rng.randrange(-3000, 3000) / 10 for _ in range(3000)],
        None: [rng.randrange(-300, 300) for _ in range(150)],
        "sparse": [rng.randrange(-10, 10) * 35 for _ in range(12)],
    }
    windows = defaultdict(list)
    for action, seconds in times_by_action.items():
        window_start = None
        for timestamp in sorted(map(at, seconds)):
            if window_start is None or (timestamp - window_start).total_seconds() >= 7:
                window_start = timestamp
            windows[action, window_start].append(timestamp)

    rows = [
        event(0, WARNING, time, action=action)
        for action in times_by_action
        for time in times_by_action[action]
    ]
    counts_df = bursts.count_warnings_by_timestamp(
        make_df(spark, "behavior_events", rows)
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = collect_tuples(
            compute_stagger_windows(counts_df, 7 * SECOND, windows_per_block)
        )
    assert len(actual) == len(windows)
    assert set(actual) == {
        (*key, len(timestamps), timestamps[-1]) for key, timestamps in windows.items()
    }


def test_salting_skewed_bucket_preserves_all_escalation_pairs(spark, awkward_dir):
    candidates_df = bursts.get_escalation_candidates(
        read_table(spark, awkward_dir, "behavior_events")
    )
    pairs_df = bursts.find_escalations(candidates_df, candidates_df, alerts_per_share=2)
    assert_same_rows(pairs_df, run_sql(awkward_dir, bursts_sql.ESCALATIONS))
