import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.operators import health, journeys, sketches
from footfall.operators.components import connected_components
from footfall.operators.ordering import add_row_numbers
from footfall.plans import alerts, events_sql, reports, reports_sql
from footfall.session import session_setting, create_local_df
from footfall.sources.feeds import read_table
from tests.support.brute_force import is_alert
from tests.support.events import ERROR, event
from tests.support.tables import (
    assert_same_rows,
    at,
    make_df,
    load,
    collect_rows,
    run_sql,
    collect_tuples,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_alert_groups_match_brute_force(spark, data_dir):
    alert_rows = [
        row for row in load(data_dir, "behavior_events") if is_alert(row["error_msg"])
    ]
    edges = [
        (left["seq_no"], right["seq_no"])
        for left, right in combinations(alert_rows, 2)
        if abs((left["arrival_ts"] - right["arrival_ts"]).total_seconds()) <= 60
        and any(
            left[column] and left[column] == right[column]
            for column in ("user_id", "object_id")
        )
    ]
    expected = [
        {"seq_no": node, "group_id": min(group), "group_size": len(group)}
        for node, group in find_connected_components(
            [row["seq_no"] for row in alert_rows], edges
        ).items()
    ]
    assert_same_rows(alerts.alert_groups(spark, data_dir), expected)


def test_connected_components_on_long_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(300, 600), 300)
    edges = [*zip(range(299), range(1, 300)), *zip(shuffled, shuffled[1:])]
    edges += [(699, leaf) for leaf in range(600, 700)]
    edges += [(rng.randrange(700, 1200), rng.randrange(700, 1200)) for _ in range(350)]
    roots_df = connected_components(
        create_local_df(spark, edges, "one bigint, other bigint")
    )
    components = find_connected_components(range(1200), edges)
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert collect_tuples(roots_df) == expected


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = add_row_numbers(spark.range(5000), [F.desc("id")], "position")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert collect_tuples(numbered_df) == [
        (position, 5000 - position) for position in range(1, 5001)
    ]


@pytest.mark.parametrize("ranges", ["7", "400"])
def test_lookback_spans_range_partitions_of_any_size(spark, awkward_dir, ranges):
    events_df = read_table(spark, awkward_dir, "behavior_events")
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", ranges),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        assert_same_rows(
            journeys.get_actions_before_alerts(events_df),
            run_sql(awkward_dir, reports_sql.ACTIONS_BEFORE_ALERTS),
        )
        transitions_df = journeys.count_transitions(events_df)
        assert_same_rows(transitions_df, run_sql(awkward_dir, reports_sql.TRANSITIONS))


def test_error_signatures_normalize_ids_and_whitespace(spark):
    messages = [
        "[error] order 12 failed for 9bca0fa1-4c4a-4d4d-a7b7-a9cde3461100",
        " [error] order 7\n  failed for 68276d48-142b-49ec-a929-e610f319c800",
        "[error] refund 12 failed",
    ]
    events_df = make_df(
        spark, "behavior_events", [event(*args) for args in enumerate(messages)]
    )
    assert collect_tuples(
        health.count_error_signatures(events_df), "signature", "alerts"
    ) == [
        ("[error] order # failed for #", 2),
        ("[error] refund # failed", 1),
    ]


def test_error_rate_spikes_use_per_action_baseline(spark):
    alerts_per_hundred = {"flaky": [30, 30, 35], "solid": [1, 0, 9]}
    rows = [
        event(0, ERROR if i < error_count else "", hour * 3600, action=action)
        for action, hourly_counts in alerts_per_hundred.items()
        for hour, error_count in enumerate(hourly_counts)
        for i in range(100)
    ]
    spikes_df = health.detect_error_rate_spikes(
        make_df(spark, "behavior_events", rows)
    ).filter("spike")
    assert collect_tuples(spikes_df, "action", "arrival_hour") == [("solid", at(7200))]


def test_user_estimates_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in load(data_dir, "behavior_events"):
        if row["user_id"]:
            for day in row["arrival_ts"].date(), None:
                groups[row["action"], day].append(row)
    estimates = collect_tuples(reports.approx_affected_users(spark, data_dir))
    assert len(estimates) == len(groups)
    for action, day, event_count, users, affected_users in estimates:
        rows = groups[action, day]
        assert event_count == len(rows)
        assert users == pytest.approx(len({row["user_id"] for row in rows}), rel=0.03)
        affected_user_ids = {
            row["user_id"] for row in rows if is_alert(row["error_msg"])
        }
        assert affected_users == pytest.approx(len(affected_user_ids), rel=0.03)


def test_duplicate_rows_do_not_change_user_estimates(spark):
    events_df = spark.range(0, 200_000, 1, 1).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("pay").alias("action"),
        F.when(F.col("id") < 3000, "[error]").alias("error_msg"),
        F.timestamp_micros("id").alias("arrival_ts"),
    )
    estimates = collect_tuples(
        sketches.affected_users(events_df), "users", "affected_users"
    )
    duplicated_df = events_df.union(events_df).repartition(5)
    assert estimates == collect_tuples(
        sketches.affected_users(duplicated_df), "users", "affected_users"
    )
    assert estimates[0] == pytest.approx((200_000, 3000), rel=0.03)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_hour = defaultdict(list)
    statement = f"FROM ({events_sql.CLIENT_TIMES}) JOIN behavior_events USING (seq_no)"
    for row in run_sql(
        data_dir, f"{statement} WHERE lag_us IS NOT NULL ORDER BY lag_us"
    ):
        lags_by_hour[row["arrival_ts"].timestamp() // 3600].append(row["lag_us"])
    estimates = collect_tuples(reports.approx_lag_quantiles(spark, data_dir))
    assert len(estimates) == len(lags_by_hour)
    for hour, event_count, *quantiles in estimates:
        lags = lags_by_hour[hour.timestamp() / 3600]
        assert event_count == len(lags)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert estimate in lags
            assert bisect_left(lags, estimate) / len(lags) <= probability + 0.005
            assert bisect_right(lags, estimate) / len(lags) >= probability - 0.005


def assert_hot_paths(estimates, exact_counts):
    total = exact_counts.total()
    assert {path for path, count in exact_counts.items() if count >= 0.002 * total} <= {
        row["path"] for row in estimates
    }
    for row in estimates:
        assert exact_counts[row["path"]] >= 0.001 * total
        assert abs(row["hits"] - exact_counts[row["path"]]) <= 0.001 * total
        assert row["total_requests"] == total


def test_hot_path_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = Counter(row["path"] for row in load(data_dir, "http_requests"))
    assert_hot_paths(
        collect_rows(reports.approx_hot_paths(spark, data_dir)), exact_counts
    )


def test_hot_paths_are_detected_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    path = (
        F.when(row_id < 160_000, F.floor(row_id / 1600))
        .when(row_id % 1100 == 0, -1)
        .otherwise(row_id)
    )
    requests_df = spark.range(0, 800_000, 1, 3).select(
        path.cast("string").alias("path")
    )
    exact_counts = Counter(requests_df.toArrow()["path"].to_pylist())
    assert_hot_paths(
        collect_rows(sketches.estimate_hot_paths(requests_df)), exact_counts
    )
