"""Test reports on small synthetic inputs against hand-calculated results."""

import math
from datetime import date

import pytest
from pytest import approx

from footfall.plans import alerts, bursts, claims, reports, saved_model, ticks
from tests.support.events import ERROR, WARNING, event
from tests.support.tables import at, collect_tuples, write_tables

DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted tuples."""
    return lambda query, *columns, **tables: collect_tuples(
        query(spark, write_tables(tmp_path, tables)), *columns
    )


def test_gap_of_exactly_30_minutes_starts_new_session(run):
    rows = [
        event(1, ERROR, 0),
        event(2, "", 1799),
        event(4, ERROR, 3599),
        event(3, "", 3599),
    ]
    assert run(
        reports.user_sessions, behavior_events=[*rows, event(5, user_id="")]
    ) == [
        ("u", at(0), at(1799), 2, 1, False),
        ("u", at(3599), at(3599), 2, 1, True),
    ]


def test_funnel_step_counts_only_after_previous_step(run):
    steps_by_user = {
        "buyer": [
            ("view_item", 0, ""),
            ("add_to_cart", 1, ""),
            ("checkout", 2, ""),
            ("pay", 3, ""),
        ],
        "hasty": [("view_item", 5, ""), ("add_to_cart", 5, ERROR)],
        "unlucky": [("search", 0, ERROR), ("view_item", 1, ""), ("add_to_cart", 2, "")],
    }
    rows = [
        event(0, message, time, action=action, user_id=user)
        for user, steps in steps_by_user.items()
        for action, time, message in steps
    ]
    assert run(reports.action_funnel, behavior_events=rows) == [
        (1, "view_item", 3, 1),
        (2, "add_to_cart", 2, 0),
        (3, "checkout", 1, 0),
        (4, "pay", 1, 0),
    ]


def test_late_tick_is_dropped_only_after_window_closes(run):
    timings = [
        ("A", 64, 0),
        ("B", 10, 1),
        ("A", 65, 2),
        ("B", 59, 3),
        ("B", 59, 3),
        ("B", 60, 3),
    ]
    rows = [
        {"ticker": ticker, "event_time": at(event_time), "arrival_ts": at(arrival)}
        for ticker, event_time, arrival in timings
    ]
    assert run(ticks.late_tick_audit, ticks=rows) == [
        ("A", 2, 0, 0, 0),
        ("B", 4, 3, 2, 54_000),
    ]


def make_warning_burst(minute, size):
    return [event(100 * minute + n, WARNING, 60 * minute + n) for n in range(size)]


def test_consecutive_burst_minutes_merge_into_one_incident(run):
    rows = [
        *make_warning_burst(0, 10),
        *make_warning_burst(1, 11),
        *make_warning_burst(2, 9),
        *make_warning_burst(3, 10),
    ]
    rows += [event(998, ERROR, 119, user_id="v"), event(999, ERROR, 120, user_id="w")]
    assert run(bursts.burst_incidents, behavior_events=rows) == [
        ("pay", at(0), at(120), 21, 1, 2),
        ("pay", at(180), at(240), 10, 0, 1),
    ]


def test_burst_details_include_only_warnings_in_burst(run):
    rows = [*make_warning_burst(0, 10), *make_warning_burst(1, 9), event(999, ERROR)]
    actual = run(
        bursts.burst_event_details, "seq_no", "action_warn_count", behavior_events=rows
    )
    assert actual == [(seq_no, 10) for seq_no in range(10)]


def test_store_is_reconciled_against_latest_alert_versions(run):
    history = [event(n, ERROR) for n in (1, 2, 3)] + [
        event(9, "[panic]", event_id="e3"),
        event(4),
    ]
    stored = [event(2, ERROR, inspected_at=""), event(3, ERROR), event(4)]
    assert run(
        alerts.alert_store_reconcile, behavior_events=history, stored_alerts=stored
    ) == [
        ("e1", "noon", "missing", 1, False),
        ("e2", "noon", "same", 2, True),
        ("e3", "noon", "stale", 9, False),
        ("e4", "noon", "store_only", None, False),
    ]


def test_inspection_backlog_counts_open_alerts(run):
    stored = [
        event(2),
        event(1, user_id=""),
        event(3, created_at="zzz", inspected_at=""),
    ]
    stored.append(event(4, biz_id=None, inspected_at="today"))
    assert run(alerts.alert_inspection_backlog, stored_alerts=stored) == [
        (None, "pay", 1, 0, 0, None),
        ("b", "pay", 3, 2, 1, "e1"),
    ]


def test_top_ten_users_are_ranked_by_alert_count_then_user_id(run):
    rows = [
        event(n, ERROR, n, user_id=user) for n, user in enumerate([*"abcdefghijzz", ""])
    ]
    expected = [(1, "z", 2, at(11))] + [
        (n + 2, user, 1, at(n)) for n, user in enumerate("abcdefghi")
    ]
    assert [
        row[1:] for row in run(reports.top_error_users, behavior_events=rows)
    ] == expected


def test_consecutive_high_lag_minutes_merge_into_one_stall(run):
    cases = [(0, 60, ERROR), (70, 200, ""), (130, 59, ERROR), (180, 61, "")]
    rows = [
        event(0, message, arrival, row_ts=at(arrival + lag))
        for arrival, lag, message in cases
    ]
    assert run(reports.reader_stalls, behavior_events=rows) == [
        (at(0), at(60), 2, 1, 200_000),
        (at(180), at(180), 1, 0, 61_000),
    ]


def test_retention_is_segmented_by_first_day_alert(run):
    visits = [("a", 0, ""), ("a", DAY, ERROR), ("b", DAY - 1, ""), ("c", 5, ERROR)]
    rows = [event(0, message, time, user_id=user) for user, time, message in visits]
    assert run(reports.user_retention, behavior_events=rows) == [
        (date(2024, 2, 29), False, 0, 2, 1.0),
        (date(2024, 2, 29), False, 1, 1, 0.5),
        (date(2024, 2, 29), True, 0, 1, 1.0),
    ]


def test_duplicate_file_references_oldest_identical_file(run):
    files = [
        ("a", 5, b"{}"),
        ("b", 1, b"{}"),
        ("c", 0, b"{ }"),
        ("d", 0, b""),
        ("e", 0, b""),
    ]
    rows = [
        {"file_path": path, "modified_ts": at(time), "content": data}
        for path, time, data in files
    ]
    assert run(reports.duplicate_raw_files, raw_files=rows) == [("a", "b", 2, 2)]


def test_unseen_category_sets_no_indicator(run):
    training_claim = {
        "claim_id": 1,
        "incident_month": 6,
        "incident_type": "Theft",
        "channel": "web",
    }
    new_claim = {
        "claim_id": 2,
        "incident_month": 7,
        "incident_type": "THEFT",
        "channel": "fax",
    }
    known_indicators = [
        "collision_type_na",
        "incident_severity_na",
        "incident_type_theft",
    ]
    assert run(claims.claims_saved_levels, claims=[training_claim, new_claim]) == [
        (2, known_indicators, 1, 4)
    ]


def make_scored_tables():
    """Build tables with six labelled claims. An amount of 1000 scores 0.75; the rest score 0.25."""
    cases = [
        (1000, 1, 1),
        (1000, 0, 1),
        (1000, 1, 2),
        (0, 1, 2),
        (0, 0, 2),
        (0, 0, 2),
        (0, None, 2),
    ]
    leaves = [(1000, None, math.log(3)), (None, 1000, -math.log(3))]
    return {
        "claims": [
            {
                "claim_id": n,
                "claim_amount": amount,
                "fraud": fraud,
                "policy_id": policy_id,
            }
            for n, (amount, fraud, policy_id) in enumerate(cases)
        ],
        "policyholders": [
            {
                "holder_id": 10 * policy_id,
                "policy_id": policy_id,
                "customer_gender": gender,
            }
            for policy_id, gender in ((1, "Female"), (2, "male"))
        ],
        "model_leaves": [
            {"leaf_id": n, "tree_no": 1, "leaf_value": value}
            | {
                "tests": [
                    {
                        "feature": "claim_amount",
                        "low": low,
                        "high": high,
                        "if_missing": False,
                    }
                ]
            }
            for n, (low, high, value) in enumerate(leaves)
        ],
    }


def test_confusion_matrix_at_thresholds_below_between_and_above_scores(run):
    by_threshold = {
        row[0]: row[1:]
        for row in run(saved_model.fraud_threshold_report, **make_scored_tables())
    }
    assert [by_threshold[20], by_threshold[50], by_threshold[80]] == [
        (3, 3, 0, 0, 0),
        (2, 1, 1, 2, 0.75),
        (0, 0, 3, 3, 0),
    ]


def test_prediction_preview_returns_first_five_claims(run):
    high_score, low_score = approx(0.75), approx(0.25)
    assert run(saved_model.fraud_prediction_preview, **make_scored_tables()) == [
        (1, 0, 10, high_score, 1),
        (2, 1, 10, high_score, 0),
        (3, 2, 20, high_score, 1),
        (4, 3, 20, low_score, 1),
        (5, 4, 20, low_score, 0),
    ]


def test_calibration_compares_scores_with_observed_fraud_rates(run):
    brier = approx((2 * 0.25**2 + 0.75**2) / 3)
    assert run(saved_model.fraud_calibration, **make_scored_tables()) == [
        (2, 3, approx(0.25), approx(1 / 3), brier),
        (7, 3, approx(0.75), approx(2 / 3), brier),
    ]


def test_fairness_compares_each_group_with_others_in_same_column(run):
    assert run(saved_model.fraud_fairness_by_group, **make_scored_tables()) == [
        ("customer_gender_female", 2, 0.5, 1.0, 1.0, 0.75, 0.0),
        ("customer_gender_male", 4, 0.5, 0.5, 0.0, -0.75, None),
        ("policy_region_na", 6, 0.5, approx(2 / 3), approx(1 / 3), None, None),
    ]
