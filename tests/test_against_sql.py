"""Check every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from footfall.plans import (
    alerts,
    alerts_sql,
    bursts,
    bursts_sql,
    claims,
    claims_sql,
    events,
    events_sql,
    reports,
    reports_sql,
    saved_model,
    saved_model_sql,
    ticks,
    ticks_sql,
    warehouse,
    warehouse_sql,
)
from tests.support.tables import assert_same_rows, run_sql

STATEMENTS = {
    events.request_ingest_job: events_sql.PUBLISHED_EVENTS,
    events.ingest_outcome_report: events_sql.REQUEST_OUTCOMES,
    events.path_hits_merge: events_sql.MERGED_HITS,
    events.path_hits_stream: events_sql.RUNNING_HITS,
    events.event_log_scan: events_sql.PARSED_RECORDS,
    events.event_dedup_stream: events_sql.FIRST_OCCURRENCES,
    events.event_time_parse: events_sql.CLIENT_TIMES,
    events.raw_archive_job: events_sql.ARCHIVED_LINES,
    alerts.abnormal_events: alerts_sql.ABNORMAL_EVENTS,
    alerts.alerts_from_start_time: alerts_sql.ALERTS_SINCE_START,
    alerts.alert_detection_job: alerts_sql.STORE_AFTER_DETECTION,
    alerts.event_fanout_job: alerts_sql.HOURLY_RECONCILIATION,
    alerts.request_to_alert_job: alerts_sql.ALERTS_FROM_REQUESTS,
    alerts.latest_alerts: alerts_sql.NEWEST_FIRST,
    alerts.alert_inspection_backlog: alerts_sql.INSPECTION_BACKLOG,
    alerts.alert_store_reconcile: alerts_sql.RECONCILED_STORE,
    bursts.warning_events: bursts_sql.WARNING_EVENTS,
    bursts.warning_burst_job: bursts_sql.TWO_TIMESTAMP_BURSTS,
    bursts.warning_bursts_watermarked: bursts_sql.CLOSED_BURSTS,
    bursts.warning_bursts_three_clocks: bursts_sql.THREE_TIMESTAMP_BURSTS,
    bursts.warning_bursts_sliding: bursts_sql.SLIDING_BURSTS,
    bursts.warning_bursts_stagger: bursts_sql.STAGGER_BURSTS,
    bursts.warning_escalation_stream: bursts_sql.ESCALATIONS,
    bursts.burst_event_details: bursts_sql.BURST_DETAILS,
    bursts.burst_incidents: bursts_sql.INCIDENTS,
    ticks.tick_log_scan: ticks_sql.PARSED_TICKS,
    ticks.tick_average_job: ticks_sql.CLOSED_AVERAGES,
    ticks.tick_average_backfill: ticks_sql.ALL_AVERAGES,
    ticks.late_tick_audit: ticks_sql.LATENESS,
    warehouse.warehouse_add_column: warehouse_sql.WIDENED_TABLE,
    warehouse.warehouse_keyed_merge: warehouse_sql.KEYED_TABLE,
    reports.errors_by_action: reports_sql.ERRORS_BY_ACTION,
    reports.action_health_hourly: reports_sql.HOURLY_HEALTH,
    reports.top_error_users: reports_sql.TOP_ERROR_USERS,
    reports.error_signatures: reports_sql.ERROR_SIGNATURES,
    reports.error_rate_spikes: reports_sql.ERROR_RATE_SPIKES,
    reports.reader_stalls: reports_sql.CONSUMER_STALLS,
    reports.action_transitions: reports_sql.TRANSITIONS,
    reports.user_retention: reports_sql.RETENTION,
    reports.user_sessions: reports_sql.SESSIONS,
    reports.alert_lead_up: reports_sql.ACTIONS_BEFORE_ALERTS,
    reports.action_funnel: reports_sql.FUNNEL,
    reports.warehouse_constraint_audit: reports_sql.CONSTRAINT_AUDIT,
    reports.payload_field_profile: reports_sql.FIELD_PROFILE,
    reports.repeated_event_ids: reports_sql.DUPLICATE_EVENT_IDS,
    reports.marker_rule_coverage: reports_sql.MARKER_COVERAGE,
    reports.duplicate_raw_files: reports_sql.DUPLICATE_FILES,
    claims.claims_customer_join: claims_sql.CLAIMS_WITH_HOLDERS,
    claims.claims_ordinal_encode: claims_sql.ORDINALS,
    claims.claims_one_hot: claims_sql.ACTIVE_INDICATORS,
    claims.claims_saved_levels: claims_sql.SAVED_LEVEL_INDICATORS,
    saved_model.fraud_scoring_job: saved_model_sql.PREDICTIONS,
    saved_model.fraud_scoring_stream: saved_model_sql.SCORES,
    saved_model.fraud_prediction_preview: saved_model_sql.PREVIEW,
    saved_model.fraud_evaluate_job: saved_model_sql.EVALUATION,
    saved_model.fraud_auc_by_segment: saved_model_sql.AUC_BY_SEGMENT,
    saved_model.fraud_threshold_report: saved_model_sql.THRESHOLD_COUNTS,
    saved_model.fraud_bias_job: saved_model_sql.BIAS,
    saved_model.fraud_input_drift: saved_model_sql.INPUT_DRIFT,
    saved_model.fraud_calibration: saved_model_sql.CALIBRATION,
    saved_model.fraud_fairness_by_group: saved_model_sql.FAIRNESS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, STATEMENTS[query])
    assert expected, "The tables should give the query something to find."
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), run_sql(empty_dir, STATEMENTS[query]))
