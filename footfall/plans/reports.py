"""Reports on user behaviour, service health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import health, journeys, quality, sketches
from footfall.sources.feeds import read_table


def errors_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per action whose message exactly matches the warehouse error marker."""
    return health.count_errors_by_action(read_table(spark, data_dir, "behavior_events"))


def action_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, users, warnings and error rate by hour and action."""
    return health.compute_hourly_health(read_table(spark, data_dir, "behavior_events"))


def top_error_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most errors and panics for each business."""
    return health.get_top_error_users(read_table(spark, data_dir, "behavior_events"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors and panics by message signature and count the affected users."""
    return health.count_error_signatures(read_table(spark, data_dir, "behavior_events"))


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics per action, flagging error rate spikes against the preceding 24 hours."""
    return health.detect_error_rate_spikes(
        read_table(spark, data_dir, "behavior_events")
    )


def reader_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with a log consumer lag of at least one minute and count the delayed alerts."""
    return health.detect_consumer_stalls(read_table(spark, data_dir, "behavior_events"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events and report whether each session contained or ended with an error."""
    return journeys.sessionize(read_table(spark, data_dir, "behavior_events"))


def alert_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's actions immediately before each error or panic."""
    return journeys.get_actions_before_alerts(
        read_table(spark, data_dir, "behavior_events", spread=True)
    )


def action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel step from item view to payment, and those who drop off with an error."""
    return journeys.compute_funnel(read_table(spark, data_dir, "behavior_events"))


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between actions within a session, and how many end in an error."""
    return journeys.count_transitions(
        read_table(spark, data_dir, "behavior_events", spread=True)
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by daily cohort, split by whether users had an error on their first day."""
    return journeys.compute_retention(read_table(spark, data_dir, "behavior_events"))


def approx_affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and users affected by errors per action, daily and across all days."""
    return sketches.affected_users(read_table(spark, data_dir, "behavior_events"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of event delivery lag."""
    return sketches.estimate_lag_quantiles(
        read_table(spark, data_dir, "behavior_events")
    )


def approx_hot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most requested paths without keeping a counter for every path."""
    return sketches.estimate_hot_paths(read_table(spark, data_dir, "http_requests"))


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would violate each warehouse column's constraints."""
    return quality.audit_constraints(read_table(spark, data_dir, "behavior_events"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types observed in payloads, including when each was first seen."""
    return quality.profile_payload_fields(
        read_table(spark, data_dir, "event_records", spread=True)
    )


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that violate the primary key, as exact duplicates or conflicting versions."""
    return quality.find_duplicate_event_ids(
        read_table(spark, data_dir, "behavior_events")
    )


def marker_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and near misses for the error and warning markers per action."""
    return quality.compute_marker_coverage(
        read_table(spark, data_dir, "behavior_events")
    )


def duplicate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files staged for the warehouse that duplicate another file's content under a different name."""
    return quality.find_duplicate_files(read_table(spark, data_dir, "raw_files"))
