"""Data-quality reports: where the events differ from what their consumers expect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import let
from footfall.functions.json_objects import get_member_types
from footfall.functions.markers import EXACT_ERROR_MARKER, is_alert, is_warning
from footfall.functions.text import is_non_empty
from footfall.operators.keys import null_safe_join
from footfall.schemas import EVENT_COLUMNS, EVENT_FIELDS, Field
from footfall.session import materialize

# Loose, ASCII case-insensitive patterns for messages that resemble alerts or warnings.
_LOOSE_ALERT_PATTERN = r"(?i)\[(?:error|panic)\]"
_LOOSE_WARNING_PATTERN = r"(?i)warnn?ing"


def audit_constraints(
    events: DataFrame, fields: Sequence[Field] = EVENT_FIELDS
) -> DataFrame:
    """Count the values per field that are null, empty, space-padded or over its width in bytes."""

    def build_field_metrics(field: Field) -> Column:
        value = F.col(field.column)
        size = F.octet_length(value)
        return F.struct(
            F.lit(field.column).alias("column_name"),
            F.lit(field.width).alias("width"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(size == 0).alias("empty_rows"),
            F.count_if(value.endswith(" ")).alias("padded_rows"),
            F.count_if(size > field.width).alias("too_long_rows"),
            F.max(size).cast("bigint").alias("max_bytes"),
        )

    return events.agg(
        F.array(*map(build_field_metrics, fields)).alias("fields")
    ).select(F.inline("fields"))


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Return the record count and first/last seen times per top-level field and JSON type."""

    def deduplicate_by_name(members: Column) -> Column:
        return let(
            members["name"],
            lambda names: F.filter(
                members,
                lambda member, index: F.array_position(names, member["name"])
                == index + 1,
            ),
        )

    members = let(F.reverse(get_member_types(F.col("payload"))), deduplicate_by_name)
    return (
        records.select("arrival_ts", F.inline(members).alias("field_name", "json_type"))
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
        .withColumn(
            "in_schema", F.col("field_name").isin([f.json_name for f in EVENT_FIELDS])
        )
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Return duplicated event IDs. ``versions`` is 1 for exact resends and higher for conflicts."""
    return (
        events.filter(is_non_empty(F.col("event_id")))
        .groupBy(*EVENT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.count_distinct(F.nullif("created_at", F.lit(""))).alias("alert_keys"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .filter(F.col("copies") > 1)
    )


def compute_marker_coverage(events: DataFrame) -> DataFrame:
    """Count each marker rule's matches and near misses per action."""
    message = F.col("error_msg")
    return events.groupBy("action").agg(
        F.count_if(message == EXACT_ERROR_MARKER).alias("exact_errors"),
        F.count_if(is_alert()).alias("alerts"),
        F.count_if(~is_alert() & message.rlike(_LOOSE_ALERT_PATTERN)).alias(
            "missed_alerts"
        ),
        F.count_if(is_warning()).alias("warnings"),
        F.count_if(~is_warning() & message.rlike(_LOOSE_WARNING_PATTERN)).alias(
            "missed_warnings"
        ),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose content duplicates an older file, reported as ``original_path``.

    Loads identify files by path, so these records would be ingested twice. Empty files are
    excluded. Content is read once, and only the digests are shuffled.
    """
    digests = materialize(
        files.select(
            "file_path",
            "modified_ts",
            F.length("content").cast("bigint").alias("content_bytes"),
            F.sha2("content", 256).alias("digest"),
        ).filter(F.col("content_bytes") > 0)
    )
    oldest_path = F.min_by("file_path", F.struct("modified_ts", "file_path")).alias(
        "original_path"
    )
    groups = digests.groupBy("digest").agg(oldest_path, F.count("*").alias("copies"))
    return (
        null_safe_join(digests, groups.filter(F.col("copies") > 1), ["digest"])
        .filter(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "content_bytes", "copies")
    )
