"""JSON parsing, serialization, filtering and deduplication of events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluate_once
from footfall.functions.json_objects import extract_json_fields, to_json_object
from footfall.functions.markers import (
    ALERT_MARKERS,
    WARNING_MARKERS,
    is_alert,
    is_warning,
)
from footfall.functions.text import contains_any, truncate_to_chars, is_non_empty
from footfall.functions.times import (
    MINUTE,
    elapsed_micros,
    parse_client_time,
    step,
    to_iso,
)
from footfall.schemas import ALERT_KEY, EVENT_FIELDS, Field


def parse_events(
    records: DataFrame, fields: Sequence[Field] = EVENT_FIELDS
) -> DataFrame:
    """Parse the JSON ``payload``, adding a ``readable`` flag and one column per field.

    Field names are case-sensitive, and values are truncated to the field width in characters. If
    the payload is not a single JSON object, ``readable`` is false and the fields are null.
    """
    parsed = records.select(
        "*",
        evaluate_once(extract_json_fields(F.col("payload"), fields)).alias("_event"),
    )
    event = F.col("_event")
    values = [
        truncate_to_chars(event[field.column], field.width).alias(field.column)
        for field in fields
    ]
    return parsed.select(*records.columns, event.isNotNull().alias("readable"), *values)


def may_contain_markers(markers: Sequence[str]) -> Column:
    """Build a cheap prefilter on the raw ``payload``, false only if no field can contain a marker.

    This lets jobs skip parsing for most records. Payloads with a backslash also pass, because a
    JSON escape sequence could encode a marker.
    """
    return contains_any(F.col("payload"), [*markers, "\\"])


def abnormal_events(
    events: DataFrame, markers: Sequence[str] = ALERT_MARKERS
) -> DataFrame:
    """Return the events that report an error or a panic."""
    return events.filter(is_alert(markers))


def filter_warning_events(
    events: DataFrame, markers: Sequence[str] = WARNING_MARKERS
) -> DataFrame:
    """Return the events that report a warning."""
    return events.filter(is_warning(markers))


def has_key() -> Column:
    """Check that both key columns, ``event_id`` and ``created_at``, are non-empty."""
    return is_non_empty(F.col("event_id")) & is_non_empty(F.col("created_at"))


def to_log_records(events: DataFrame) -> DataFrame:
    """Serialize events as JSON log records keyed by event id, with ``seq_no`` and timestamps."""
    return events.select(
        "seq_no",
        F.col("event_id").alias("record_key"),
        to_json_object(EVENT_FIELDS).alias("payload"),
        "arrival_ts",
        "row_ts",
    )


def with_duplicate_counts(
    events: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Append one row per duplicated key, holding only the key and its count in ``copies``.

    On a stream in update mode, each micro-batch then includes the running counts for its own keys.
    Each key in ``earlier`` counts as one additional occurrence.
    """
    keys = events.select(*ALERT_KEY)
    if earlier is not None:
        keys = keys.unionByName(earlier)
    counts = (
        keys.filter(has_key()).groupBy(*ALERT_KEY).agg(F.count("*").alias("copies"))
    )
    return events.unionByName(
        counts.filter(F.col("copies") > 1), allowMissingColumns=True
    )


def get_first_occurrences(events_with_counts: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the row with the lowest ``seq_no`` for each new event.

    The input comes from :func:`with_duplicate_counts`. An event is new if all of its counted
    occurrences are in the input. Events without a key are always kept.
    """
    columns = [name for name in events_with_counts.columns if name != "copies"]
    value_struct = F.struct(*[name for name in columns if name not in ALERT_KEY])
    return (
        events_with_counts.groupBy(*ALERT_KEY, F.when(~has_key(), F.col("seq_no")))
        .agg(
            F.min_by(value_struct, "seq_no").alias("first"),
            (F.count("seq_no") >= F.zeroifnull(F.max("copies"))).alias("is_new"),
        )
        .filter("is_new")
        .select(*ALERT_KEY, "first.*")
        .select(*columns)
    )


def with_client_time(events: DataFrame) -> DataFrame:
    """Add time columns derived from ``created_at``, or nulls if it cannot be parsed.

    ``created_ts`` is the parsed timestamp, ``created_minute`` its minute and ``created_iso`` its
    canonical ISO string. ``lag_us`` is the ingestion lag, negative if the client clock is ahead.
    """
    parsed = events.select(
        "*", evaluate_once(parse_client_time(F.col("created_at"))).alias("created_ts")
    )
    return parsed.withColumns(
        {
            "created_minute": step("created_ts", MINUTE),
            "created_iso": to_iso("created_ts"),
            "lag_us": elapsed_micros("created_ts", "arrival_ts"),
        }
    )
