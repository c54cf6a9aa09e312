"""Alert decoding, classification and merge outcomes."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluate_once
from footfall.functions.json_objects import (
    extract_json_fields,
    detect_non_string_types,
    to_json_object,
)
from footfall.functions.markers import ALERT_MARKERS, is_alert
from footfall.functions.text import null_to_empty
from footfall.operators.events import parse_events, has_key
from footfall.operators.keys import get_last_per_key, prefilter_by_keys, salted_join
from footfall.operators.records import split_records
from footfall.schemas import ALERT_KEY, CREATED_TIME_FIELD, EVENT_COLUMNS, EVENT_FIELDS

# Result codes returned to the sender of a delivery.
OK = "Ok"
DELIVERY_FAILED = "DeliveryFailed"
NOT_PROCESSED = "NotProcessed"

_REJECTION_REASONS = ("empty_key", "inspected")


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decode each payload, adding ``message`` (the payload as text), ``status`` and event fields.

    Field names match case-insensitively, and null or missing fields become ''. The status is
    'decoded', 'wrong_type' if a field has a non-string value, or 'malformed' if the payload is not
    a single JSON object. Event fields are null unless the status is 'decoded'.
    """
    message = F.col("message")
    parsed = F.struct(
        extract_json_fields(message, EVENT_FIELDS, ignore_case=True).alias("texts"),
        detect_non_string_types(message, EVENT_FIELDS, ignore_case=True).alias("types"),
    )
    values = F.col("_event.texts")
    types = F.col("_event.types")
    has_wrong_type = reduce(
        operator.or_, (types[column].isNotNull() for column in EVENT_COLUMNS)
    )
    status = (
        F.when(values.isNull(), "malformed")
        .when(has_wrong_type, "wrong_type")
        .otherwise("decoded")
    )
    is_decoded = F.col("status") == "decoded"
    return (
        deliveries.withColumn(
            "message", F.make_valid_utf8(F.col("payload").cast("string"))
        )
        .select("*", evaluate_once(parsed).alias("_event"))
        .withColumn("status", status)
        .withColumns(
            {
                column: F.when(is_decoded, null_to_empty(values[column]))
                for column in EVENT_COLUMNS
            }
        )
        .drop("_event")
    )


def get_delivered_alerts(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that decode to an event with a non-empty key."""
    return decode_deliveries(deliveries).filter(has_key())


def inspected_keys(alerts: DataFrame) -> DataFrame:
    """Return the keys of the stored ``alerts`` that have been inspected."""
    return alerts.filter(F.col("inspected_at").isNotNull()).select(*ALERT_KEY)


def classify_deliveries(deliveries: DataFrame, inspected: DataFrame) -> DataFrame:
    """Decode each delivery and add its ``reason`` and ``result``; see :func:`_classify_alerts`."""
    return _classify_alerts(decode_deliveries(deliveries), inspected, deliveries)


def classify_log_records(
    records: DataFrame, inspected: DataFrame, markers: Sequence[str] = ALERT_MARKERS
) -> DataFrame:
    """Classify the log's errors, panics and unparseable records using the delivery rules.

    ``message`` is the alert serialized as JSON, and ``record_id`` is the record key.
    """
    is_readable = F.col("readable")
    alerts = (
        parse_events(records)
        .filter(~is_readable | is_alert(markers))
        .withColumns(
            {
                name: F.when(is_readable, null_to_empty(F.col(name)))
                for name in EVENT_COLUMNS
            }
        )
        .withColumns(
            {
                "record_id": F.col("record_key"),
                "payload": F.col("payload").cast("binary"),
                "message": to_json_object(EVENT_FIELDS),
            }
        )
    )
    return _classify_alerts(alerts, inspected, records)


def _classify_alerts(
    alerts: DataFrame, inspected: DataFrame, batch: DataFrame
) -> DataFrame:
    """Add ``reason``, the first match of 'undecodable', 'empty_key', 'inspected' or 'stored'.

    'empty_key' and 'inspected' are rejections and get a failed ``result``. Undecodable records,
    whose fields are null, are acknowledged because a retry would not help. ``batch`` is the raw
    input that ``alerts`` was parsed from.
    """
    relevant_keys = prefilter_by_keys(inspected, alerts.select(*ALERT_KEY), batch)
    inspected_flags = relevant_keys.distinct().withColumn("_inspected", F.lit(True))
    reason = (
        F.when(F.col("event_id").isNull(), "undecodable")
        .when(~has_key(), "empty_key")
        .when(F.col("_inspected"), "inspected")
        .otherwise("stored")
    )
    is_rejected = F.col("reason").isin(*_REJECTION_REASONS)
    return (
        salted_join(alerts, inspected_flags, ALERT_KEY, ["seq_no"], "left")
        .withColumn("reason", reason)
        .withColumn("result", F.when(is_rejected, DELIVERY_FAILED).otherwise(OK))
        .drop("_inspected")
    )


def abort_after_first_rejection(
    deliveries: DataFrame, inspected: DataFrame
) -> DataFrame:
    """Return each delivery's ``result``, assuming a batch aborts at its first rejected write.

    For unprocessed deliveries, ``blocked_by`` is the ``seq_no`` of that write.
    """
    rejections = classify_deliveries(deliveries, inspected).filter(
        F.col("result") == DELIVERY_FAILED
    )
    first_rejections = rejections.groupBy("batch_id").agg(
        F.min("seq_no").alias("_refused")
    )
    seq_no = F.col("seq_no")
    rejected_seq_no = F.col("_refused")
    result = (
        F.when(seq_no > rejected_seq_no, NOT_PROCESSED)
        .when(seq_no == rejected_seq_no, DELIVERY_FAILED)
        .otherwise(OK)
    )
    return salted_join(
        deliveries, first_rejections, ["batch_id"], ["seq_no"], "left"
    ).select(
        "seq_no",
        "batch_id",
        "record_id",
        result.alias("result"),
        F.when(seq_no > rejected_seq_no, rejected_seq_no).alias("blocked_by"),
    )


def find_stuck_deliveries(deliveries: DataFrame, inspected: DataFrame) -> DataFrame:
    """Return retried records whose latest attempt was rejected, with the rejection ``reason``.

    Senders retry rejected records, but neither rejection reason is transient.
    """
    return (
        classify_deliveries(deliveries, inspected)
        .groupBy("record_id")
        .agg(
            F.max_by("reason", "seq_no").alias("reason"),
            F.count("*").alias("attempts"),
            F.min("delivered_ts").alias("first_delivered"),
            F.max("delivered_ts").alias("last_delivered"),
        )
        .filter((F.col("attempts") > 1) & F.col("reason").isin(*_REJECTION_REASONS))
    )


def with_merge_outcome(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each ``merged`` row, based on the ``existing`` and ``incoming`` keys.

    ``outcome`` is 'untouched', 'inserted', 'protected' or 'replaced'.
    """
    key_flags = (
        existing.select(*ALERT_KEY, F.lit(False).alias("_offer"))
        .union(incoming.select(*ALERT_KEY, F.lit(True)))
        .groupBy(*ALERT_KEY)
        .agg(F.bool_or("_offer").alias("_offered"), F.bool_and("_offer").alias("_new"))
    )
    outcome = (
        F.when(~F.col("_offered"), "untouched")
        .when(F.col("_new"), "inserted")
        .when(F.col("inspected_at").isNotNull(), "protected")
        .otherwise("replaced")
    )
    return merged.join(key_flags, list(ALERT_KEY)).select(
        *merged.columns, outcome.alias("outcome")
    )


def extract_archived_alerts(files: DataFrame) -> DataFrame:
    """Return the latest archived version of each error or panic, with its ``file_path``.

    ``files`` holds whole archive files. Events whose only timestamp is createdTime are included.
    """
    records = split_records(files, [*EVENT_FIELDS, CREATED_TIME_FIELD])
    timestamped = records.withColumn(
        "created_at", F.coalesce("created_at", "created_time")
    )
    events = timestamped.withColumns(
        {
            field.column: null_to_empty(F.substring(field.column, 1, field.width))
            for field in EVENT_FIELDS
        }
    )
    order_by = ["modified_ts", "file_path", "record_no"]
    alerts = events.filter(is_alert() & has_key()).select(*EVENT_COLUMNS, *order_by)
    return get_last_per_key(alerts, ALERT_KEY, order_by).select(
        *EVENT_COLUMNS, "file_path"
    )
