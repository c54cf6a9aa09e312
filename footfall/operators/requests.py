"""Gateway requests: counting them and parsing their bodies into events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluate_once
from footfall.functions.json_objects import extract_json_fields, detect_non_string_types
from footfall.functions.text import null_to_empty
from footfall.functions.times import HOUR, step, to_iso
from footfall.schemas import EVENT_FIELDS

# The only route that accepts events.
EVENT_METHOD = "POST"
EVENT_PATH = "/event"

# The creation timestamp is set by the gateway, not the client.
_CLIENT_FIELDS = [field for field in EVENT_FIELDS if field.column != "created_at"]
# Matches JSON false and every JSON representation of zero.
_FALSY = r"\A(?:false|-?0(?:\.0++)?(?:[eE][-+]?\d++)?)\z"


def count_hits(requests: DataFrame) -> DataFrame:
    """Return ``hits`` and ``last_hit`` per ``path``, across all HTTP methods."""
    return requests.groupBy("path").agg(
        F.count("*").alias("hits"), F.max("request_ts").alias("last_hit")
    )


def normalize_requests(
    requests: DataFrame, method: str = EVENT_METHOD, path: str = EVENT_PATH
) -> DataFrame:
    """Add each request's ``outcome`` and the event columns parsed from its body.

    The outcome is the first that applies of 'not_routed', 'bad_body', 'no_id' and 'published'.
    Missing, null, false and zero values become '', and ``created_at`` is the server timestamp.
    """
    is_routed = (F.col("http_method") == method) & (F.col("path") == path)
    body = F.col("body")
    texts = F.col("_texts")
    types = F.col("_types")
    # Types only serve to distinguish 0 from "0", so detect them only for bodies with such a value.
    maybe_falsy = F.greatest(
        *[texts[field.column].rlike(_FALSY) for field in _CLIENT_FIELDS]
    )
    parsed = requests.withColumn(
        "_texts",
        evaluate_once(F.when(is_routed, extract_json_fields(body, _CLIENT_FIELDS))),
    ).withColumn(
        "_types",
        evaluate_once(
            F.when(maybe_falsy, detect_non_string_types(body, _CLIENT_FIELDS))
        ),
    )

    def normalize_field(column: str) -> Column:
        is_falsy = types[column].isNotNull() & texts[column].rlike(_FALSY)
        return F.when(is_falsy, "").otherwise(null_to_empty(texts[column]))

    outcome = (
        F.when(~is_routed, "not_routed")
        .when(texts.isNull(), "bad_body")
        .when(normalize_field("event_id") == "", "no_id")
        .otherwise("published")
    )
    return parsed.select(
        *requests.columns,
        outcome.alias("outcome"),
        *[
            normalize_field(field.column).alias(field.column)
            for field in _CLIENT_FIELDS
        ],
        to_iso("request_ts").alias("created_at"),
    )


def count_outcomes_by_hour(requests: DataFrame) -> DataFrame:
    """Count ``requests`` and sum their ``body_bytes`` per ``request_hour`` and ``outcome``."""
    return (
        normalize_requests(requests)
        .groupBy(step("request_ts", HOUR).alias("request_hour"), "outcome")
        .agg(
            F.count("*").alias("requests"),
            F.sum(F.octet_length(null_to_empty(F.col("body")))).alias("body_bytes"),
        )
    )
