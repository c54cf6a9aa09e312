"""Kafka source tests that run without a broker. Host and topic names are placeholders."""

import pytest

from footfall.session import create_local_df
from footfall.sources.kafka import (
    to_log_records,
    read_topic_stream,
    build_reader_options,
)
from tests.support.tables import at, collect_tuples


def test_builds_reader_options_from_url_and_starting_position():
    assert build_reader_options(
        "kafka://a:9092,b:9092/events?maxOffsetsPerTrigger=50", "latest"
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "50",
    }
    timestamp_options = build_reader_options(
        "kafka://a:9092/events", "2024-02-29T00:00:00"
    )
    assert timestamp_options["startingTimestamp"] == "1709164800000"


def test_log_records_preserve_offset_order_within_partition(spark):
    messages_df = create_local_df(
        spark,
        [
            (b"k", b"second", 0, 8, at(2)),
            (b"k", b"first", 0, 7, at(1)),
            (None, None, 1, 7, at(3)),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    records = collect_tuples(
        to_log_records(messages_df, "event_records").drop("row_ts")
    )
    assert [row[1:] for row in records] == [
        ("k", "first", at(1)),
        ("", "", at(3)),
        ("k", "second", at(2)),
    ]
    assert to_log_records(messages_df, "tick_records").columns == [
        "seq_no",
        "payload",
        "arrival_ts",
    ]


def test_kafka_source_rejects_non_log_tables(spark):
    with pytest.raises(ValueError, match="claims"):
        read_topic_stream(spark, "kafka://a:9092/claims", "claims")
