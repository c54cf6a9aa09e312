"""Kafka source for the event log and the price log. Requires Spark's Kafka connector."""

from datetime import datetime
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.text import null_to_empty
from footfall.schemas import TABLE_SCHEMAS
from footfall.sources.feeds import resolve_start_time

LOG_TABLES = ("event_records", "tick_records")

# Number of low-order bits of seq_no that store the partition. The higher bits store the offset.
_PARTITION_BITS = 16


def is_topic_url(source: str) -> bool:
    """Return whether ``source`` is a Kafka topic URL rather than a file path."""
    return source.startswith("kafka://")


def read_topic_stream(
    spark: SparkSession, url: str, table: str, start: str = "earliest"
) -> DataFrame:
    """Read the Kafka topic at ``url`` as a stream with the schema of ``table``."""
    if table not in LOG_TABLES:
        raise ValueError(
            f"Only {' and '.join(LOG_TABLES)} can come from Kafka, not {table}."
        )
    messages_df = (
        spark.readStream.format("kafka")
        .options(**build_reader_options(url, start))
        .load()
    )
    return to_log_records(messages_df, table)


def build_reader_options(url: str, start: str) -> dict[str, str]:
    """Build connector options from a ``kafka://host:port,.../topic?option=value`` URL.

    ``start`` is 'earliest', 'latest' or an ISO-8601 time, and applies only to a job's first run.
    """
    parts = urlsplit(url)
    options = {
        "kafka.bootstrap.servers": parts.netloc,
        "subscribe": parts.path.strip("/"),
    }
    if start in ("earliest", "latest"):
        options["startingOffsets"] = start
    else:
        epoch_seconds = datetime.fromisoformat(resolve_start_time(start)).timestamp()
        options["startingTimestamp"] = str(int(epoch_seconds * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    return options | dict(parse_qsl(parts.query))


def to_log_records(messages_df: DataFrame, table: str) -> DataFrame:
    """Map Kafka messages to the schema of ``table``.

    ``seq_no`` is unique and increases per key, because records with the same key share a partition.
    """
    return messages_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("seq_no"),
        null_to_empty(F.col("key").cast("string")).alias("record_key"),
        null_to_empty(F.col("value").cast("string")).alias("payload"),
        F.col("timestamp").alias("arrival_ts"),
        F.current_timestamp().alias("row_ts"),
    ).select(*StructType.fromDDL(TABLE_SCHEMAS[table]).names)
