"""Batch and streaming readers for input tables with declared schemas."""

import math
import posixpath
import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import TABLE_SCHEMAS
from footfall.tables.files import FileSystemClient

# By default, a file stream ignores new files dated more than a week before the latest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_TASK_BYTES = 128 * 1024


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark treats it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_feed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` using the schema of ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        path, recursiveFileLookup=True
    )


def read_feed_stream(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, using the schema of ``table``.

    All available files are processed in one micro-batch unless ``max_batch_bytes`` is set.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # File streams accept directories and globs but not single files, so turn the name into a glob.
    parent, name = posixpath.split(path.rstrip("/"))
    pattern = name if re.search(r"[*?\[{]", name) else f"{{{name}}}"
    return reader.parquet(posixpath.join(parent, pattern), recursiveFileLookup=True)


def read_table(
    spark: SparkSession, data_dir: str, table: str, spread: bool | Column = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``.

    Set ``spread`` when rows are expensive to process. A table too small to use all cores is then
    repartitioned, either round-robin or by the given column. Large tables are not repartitioned.
    """
    path = f"{data_dir}/{table}.parquet"
    return _repartition_for_parallelism(read_feed(spark, path, table), path, spread)


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, spread: bool | Column = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream. See :func:`read_table` for ``spread``."""
    path = f"{data_dir}/{table}.parquet"
    return _repartition_for_parallelism(
        read_feed_stream(spark, path, table), path, spread
    )


def filter_from_start_position(
    df: DataFrame, start: str, checkpoint_dir: str, name: str
) -> DataFrame:
    """Keep records from ``start`` onward: 'earliest', 'latest' or an ISO-8601 time (default UTC).

    The first run resolves the position and saves it under ``<checkpoint_dir>/<name>``. Later runs
    ignore ``start``, so 'latest' does not skip records that arrived while the job was down.
    """
    saved_start = FileSystemClient(df.sparkSession).remember(
        f"{checkpoint_dir}/{name}/start.json", resolve_start_time(start)
    )
    if saved_start is None:
        return df
    return df.filter(F.col("arrival_ts") >= F.lit(datetime.fromisoformat(saved_start)))


def resolve_start_time(start: str) -> str | None:
    """Resolve a start position to a timezone-aware ISO-8601 timestamp, or None for 'earliest'."""
    if start == "earliest":
        return None
    start_time = (
        datetime.now(UTC) if start == "latest" else datetime.fromisoformat(start)
    )
    return start_time.replace(tzinfo=start_time.tzinfo or UTC).isoformat()


def _repartition_for_parallelism(
    df: DataFrame, path: str, spread: bool | Column
) -> DataFrame:
    """Repartition a small input across the available cores if ``spread`` is set.

    A Parquet row group is read by a single task, regardless of how many splits the file has.
    """
    if spread is False:
        return df
    size_bytes = FileSystemClient(df.sparkSession).size(path)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    if num_partitions <= 2 * math.ceil(size_bytes / _ROW_GROUP_BYTES):
        return df
    return (
        df.repartition(num_partitions)
        if spread is True
        else df.repartition(num_partitions, spread)
    )
