"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import session_setting
from footfall.tables.batches import BatchTable
from footfall.tables.files import FileSystemClient

# Pass this as a job's interval to process all available input and stop (availableNow trigger).
BACKLOG = "backlog"
DEFAULT_INTERVAL = "10 seconds"

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch by stream and number. Stable across replays after a failure."""

    stream: str
    number: int

    @property
    def name(self) -> str:
        """The batch name, unique across streams so that several can write to the same table."""
        return f"{self.stream}-{self.number:010d}"


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store with changelog checkpointing for queries started in the block."""
    with (
        session_setting(spark, f"{_STATE_STORE}.providerClass", _ROCKSDB),
        session_setting(
            spark, f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", "true"
        ),
        session_setting(
            spark, f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows", "false"
        ),
    ):
        yield


@contextmanager
def window_state(spark: SparkSession) -> Iterator[None]:
    """Filter late rows by the current watermark for queries started in the block.

    By default Spark uses the previous batch's watermark, which lets rows into closed windows. The
    number of state partitions is fixed by the session's shuffle partitions on the first run.
    """
    with session_setting(
        spark, "spark.sql.streaming.statefulOperator.allowMultiple", "false"
    ):
        yield


def build_stream_writer(
    stream: DataFrame, name: str, checkpoint_dir: str, interval: str
) -> DataStreamWriter:
    """Build a writer checkpointed at ``<checkpoint_dir>/<name>``, triggered every ``interval``."""
    writer = stream.writeStream.queryName(
        _get_or_create_stream_id(stream, name, checkpoint_dir)
    )
    writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
    if interval == BACKLOG:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], object],
    name: str,
    checkpoint_dir: str,
    interval: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` at least once for each micro-batch of ``stream``."""
    stream_id = _get_or_create_stream_id(stream, name, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, MicroBatch(stream_id, batch_id))

    writer = build_stream_writer(stream, name, checkpoint_dir, interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(process_batch).start()


def start_idempotent_write(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], bool],
    name: str,
    checkpoint_dir: str,
    interval: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but supports stateful streams such as aggregations.

    ``write_batch`` takes each batch's rows and name, and returns False if it was already written.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if not write_batch(batch_df, batch.name):
            # Spark will not commit a replayed batch until its state has been recomputed.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch(
        stream, process_batch, name, checkpoint_dir, interval, output_mode
    )


def start_table_append(
    stream: DataFrame, table: BatchTable, name: str, checkpoint_dir: str, interval: str
) -> StreamingQuery:
    """Start a query that appends each row of ``stream`` to ``table`` exactly once."""
    # Spark cannot prune columns across foreachBatch, so project to the table schema here.
    return start_idempotent_write(
        stream.to(table.schema), table.append, name, checkpoint_dir, interval
    )


def await_queries(
    *queries: StreamingQuery, meanwhile: Callable[[], object] = lambda: None
) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error.

    The ``meanwhile`` callback is invoked about once a second while waiting.
    """
    try:
        running = list(queries)
        while running := [query for query in running if not query.awaitTermination(1)]:
            meanwhile()
    finally:
        for query in queries:
            query.stop()


def _get_or_create_stream_id(stream: DataFrame, name: str, checkpoint_dir: str) -> str:
    new_id = f"{name}-{uuid.uuid4().hex[:12]}"
    return FileSystemClient(stream.sparkSession).remember(
        f"{checkpoint_dir}/{name}/stream_id.json", new_id
    )
