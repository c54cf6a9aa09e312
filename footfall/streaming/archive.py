"""Jobs that write the event log to the raw archive and replay archived records."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.text import repair_utf8
from footfall.functions.times import HOUR, MINUTE, get_time_bucket, to_whole_units
from footfall.operators.keys import null_safe_join
from footfall.operators.records import split_records
from footfall.session import cached, get_shuffle_partitions
from footfall.streaming.runner import MicroBatch, start_foreach_batch
from footfall.tables.archive import PARTITION_COLUMNS, Archive, hour_partition_columns
from footfall.tables.batches import BatchTable, Quarantine
from footfall.tables.files import FileSystemClient

# Archive files roll over after this interval or at this uncompressed size.
FLUSH_INTERVAL = "60 seconds"
FLUSH_BYTES = 64 * 1024 * 1024

# Target number of files per shard of a time window. Each shard is written by a single task.
_FILES_PER_SHARD = 8


class Archiver(Archive):
    """Writes newline-terminated payloads to ``<output>/raw``, partitioned by arrival hour.

    There is no parsing or shuffle: each task writes its input once per interval and rolls over to a
    new file after the record that reaches ``max_bytes``. Writes are exactly-once across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        codec: str = "gzip",
        max_bytes: int = FLUSH_BYTES,
        fs: FileSystemClient | None = None,
    ):
        super().__init__(spark, output, codec, fs)
        self._max_bytes = max_bytes

    def start(
        self, records: DataFrame, checkpoint_dir: str, interval: str = FLUSH_INTERVAL
    ) -> StreamingQuery:
        """Consume a stream of ``event_records``, closing the open files every ``interval``."""
        projected = records.select("seq_no", "payload", "arrival_ts")
        return start_foreach_batch(
            projected, self.process, "archive", checkpoint_dir, interval
        )

    def process(self, records: DataFrame, batch: MicroBatch) -> None:
        """Archive one micro-batch."""
        with_file_ids = self._with_files(
            records.withColumn("bytes", F.octet_length("payload") + 1)
        )
        lines = with_file_ids.select(
            "seq_no", "payload", *hour_partition_columns("arrival_ts"), "file"
        )
        sorted_lines = lines.sortWithinPartitions(*PARTITION_COLUMNS, "file", "seq_no")
        self._append(
            sorted_lines.drop("seq_no").withColumnRenamed("payload", "value"),
            batch.name,
        )

    def _with_files(self, records: DataFrame) -> DataFrame:
        return records.withColumn(
            "file", to_whole_units(_running_byte_offset(F.lit(0)), self._max_bytes)
        )


class BufferingArchiver(Archiver):
    """Uses one shuffle to minimize the number of output files, subject to age and size limits.

    Each file holds records from one arrival-time window of length ``max_age``, so a replay produces
    the same file boundaries as a live run. No file spans two micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        codec: str = "gzip",
        max_age: int = MINUTE,
        max_bytes: int = FLUSH_BYTES,
    ):
        if HOUR % max_age:
            raise ValueError(
                "max_age must divide an hour, or files would straddle two folders."
            )
        super().__init__(spark, output, codec, max_bytes)
        self._max_age = max_age

    def _with_files(self, records: DataFrame) -> DataFrame:
        """Assign file IDs in log order within each window, splitting large windows into shards."""
        windowed = records.withColumn(
            "window", get_time_bucket("arrival_ts", self._max_age)
        )
        # At most one row per full shard of data, so this is small enough to broadcast.
        skewed_windows = (
            windowed.groupBy("window")
            .agg(
                F.ceil(F.sum("bytes") / (self._max_bytes * _FILES_PER_SHARD)).alias(
                    "shares"
                )
            )
            .filter(F.col("shares") > 1)
        )
        file_index = to_whole_units(
            _running_byte_offset(F.xxhash64("window", "share")), self._max_bytes
        )
        return (
            null_safe_join(windowed, F.broadcast(skewed_windows), ["window"], "left")
            .withColumn("share", F.pmod(F.xxhash64("seq_no"), "shares"))
            .repartition(get_shuffle_partitions(self.spark), "window", "share")
            .sortWithinPartitions("window", "share", "seq_no")
            .withColumn("file", F.concat_ws("-", "window", "share", file_index))
        )


class ArchiveReplay:
    """Reads whole archive files back into ``records``. Malformed lines go to ``quarantine``."""

    def __init__(self, spark: SparkSession, output: str):
        self.records = BatchTable(
            spark,
            f"{output}/records",
            "file_path string, record_no bigint, payload string",
        )
        self.quarantine = Quarantine(
            spark, f"{output}/quarantine", "file_path string, raw binary"
        )

    def replay(self, files: DataFrame, batch_name: str) -> None:
        """Split (``file_path``, ``content``) rows into records, written once per ``batch_name``."""
        raw_records = split_records(files).select(
            "file_path", "record_no", "bad_line", "raw"
        )
        with cached(raw_records):
            valid_records = raw_records.filter(~F.col("bad_line"))
            self.records.append(
                valid_records.withColumn("payload", repair_utf8(F.col("raw"))),
                batch_name,
            )
            self.quarantine.append(raw_records.filter("bad_line"), batch_name)


def _running_byte_offset(group_id: Column) -> Column:
    """Sum ``bytes`` over the task's preceding rows, resetting when numeric ``group_id`` changes.

    A window function would need an extra shuffle and would buffer a group's payloads in memory.
    """

    @F.arrow_udf("long")
    def compute_offsets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group, total_bytes = 0, 0
        for groups, sizes in batches:
            groups = groups.to_numpy()
            sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
            offsets = total_bytes + sizes.cumsum() - sizes
            offsets -= np.maximum.accumulate(
                offsets * (np.diff(groups, prepend=current_group) != 0)
            )
            current_group = groups[-1]
            total_bytes = offsets[-1] + sizes[-1]
            yield pa.array(offsets)

    return compute_offsets.asNondeterministic()(group_id, "bytes")
