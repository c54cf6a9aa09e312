"""Raw archive of compressed text files, partitioned by UTC hour.

Commits do not rely on directory renames, so the archive can live on an object store. Each batch is
staged, its files are moved in one at a time under names that include the batch name, and a commit
marker is written to ``_committed`` last. Files without a marker are ignored on read. A restart
moves the remaining staged files, so even readers unaware of the markers never see duplicates.
"""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import to_utc_ntz
from footfall.operators.keys import broadcast_if_small
from footfall.session import session_setting
from footfall.sources.feeds import literal_path
from footfall.tables.files import FileSystemClient, parallel_for_each

PARTITION_COLUMNS = ("year", "month", "day", "hour")
# Matches a path suffix like 2024/02/28/07/name.gz, with or without Hive-style 'year=' prefixes.
_HOUR_IN_PATH = r"(\d{4})/(?:month=)?(\d\d)/(?:day=)?(\d\d)/(?:hour=)?(\d\d)/[^/]*\z"
# Keep compacted files small enough to read whole. The size refers to compressed shuffle data.
_TARGET_FILE_SIZE_CONF = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")


def hour_partition_columns(timestamp: Column | str) -> list[Column]:
    """Return the UTC year, month, day and hour partition columns for ``timestamp``."""
    utc_ts = to_utc_ntz(timestamp)
    return [
        F.lpad(F.date_part(F.lit(part), utc_ts).cast("string"), width, "0").alias(part)
        for part, width in zip(PARTITION_COLUMNS, (4, 2, 2, 2))
    ]


class Archive:
    """Archive stored at ``<output>/raw``, accessed through ``fs_client`` if provided."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        codec: str = "gzip",
        fs_client: FileSystemClient | None = None,
    ):
        self.spark = spark
        self.path = f"{output}/raw"
        self.codec = codec
        self._files = fs_client or FileSystemClient(spark)
        self._markers = f"{self.path}/_committed/batches"
        self._files.make_folder(self._markers)

    def lines(self) -> DataFrame:
        """Return ``archive_hour`` and ``line`` for every non-empty archived line."""
        return self._read().filter(F.col("line") != "").select("archive_hour", "line")

    def files(self) -> DataFrame:
        """Return each file's line count and its uncompressed and compressed sizes."""
        return (
            self._read(lineSep="\n")
            .groupBy("archive_hour", "file_name", "stored_bytes")
            .agg(
                F.count("*").alias("lines"),
                F.sum(F.octet_length("line") + 1).alias("raw_bytes"),
            )
            .select("archive_hour", "file_name", "lines", "raw_bytes", "stored_bytes")
        )

    def _append(self, text_df: DataFrame, batch_name: str) -> None:
        """Idempotently append a batch of rows with ``value`` and :func:`hour_partition_columns`.

        Each task writes a separate file for each value of the ``file`` column.
        """
        marker_path = f"{self._markers}/{batch_name}"
        staging_dir = f"{self.path}/_written/{batch_name}"
        if self._files.exists(marker_path):
            return

        def publish_file(staged_path: str) -> None:
            *partition_dirs, file_dir, name = staged_path.split("/")[
                -len(PARTITION_COLUMNS) - 2 :
            ]
            name = f"part-{file_dir.removeprefix('file=')}~{batch_name}~{name.removeprefix('part-')}"
            with suppress(FileExistsError):
                self._files.move(
                    staged_path, "/".join([self.path, *partition_dirs, name])
                )

        writer = text_df.write.partitionBy(*PARTITION_COLUMNS, "file").option(
            "compression", self.codec
        )
        self._files.build_once(staging_dir, writer.text)
        parallel_for_each(
            publish_file,
            self._files.matching(f"{literal_path(staging_dir)}/*/*/*/*/*/part-*"),
        )
        self._files.write_json(marker_path, batch_name)

    def _read(self, **options: str) -> DataFrame:
        # List commit markers before data files so that every committed batch is read in full.
        markers_df = self.spark.read.text(self._markers)
        batches_df = markers_df.select(F.btrim("value", F.lit('"')).alias("batch"))
        text_df = self.spark.read.text(self.path, **options)
        if not set(PARTITION_COLUMNS) <= set(text_df.columns):
            # The archive is still empty, so partition discovery cannot infer these columns.
            text_df = text_df.withColumns(dict.fromkeys(PARTITION_COLUMNS, F.lit(None)))
        lines_df = text_df.select(
            F.make_timestamp(
                *PARTITION_COLUMNS, F.lit(0), F.lit(0), F.lit("UTC")
            ).alias("archive_hour"),
            F.col("value").alias("line"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_size").alias("stored_bytes"),
            F.split_part("_metadata.file_name", F.lit("~"), F.lit(2)).alias("batch"),
        )
        return lines_df.join(
            broadcast_if_small(batches_df, len(markers_df.inputFiles())),
            "batch",
            "semi",
        )


class CompactedArchive(Archive):
    """Copy of an archive in fewer, larger files, which are cheaper to store, list and load."""

    def add(self, files_df: DataFrame, batch_name: str) -> None:
        """Append the lines of whole files byte for byte, leaving the source files unchanged.

        Each file is partitioned by the hour in its path, falling back to its modification time.
        Adaptive query execution splits a high-volume hour into several files.
        """
        date_parts = [
            F.regexp_extract("file_path", _HOUR_IN_PATH, group)
            for group in (1, 2, 3, 4)
        ]
        path_hour = F.format_string("%s-%s-%sT%s:00:00Z", *date_parts).try_cast(
            "timestamp"
        )
        content = F.col("content")
        # Strip the trailing newline, since the text writer appends one to every value.
        length = F.length(content) - F.endswith(content, F.lit(b"\n")).cast("int")
        text_df = files_df.filter(F.length(content) > 0).select(
            F.substring(content, 1, length).cast("string").alias("value"),
            *hour_partition_columns(F.coalesce(path_hour, "modified_ts")),
        )
        with session_setting(self.spark, *_TARGET_FILE_SIZE_CONF):
            self._append(
                text_df.hint("rebalance", *PARTITION_COLUMNS).withColumn(
                    "file", F.lit(0)
                ),
                batch_name,
            )
