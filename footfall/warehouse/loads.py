"""Bulk loads of JSON and Parquet files into the raw-event table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.text import clean_text
from footfall.operators.events import parse_events
from footfall.operators.keys import null_safe_join
from footfall.operators.records import split_records
from footfall.session import cached, create_local_df
from footfall.sources.parquet_exports import read_by_position
from footfall.sources.raw_files import even_file_tasks
from footfall.streaming.runner import DEFAULT_INTERVAL, MicroBatch, start_foreach_batch
from footfall.tables.batches import BatchTable, Quarantine
from footfall.warehouse.table import EventTable, first_violation


def load_parquet(table: EventTable, source: str, batch: str) -> None:
    """Append the Parquet files under ``source``, mapping their columns by position."""
    table.append(read_by_position(table.spark, source, table.read().schema), batch)


def load_log_records(table: EventTable, records: DataFrame, batch: str) -> None:
    """Parse event-log ``records`` as the stream does and append those with all required fields."""
    fields = table.fields()
    required_columns = [field.column for field in fields if field.required]
    complete_df = (
        parse_events(records, fields).filter("readable").dropna(subset=required_columns)
    )
    with cached(complete_df.drop(*records.columns)) as events:
        table.append(events, batch)


class JsonLoader:
    """Loads ``file_path`` and ``content`` rows into ``table``. Field names are case-insensitive.

    Maintains two tables under ``output``: ``quarantine`` holds malformed lines and invalid records
    with their source file and rejection reason, and ``ledger`` holds one row per file. The ledger
    is written last, so an interrupted load can be resumed by rerunning with the same batch name.
    """

    def __init__(self, table: EventTable, output: str):
        self.table = table
        self.quarantine = Quarantine(
            table.spark,
            f"{output}/quarantine",
            "file_path string, reason string, raw binary",
        )
        self.ledger = BatchTable(
            table.spark,
            f"{output}/ledger",
            "file_path string, status string, rows_loaded bigint, rows_rejected bigint, "
            "bad_lines bigint",
        )

    def load_strictly(self, files: DataFrame, batch: str) -> None:
        """Load values unchanged. Any malformed line or invalid record fails its whole file."""
        fields = self.table.fields()
        records = split_records(files, fields, ignore_case=True, keep_empty=True)
        utf8_error = F.when(
            ~F.is_valid_utf8(F.col("raw").cast("string")), "invalid_utf8"
        )
        validated_df = records.withColumn(
            "reason", F.coalesce(utf8_error, first_violation(fields))
        )
        self._load(validated_df, batch, whole_files=True)

    def load_cleaning(self, files: DataFrame, batch: str) -> None:
        """Repair UTF-8, truncate and trim values, then load. Reject invalid rows individually."""
        fields = self.table.fields()
        records = split_records(
            files, fields, ignore_case=True, keep_empty=True
        ).withColumns(
            {
                field.column: clean_text(F.col(field.column), field.width)
                for field in fields
            }
        )
        self._load(
            records.withColumn("reason", first_violation(fields)),
            batch,
            whole_files=False,
        )

    def note_skipped(self, paths: Sequence[str], batch: str) -> None:
        """Record files that could not be opened as 'skipped' in the ledger."""
        if paths:
            rows = [(path, "skipped", 0, 0, 0) for path in paths]
            skipped_df = create_local_df(
                self.table.spark, rows, self.ledger.schema.toDDL()
            )
            self.ledger.append(skipped_df, f"{batch}-skipped")

    def load_new(self, files: DataFrame, batch: str) -> None:
        """Run :meth:`load_cleaning` on the files whose path is not in the ledger yet."""
        processed_df = self.ledger.read().join(
            files.select("file_path"), "file_path", "left_semi"
        )
        # Check first to avoid joining file contents in the common case where all files are new.
        if not processed_df.isEmpty():
            files = files.join(processed_df, "file_path", "left_anti")
        self.load_cleaning(files, batch)

    def start(
        self, files: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that loads each whole archive file exactly once."""
        with even_file_tasks(files.sparkSession):
            return start_foreach_batch(
                files, self.process, "load", checkpoint_dir, interval
            )

    def process(self, files: DataFrame, batch: MicroBatch) -> None:
        """Load one micro-batch of files."""
        self.load_new(files, batch.name)

    def _load(self, records: DataFrame, batch: str, whole_files: bool) -> None:
        if self.ledger.has(batch):
            return
        is_record = F.col("record_no").isNotNull()
        is_invalid = F.col("reason").isNotNull()
        reason = F.when(F.col("bad_line"), "bad_line").when(is_record, F.col("reason"))
        raw = F.when(is_invalid, F.col("raw"))
        with (
            even_file_tasks(records.sparkSession),
            cached(
                records.withColumn("reason", reason).withColumn("raw", raw)
            ) as validated_df,
        ):
            accepted_df = validated_df.filter(is_record & ~is_invalid)
            if whole_files:
                failed_files = (
                    validated_df.filter(is_invalid).select("file_path").distinct()
                )
                accepted_df = null_safe_join(
                    accepted_df, failed_files, ["file_path"], "left_anti"
                )
            self.table.append(accepted_df, batch)
            self.quarantine.append(validated_df.filter(is_invalid), batch)
            file_failed = F.bool_or(is_invalid) & whole_files
            ledger_df = validated_df.groupBy("file_path").agg(
                F.when(file_failed, "failed").otherwise("loaded").alias("status"),
                F.when(file_failed, 0)
                .otherwise(F.count_if(is_record & ~is_invalid))
                .alias("rows_loaded"),
                F.count_if(is_record & is_invalid).alias("rows_rejected"),
                F.count_if("bad_line").alias("bad_lines"),
            )
            self.ledger.append(ledger_df, batch)
