"""Queries that load a warehouse table and return the result."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.schemas import EXT_FIELD
from footfall.session import new_work_dir
from footfall.sources.feeds import read_table, read_table_stream
from footfall.sources.raw_files import filter_by_suffix
from footfall.streaming.runner import BACKLOG, await_queries
from footfall.warehouse.jobs import open_warehouse
from footfall.warehouse.keyed import KeyedEventTable
from footfall.warehouse.loads import load_log_records
from footfall.warehouse.repair import QuarantineRepair
from footfall.warehouse.table import EventTable


def new_table_name() -> str:
    """Generate a unique catalog table name."""
    return f"raw_events_{uuid.uuid4().hex}"


def warehouse_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uncompressed JSON files in strict mode and return the status of each file.

    A single bad record fails the entire file.
    """
    loader = open_warehouse(spark, new_table_name(), new_work_dir(spark, "json-load"))
    files_df = filter_by_suffix(
        read_table(spark, data_dir, "raw_files", spread=True), ".json"
    )
    loader.load_strictly(files_df, "exports")
    error_count = F.col("rows_rejected") + F.col("bad_lines")
    return loader.ledger.read().select(
        "file_path", "status", "rows_loaded", error_count.alias("faults")
    )


def archive_to_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archive files incrementally as they arrive and return the per-file load ledger."""
    work_dir = new_work_dir(spark, "incremental-load")
    loader = open_warehouse(spark, new_table_name(), work_dir)
    files_df = filter_by_suffix(
        read_table_stream(spark, data_dir, "raw_files", spread=True), ".gz"
    )
    await_queries(loader.start(files_df, f"{work_dir}/restart", BACKLOG))
    return loader.ledger.read().drop("status")


def warehouse_reject_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the records rejected by the archive load and report whether each was recovered."""
    loader = open_warehouse(
        spark, new_table_name(), new_work_dir(spark, "reject-repair")
    )
    files_df = filter_by_suffix(
        read_table(spark, data_dir, "raw_files", spread=True), ".gz"
    )
    loader.load_cleaning(files_df, "archive")
    return QuarantineRepair(loader).repair()


def warehouse_add_column(
    spark: SparkSession,
    data_dir: str,
    widened_at: datetime = datetime(2024, 2, 29, tzinfo=UTC),
) -> DataFrame:
    """Load the log into the event table, adding ``ext`` at ``widened_at``, and return the table."""
    records_df = read_table(spark, data_dir, "event_records", spread=True)
    table = EventTable(spark, new_table_name(), new_work_dir(spark, "add-column"))
    load_log_records(
        table, records_df.filter(F.col("arrival_ts") < widened_at), "before"
    )
    table.add_column(EXT_FIELD)
    load_log_records(
        table, records_df.filter(F.col("arrival_ts") >= widened_at), "after"
    )
    return table.read()


def warehouse_keyed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert events into the keyed event table in daily batches and return the table."""
    table = KeyedEventTable(spark, new_work_dir(spark, "keyed-merge"))
    table.merge_days(read_table(spark, data_dir, "behavior_events"))
    return table.events.read()
