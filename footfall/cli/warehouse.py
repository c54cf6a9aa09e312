"""CLI entry points for the warehouse jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli.options import (
    BATCH_OPTION,
    OUTPUT_OPTION,
    RESTART_OPTION,
    CommandGroup,
    interval,
    option,
)
from footfall.schemas import UNCHECKED_EVENT_FIELDS
from footfall.sources.feeds import read_feed
from footfall.sources.raw_files import stream_whole_files
from footfall.streaming.archive import FLUSH_INTERVAL
from footfall.streaming.runner import await_queries
from footfall.tables.batches import BatchTable
from footfall.warehouse import jobs, loads
from footfall.warehouse.keyed import KeyedEventTable
from footfall.warehouse.repair import QuarantineRepair
from footfall.warehouse.table import EventTable

commands = CommandGroup()

_SOURCE_OPTION = option("--source", "folder of files to load")
_TABLE_OPTION = option("--table", "name of the table in the catalog", "raw_events")
_LOAD_OPTIONS = (_SOURCE_OPTION, _TABLE_OPTION, OUTPUT_OPTION)


@commands(*_LOAD_OPTIONS, BATCH_OPTION)
def load_json(spark: SparkSession, options: Namespace) -> None:
    """Load uncompressed .json files; any error rejects the whole file."""
    loader = jobs.open_warehouse(spark, options.table, options.output)
    jobs.load_exports(loader, options.source, options.batch)


@commands(*_LOAD_OPTIONS, BATCH_OPTION)
def load_gzip(spark: SparkSession, options: Namespace) -> None:
    """Load .gz archive files, repairing, truncating and trimming their values."""
    loader = jobs.open_warehouse(spark, options.table, options.output)
    jobs.load_archive(loader, options.source, options.batch)


@commands(_TABLE_OPTION, OUTPUT_OPTION)
def repair_rejects(spark: SparkSession, options: Namespace) -> None:
    """Load quarantined records in the output directory whose only error is a missing createdAt."""
    QuarantineRepair(jobs.open_warehouse(spark, options.table, options.output)).repair()


@commands(*_LOAD_OPTIONS, BATCH_OPTION)
def load_parquet(spark: SparkSession, options: Namespace) -> None:
    """Load Parquet files, matching columns by position."""
    table = EventTable(
        spark, options.table, f"{options.output}/events", UNCHECKED_EVENT_FIELDS
    )
    loads.load_parquet(table, options.source, options.batch)


@commands(*_LOAD_OPTIONS, RESTART_OPTION, interval(FLUSH_INTERVAL))
def follow_archive(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load .gz archive files as they arrive, processing each file once."""
    loader = jobs.open_warehouse(spark, options.table, options.output)
    files = stream_whole_files(spark, options.source, "*.gz")
    await_queries(loader.start(files, options.restart, options.interval))


@commands(*_LOAD_OPTIONS, BATCH_OPTION)
def error_report(spark: SparkSession, options: Namespace) -> None:
    """Load the .json and .gz files, then write the table's error counts per action."""
    report = jobs.load_and_report(
        spark, options.source, options.table, options.output, options.batch
    )
    report_table = BatchTable(
        spark, f"{options.output}/errors_by_action", report.schema.toDDL()
    )
    report_table.append(report, options.batch)


@commands(_SOURCE_OPTION, OUTPUT_OPTION, BATCH_OPTION)
def merge_events(spark: SparkSession, options: Namespace) -> None:
    """Merge Parquet events into the keyed table, which has one row per event id."""
    events = read_feed(spark, options.source, "behavior_events")
    KeyedEventTable(spark, options.output).merge(events, options.batch)
