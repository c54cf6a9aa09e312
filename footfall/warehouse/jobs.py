"""Warehouse jobs that load raw files into the event table and build its error report."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.health import count_errors_by_action
from footfall.schemas import EXT_FIELD
from footfall.sources.raw_files import list_hidden_files, read_file_lines
from footfall.warehouse.loads import JsonLoader
from footfall.warehouse.table import EventTable


def open_warehouse(spark: SparkSession, table_name: str, output: str) -> JsonLoader:
    """Return a loader for the raw-event table, creating the table and ``ext`` column if missing."""
    event_table = EventTable(spark, table_name, f"{output}/events")
    event_table.add_column(EXT_FIELD)
    return JsonLoader(event_table, output)


def load_exports(loader: JsonLoader, source: str, batch: str) -> None:
    """Load the uncompressed .json files under ``source`` with strict validation."""
    loader.load_strictly(
        read_file_lines(loader.table.spark, source, "*.json"), f"{batch}-json"
    )
    loader.note_skipped(
        list_hidden_files(loader.table.spark, source, "*.json"), f"{batch}-json"
    )


def load_archive(loader: JsonLoader, source: str, batch: str) -> None:
    """Clean and load the .gz files under ``source``."""
    loader.load_cleaning(
        read_file_lines(loader.table.spark, source, "*.gz"), f"{batch}-gzip"
    )
    loader.note_skipped(
        list_hidden_files(loader.table.spark, source, "*.gz"), f"{batch}-gzip"
    )


def load_and_report(
    spark: SparkSession, source: str, table_name: str, output: str, batch: str
) -> DataFrame:
    """Load the JSON exports and gzip archive, then count errors per action in the event table."""
    loader = open_warehouse(spark, table_name, output)
    load_exports(loader, source, batch)
    load_archive(loader, source, batch)
    return count_errors_by_action(loader.table.read())
