"""Helpers for writing small test tables and comparing query results."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import TABLE_SCHEMAS
from footfall.sources.feeds import read_feed_stream

MIDNIGHT = datetime(2024, 2, 29, tzinfo=UTC)


def at(seconds):
    """Return the timestamp at an offset of ``seconds`` from :data:`MIDNIGHT`."""
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(table, rows):
    """Build an Arrow table from dicts using the schema of ``table``. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(data_dir, tables):
    """Write every table as a directory of Parquet part files and return the parent path."""
    for table in TABLE_SCHEMAS:
        rows = tables.get(table, [])
        table_dir = Path(data_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                make_arrow_table(table, rows[part::3]), table_dir / f"{part}.parquet"
            )
    return str(data_dir)


def load(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame):
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns):
    """Collect the rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_rows(selected_df)), key=_order
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement)).to_pylist()


def assert_same_rows(actual_df: DataFrame, expected):
    """Assert that ``actual_df`` matches the list of dicts ``expected``, ignoring row order."""
    if expected:
        assert actual_df.columns == list(expected[0])
    actual_rows = collect_tuples(actual_df)
    expected_rows = sorted((tuple(row.values()) for row in expected), key=_order)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def _approx_if_float(value):
    return (
        pytest.approx(value, 1e-9, 1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _order(row):
    """Return a sort key that compares non-floats first, so rounding errors don't reorder rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_key, [
        repr(round(value, 6)) for value in row if isinstance(value, float)
    ]


class FileStreamFeed:
    """A directory used as the file source of a streaming job."""

    def __init__(self, spark, source_dir, table):
        self._spark = spark
        self._table = table
        self._files = 0
        self.folder = str(source_dir)
        source_dir.mkdir()

    def deliver(self, rows):
        """Write ``rows`` as a new source file and return the streaming DataFrame."""
        self._files += 1
        temp_path = Path(self.folder, f".{self._files}")
        pq.write_table(make_arrow_table(self._table, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{self._files}.parquet"))
        return self.stream()

    def stream(self):
        return read_feed_stream(self._spark, self.folder, self._table)
