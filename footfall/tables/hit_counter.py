"""Persistent request counts per path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.requests import count_hits
from footfall.tables.batches import KeyedTable


def _add_up(counts: DataFrame) -> DataFrame:
    aggregations = F.sum("hits").alias("hits"), F.max("last_hit").alias("last_hit")
    return counts.groupBy("path").agg(*aggregations)


class HitCounter:
    """A non-expiring counter that applies each batch exactly once and can be read at any time."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "path string, hits bigint, last_hit timestamp"
        self._table = KeyedTable(spark, path, schema, _add_up)

    def seed(self, hits: DataFrame) -> None:
        """Seed the counter with existing counts. Subsequent calls are no-ops."""
        self._table.apply(hits, "seed")

    def add(self, requests: DataFrame, batch_name: str) -> bool:
        """Add ``requests`` to the counts unless the batch has already been applied."""
        return self._table.apply(count_hits(requests), batch_name)

    def read(self) -> DataFrame:
        """Return ``hits`` and ``last_hit`` for each ``path``."""
        return self._table.read()
