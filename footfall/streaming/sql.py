"""Streaming queries defined in Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import SECOND
from footfall.operators.events import parse_events
from footfall.streaming.runner import DEFAULT_INTERVAL, start_table_append
from footfall.tables.batches import BatchTable


class ContinuousQuery:
    """Runs a SELECT ``statement`` over the event log stream and appends the results to ``rows``.

    The statement queries the ``events`` view, which exposes the record columns, ``readable`` and
    the event fields. A ``window`` over ``row_ts`` closes once event time is ``watermark_delay``
    past its end. Use ``count_if`` in windowed aggregations, because rows filtered out by a WHERE
    clause may not advance the watermark.
    """

    def __init__(
        self,
        records: DataFrame,
        statement: str,
        output: str,
        name: str,
        watermark_delay: int = 5 * SECOND,
    ):
        spark = records.sparkSession
        events = parse_events(records).withWatermark(
            "row_ts", f"{watermark_delay} microseconds"
        )
        events.createOrReplaceTempView("events")
        self._selected = spark.sql(statement)
        self._name = name
        self.rows = BatchTable(spark, f"{output}/{name}", self._selected.schema.toDDL())

    def start(
        self, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query. Changing the aggregation requires a new ``checkpoint_dir``."""
        return start_table_append(
            self._selected, self.rows, self._name, checkpoint_dir, interval
        )
