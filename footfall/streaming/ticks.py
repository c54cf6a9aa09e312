"""Streaming one-minute price averages, with a watermark that drops ticks for closed windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.ticks import (
    ALLOWED_LATENESS,
    WINDOW,
    parse_ticks,
    nullify_empty_tickers,
    compute_window_averages,
)
from footfall.schemas import TABLE_SCHEMAS
from footfall.session import cached
from footfall.sources.feeds import filter_from_start_position
from footfall.streaming.runner import (
    BACKLOG,
    DEFAULT_INTERVAL,
    MicroBatch,
    start_foreach_batch,
    start_idempotent_write,
    await_queries,
    window_state,
)
from footfall.tables.batches import BatchTable, Quarantine
from footfall.tables.ticker_folders import COMMIT_DELAY_SECONDS, PartitionedTickerSink

AVERAGES_SCHEMA = "ticker string, event_time timestamp, price double, tick_count bigint"


def start_averaging(
    ticks: DataFrame,
    sink: BatchTable | PartitionedTickerSink,
    restart: str,
    interval: str = DEFAULT_INTERVAL,
    window: int = WINDOW,
    watermark_delay: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window's average to ``sink`` exactly once, when the window closes."""
    averages = compute_window_averages(ticks, window, watermark_delay)
    with window_state(ticks.sparkSession):
        return start_idempotent_write(
            averages, sink.append, "averages", restart, interval
        )


class TickAverager:
    """Two-stage pipeline that aggregates JSON price records into CSV ``averages``.

    The first stage parses each record once into ``ticks`` and routes malformed records to
    ``quarantine``. The second aggregates ``ticks`` as a stream. That table also retains late
    ticks, so a backfill can include them.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.ticks = BatchTable(spark, f"{output}/ticks", TABLE_SCHEMAS["ticks"])
        self.averages = PartitionedTickerSink(spark, f"{output}/averages")
        self.quarantine = Quarantine(
            spark,
            f"{output}/quarantine",
            f"{TABLE_SCHEMAS['tick_records']}, reason string",
        )

    def start(
        self,
        records: DataFrame,
        restart: str,
        interval: str = DEFAULT_INTERVAL,
        start_position: str = "earliest",
    ) -> list[StreamingQuery]:
        """Start both stages. Committing the output is left to :meth:`run` or the caller."""
        filtered_df = filter_from_start_position(
            records, start_position, restart, "bind_ticks"
        )
        parse_query = start_foreach_batch(
            filtered_df, self.process, "bind_ticks", restart, interval
        )
        if interval == BACKLOG:
            # Parse the whole backlog first so it is aggregated at once and no tick counts as late.
            await_queries(parse_query)
        ticks = nullify_empty_tickers(self.ticks.read_stream())
        return [parse_query, start_averaging(ticks, self.averages, restart, interval)]

    def process(self, records: DataFrame, batch: MicroBatch) -> None:
        """Parse one micro-batch of ``tick_records`` into ``ticks`` and ``quarantine``."""
        is_valid = F.col("reason") == "ok"
        parsed_df = parse_ticks(records).withColumnRenamed("status", "reason")
        with cached(
            parsed_df.withColumn("payload", F.when(~is_valid, F.col("payload")))
        ) as df:
            self.ticks.append(df.filter(is_valid), batch.name)
            self.quarantine.append(df.filter(~is_valid), batch.name)

    def run(
        self,
        records: DataFrame,
        restart: str,
        interval: str = DEFAULT_INTERVAL,
        start_position: str = "earliest",
        commit_delay: float = COMMIT_DELAY_SECONDS,
    ) -> None:
        """Run until the stream ends, committing each write after ``commit_delay`` seconds."""
        queries = self.start(records, restart, interval, start_position)
        await_queries(*queries, meanwhile=lambda: self.averages.commit(commit_delay))
        self.averages.commit_all(commit_delay)
