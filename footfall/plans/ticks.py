"""Queries on the price feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ticks import (
    audit_lateness,
    parse_ticks,
    nullify_empty_tickers,
    compute_window_averages,
)
from footfall.session import materialize, new_work_dir
from footfall.sources.feeds import read_table, read_table_stream
from footfall.streaming.runner import BACKLOG, start_table_append, await_queries
from footfall.streaming.ticks import TickAverager
from footfall.tables.batches import BatchTable
from footfall.tables.ticker_folders import COMMIT_DELAY_SECONDS, PartitionedTickerSink


def tick_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each price record into ticker, price and event time, or report why parsing failed."""
    work_dir = new_work_dir(spark, "tick-scan")
    schema = "seq_no bigint, status string, ticker string, price double, event_time timestamp"
    ticks_table = BatchTable(spark, f"{work_dir}/ticks", schema)
    parsed_df = parse_ticks(
        read_table_stream(spark, data_dir, "tick_records", spread=True)
    )
    await_queries(
        start_table_append(
            parsed_df, ticks_table, "scan", f"{work_dir}/restart", BACKLOG
        )
    )
    return ticks_table.read()


def tick_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job and return the one-minute averages written to CSV for closed windows."""
    work_dir = new_work_dir(spark, "tick-averages")
    job = TickAverager(spark, work_dir)
    records_df = read_table_stream(spark, data_dir, "tick_records", spread=True)
    job.run(records_df, f"{work_dir}/restart", BACKLOG, commit_delay=0)
    return job.averages.read().select("ticker", "price", "event_time")


def tick_partition_commit(
    spark: SparkSession, data_dir: str, delay: float = COMMIT_DELAY_SECONDS
) -> DataFrame:
    """Count the averages written, committed immediately and committed after ``delay``, per ticker.

    This query blocks for ``delay`` seconds of wall-clock time.
    """
    work_dir = new_work_dir(spark, "tick-commit")
    job = TickAverager(spark, work_dir)
    records_df = read_table_stream(spark, data_dir, "tick_records", spread=True)
    await_queries(*job.start(records_df, f"{work_dir}/restart", BACKLOG))

    def tag_with_view(df: DataFrame, view: str) -> DataFrame:
        return df.select("ticker", F.lit(view).alias("view"))

    job.averages.commit(delay)
    committed_df = job.averages.read()
    pending_df = job.averages.read_pending()
    snapshot_df = materialize(
        tag_with_view(committed_df, "visible").union(
            tag_with_view(pending_df, "hidden")
        )
    )
    job.averages.commit_all(delay)
    return (
        snapshot_df.union(tag_with_view(job.averages.read(), "later"))
        .groupBy("ticker")
        .agg(
            F.count_if(F.col("view") != "later").alias("rows_written"),
            F.count_if(F.col("view") == "visible").alias("committed_at_once"),
            F.count_if(F.col("view") == "later").alias("committed_after_delay"),
        )
    )


def tick_average_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute averages from all stored ticks, including late ones, and return the CSV output."""
    sink = PartitionedTickerSink(spark, new_work_dir(spark, "tick-backfill"))
    sink.replace(
        compute_window_averages(
            nullify_empty_tickers(read_table(spark, data_dir, "ticks"))
        )
    )
    return sink.read()


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks per ticker that the five-second watermark delay would drop."""
    return audit_lateness(read_table(spark, data_dir, "ticks"))
