"""An event table that enforces its primary key and column constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import to_utc_ntz
from footfall.operators.keys import get_last_per_key
from footfall.schemas import EVENT_COLUMNS, EVENT_DDL, EVENT_FIELDS
from footfall.session import run_concurrently
from footfall.tables.batches import KeyedTable, Quarantine
from footfall.tables.scratch import scratch_tables
from footfall.warehouse.table import first_violation


def _get_latest_events(events: DataFrame) -> DataFrame:
    return get_last_per_key(events, ["event_id"], ["seq_no"])


class KeyedEventTable:
    """Stores the row with the highest ``seq_no`` for each event id, regardless of load order.

    Rows that violate a column constraint are written to ``quarantine``. Loads are idempotent.
    """

    def __init__(self, spark: SparkSession, output: str):
        schema = f"{EVENT_DDL}, seq_no bigint"
        self.events = KeyedTable(spark, f"{output}/events", schema, _get_latest_events)
        self.quarantine = Quarantine(
            spark, f"{output}/quarantine", f"{schema}, reason string"
        )

    def merge(self, events: DataFrame, batch: str) -> None:
        """Upsert one batch. The cost scales with the batch size, not the table size."""
        batch_df = events.select(*EVENT_COLUMNS, "seq_no")
        reason = first_violation(EVENT_FIELDS)
        rejected_df = batch_df.filter(reason.isNotNull()).withColumn("reason", reason)
        run_concurrently(
            events.sparkSession,
            lambda: self.quarantine.append(rejected_df, batch),
            lambda: self.events.apply(batch_df.filter(reason.isNull()), batch),
        )

    def merge_days(self, events: DataFrame) -> None:
        """Upsert one batch per UTC day of ``arrival_ts``, then compact the table.

        Each batch is named by its date and a checksum of its rows, so a rerun skips unchanged
        days and merges days with new rows again. ``events`` is read only once.
        """
        spark = events.sparkSession
        day = to_utc_ntz("arrival_ts").cast("date").alias("day")
        with scratch_tables(spark, "days") as scratch:
            staged_df = scratch.table(
                events.select(*EVENT_COLUMNS, "seq_no", day), partition_by=["day"]
            )
            checksum_expr = F.hex(F.bit_xor(F.xxhash64("seq_no", *EVENT_COLUMNS)))
            for date, checksum in sorted(
                staged_df.groupBy("day").agg(checksum_expr).collect()
            ):
                self.merge(staged_df.filter(F.col("day") == date), f"{date}-{checksum}")
        self.events.compact()
