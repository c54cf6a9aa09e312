"""Alert table keyed by event ID and creation time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.keys import get_last_per_key, null_safe_join
from footfall.schemas import ALERT_KEY, EVENT_COLUMNS, EVENT_DDL
from footfall.tables.batches import KeyedTable


def _merge_alert_versions(versions: DataFrame) -> DataFrame:
    return get_last_per_key(
        versions, ALERT_KEY, [F.col("inspected_at").isNotNull(), "seq_no"]
    )


class AlertStore:
    """Last-write-wins alert store whose rows become immutable once inspected.

    Writes are ordered by ``seq_no``, the offset in the source feed, so the result is independent
    of batch boundaries and replays. Seeded and recovered rows have no offset and are superseded
    by any write.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{EVENT_DDL}, inspected_at string, seq_no bigint"
        self._table = KeyedTable(spark, path, schema, _merge_alert_versions)

    def read(self) -> DataFrame:
        """Return the event fields, ``inspected_at`` and ``seq_no`` of every alert."""
        return self._table.read()

    def rows_with(self, keys: DataFrame) -> DataFrame:
        """Return the alerts matching ``keys``, merging only the matching rows."""
        lookup_keys = keys.select(*ALERT_KEY).distinct()
        return _merge_alert_versions(
            null_safe_join(self._table.changes(), lookup_keys, ALERT_KEY, "left_semi")
        )

    def keys(self) -> DataFrame:
        """Return the stored keys without merging. May contain duplicates."""
        return self._table.changes().select(*ALERT_KEY)

    def inspected_keys(self) -> DataFrame:
        """Return the inspected (immutable) keys without merging. May contain duplicates."""
        return (
            self._table.changes()
            .filter(F.col("inspected_at").isNotNull())
            .select(*ALERT_KEY)
        )

    def written_keys(self) -> DataFrame:
        """Return keys targeted by upserts, including rejected writes until the next compaction."""
        return (
            self._table.changes().filter(F.col("seq_no").isNotNull()).select(*ALERT_KEY)
        )

    def seed(self, alerts: DataFrame) -> None:
        """Seed the table with rows from a previous store. Subsequent calls are no-ops."""
        # Cluster the inspected rows so that scans for their keys can skip the other row groups.
        seed_df = alerts.select(*EVENT_COLUMNS, "inspected_at")
        self._table.apply(
            seed_df.sortWithinPartitions(F.col("inspected_at").isNull()), "seed"
        )

    def upsert(self, events: DataFrame, batch_name: str) -> None:
        """Upsert ``events``, which must have a ``seq_no`` and populated key columns."""
        latest_df = get_last_per_key(
            events.select(*EVENT_COLUMNS, "seq_no"), ALERT_KEY, ["seq_no"]
        )
        self._table.apply(latest_df, batch_name)

    def insert(self, events: DataFrame, batch_name: str) -> None:
        """Insert recovered ``events`` without a ``seq_no``. Their keys must not already exist."""
        self._table.apply(events.select(*EVENT_COLUMNS), batch_name)

    def mark_inspected(
        self, keys: DataFrame, inspected_at: str, batch_name: str
    ) -> None:
        """Mark the open alerts matching ``keys`` as inspected, making them immutable."""
        inspections = keys.select(*ALERT_KEY).distinct()
        self.inspect(
            inspections.withColumn("inspected_at", F.lit(inspected_at)), batch_name
        )

    def inspect(self, inspections: DataFrame, batch_name: str) -> None:
        """Mark open alerts as inspected, using each key's ``inspected_at`` in ``inspections``."""
        open_alerts = self.rows_with(inspections).filter(F.col("inspected_at").isNull())
        timestamps = inspections.select(*ALERT_KEY, "inspected_at")
        self._table.apply(
            open_alerts.drop("inspected_at").join(timestamps, list(ALERT_KEY)),
            batch_name,
        )

    def compact(self) -> None:
        """Compact the table so that reads no longer need to merge."""
        self._table.compact()
