"""Streaming jobs that detect error and panic events, store them and publish notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.markers import ALERT_MARKERS
from footfall.operators.alerts import (
    extract_archived_alerts,
    get_delivered_alerts,
    classify_deliveries,
    classify_log_records,
)
from footfall.operators.events import (
    abnormal_events,
    parse_events,
    get_first_occurrences,
    may_contain_markers,
    with_duplicate_counts,
)
from footfall.schemas import ALERT_KEY, EVENT_DDL
from footfall.session import run_concurrently
from footfall.sources.feeds import filter_from_start_position
from footfall.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    large_state,
    start_table_append,
    start_foreach_batch,
    start_idempotent_write,
)
from footfall.tables.alert_store import AlertStore
from footfall.tables.batches import BatchTable, Quarantine
from footfall.tables.outbox import TOPIC, Outbox

_LINEAGE_SCHEMA = "seq_no bigint, record_id string, arrival_ts timestamp"


class AlertHandler:
    """Stores and publishes alerts from the event log or the delivery stream.

    Maintains four tables under ``output``:

    - ``statuses``: the classification result and reason for each record;
    - ``store``: the alerts, one per key;
    - ``outbox``: one message to ``topic`` per accepted alert, written after the alert is stored;
    - ``quarantine``: the raw payloads of undecodable and rejected records, with the reason.

    Statuses are written first and the other tables are derived from them. A replay after a crash
    therefore completes the same writes, even if an alert has been inspected in the meantime.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        markers: Sequence[str] = ALERT_MARKERS,
        topic: str = TOPIC,
    ):
        self._markers = markers
        self.outbox = Outbox(spark, f"{output}/outbox", topic)
        self.statuses = BatchTable(
            spark,
            f"{output}/statuses",
            f"{_LINEAGE_SCHEMA}, result string, reason string, {EVENT_DDL}, message string, payload binary",
        )
        self.store = AlertStore(spark, f"{output}/store")
        self.quarantine = Quarantine(
            spark,
            f"{output}/quarantine",
            f"{_LINEAGE_SCHEMA}, reason string, payload binary",
        )

    def start_detection(
        self,
        records: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
        start_position: str = "earliest",
    ) -> StreamingQuery:
        """Process log records with a marker. ``start_position`` applies only to the first run."""
        filtered = filter_from_start_position(
            records, start_position, checkpoint_dir, "detect"
        )
        return start_foreach_batch(
            filtered, self.process_log, "detect", checkpoint_dir, interval
        )

    def start_delivery(
        self,
        deliveries: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Process a stream of alerts from an upstream system with at-least-once delivery."""
        return start_foreach_batch(
            deliveries, self.process_deliveries, "deliver", checkpoint_dir, interval
        )

    def process_log(self, records: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch of ``event_records``."""
        classified = classify_log_records(
            records, self.store.inspected_keys(), self._markers
        )
        self._carry_out(classified, batch.name)

    def process_deliveries(self, deliveries: DataFrame, batch: MicroBatch) -> None:
        """Process one micro-batch of ``alert_deliveries``."""
        records = deliveries.withColumnRenamed("delivered_ts", "arrival_ts")
        self._carry_out(
            classify_deliveries(records, self.store.inspected_keys()), batch.name
        )

    def _carry_out(self, classified: DataFrame, batch_name: str) -> None:
        is_accepted = F.col("reason") == "stored"
        masked_columns = {
            "message": F.when(is_accepted, F.col("message")),
            "payload": F.when(~is_accepted, F.col("payload")),
        }
        self.statuses.append(classified.withColumns(masked_columns), batch_name)
        statuses = self.statuses.read(batch_name)
        run_concurrently(
            statuses.sparkSession,
            lambda: self._store_and_announce(statuses.filter(is_accepted), batch_name),
            lambda: self.quarantine.append(statuses.filter(~is_accepted), batch_name),
        )

    def _store_and_announce(self, alerts: DataFrame, batch_name: str) -> None:
        self.store.upsert(alerts, batch_name)
        self.outbox.append(alerts, batch_name)


class AlertBackfill:
    """Backfills missing alerts from archive files into the ``store`` under ``output``."""

    def __init__(self, spark: SparkSession, output: str):
        self.store = AlertStore(spark, f"{output}/store")
        self.recovered = BatchTable(
            spark, f"{output}/recovered", f"{EVENT_DDL}, file_path string"
        )

    def recover(self, files: DataFrame, batch_name: str) -> DataFrame:
        """Insert and return missing alerts. Existing rows are unchanged; later runs insert none."""
        missing = extract_archived_alerts(files).join(
            self.store.keys(), list(ALERT_KEY), "left_anti"
        )
        self.recovered.append(missing, batch_name)
        self.store.insert(self.recovered.read(batch_name), batch_name)
        return self.recovered.read(batch_name)


class DeduplicatingAlertPublisher:
    """Deduplicates deliveries by alert key and publishes the first of each to ``outbox``.

    Keys present in ``announced`` on the first run are treated as already published. All keys are
    kept in Spark's state store, so the cost of a micro-batch depends only on its own size.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        announced: DataFrame | None = None,
        topic: str = TOPIC,
    ):
        self.outbox = Outbox(spark, f"{output}/outbox", topic)
        self._told = BatchTable(
            spark, f"{output}/told", "event_id string, created_at string"
        )
        if announced is not None:
            self._told.append(announced, "seed")

    def start(
        self,
        deliveries: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Consume a stream of ``alert_deliveries``, storing seen keys under ``checkpoint_dir``."""
        alerts = get_delivered_alerts(deliveries).select(
            *ALERT_KEY,
            "seq_no",
            "record_id",
            F.col("delivered_ts").alias("arrival_ts"),
            "message",
        )
        counted = with_duplicate_counts(alerts, earlier=self._told.read_stream())
        with large_state(deliveries.sparkSession):
            return start_idempotent_write(
                counted, self._announce, "announce", checkpoint_dir, interval, "update"
            )

    def _announce(self, counted: DataFrame, batch_name: str) -> bool:
        return self.outbox.append(get_first_occurrences(counted), batch_name)


class AlertFilter:
    """Copies error and panic events to the ``matches`` table, starting at a given log position."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        name: str = "abnormal_events",
        markers: Sequence[str] = ALERT_MARKERS,
    ):
        self._markers = markers
        self.matches = BatchTable(
            spark, f"{output}/{name}", f"seq_no bigint, {EVENT_DDL}"
        )
        self._name = name

    def start(
        self,
        records: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
        start_position: str = "latest",
    ) -> StreamingQuery:
        """Consume ``event_records``. ``start_position`` applies only to the first run."""
        filtered = filter_from_start_position(
            records, start_position, checkpoint_dir, self._name
        )
        candidates = filtered.filter(may_contain_markers(self._markers))
        alerts = abnormal_events(parse_events(candidates), self._markers)
        return start_table_append(
            alerts, self.matches, self._name, checkpoint_dir, interval
        )
