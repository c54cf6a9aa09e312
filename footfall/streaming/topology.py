"""Pipelines of streaming jobs that share one event log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.markers import ALERT_MARKERS
from footfall.functions.times import HOUR, step
from footfall.streaming.alerts import AlertHandler
from footfall.streaming.archive import FLUSH_INTERVAL, Archiver
from footfall.streaming.ingest import RequestIngest
from footfall.streaming.runner import BACKLOG, DEFAULT_INTERVAL, await_queries
from footfall.tables.outbox import TOPIC


class LogConsumers:
    """The ``archive`` and ``alerts`` consumers, which track offsets and stop independently."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        markers: Sequence[str] = ALERT_MARKERS,
        topic: str = TOPIC,
    ):
        self.archive = Archiver(spark, output)
        self.alerts = AlertHandler(spark, f"{output}/alerts", markers, topic)

    def start(
        self,
        records: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
        start_position: str = "earliest",
    ) -> list[StreamingQuery]:
        """Start both consumers, with alert detection reading from ``start_position``.

        The archiver reads every record and uses its own, longer trigger interval.
        """
        flush_interval = BACKLOG if interval == BACKLOG else FLUSH_INTERVAL
        return [
            self.archive.start(records, checkpoint_dir, flush_interval),
            self.alerts.start_detection(
                records, checkpoint_dir, interval, start_position
            ),
        ]

    def hourly_account(self) -> DataFrame:
        """Count archived lines, notifications and rejected alerts per arrival hour."""
        arrival_hour = step("arrival_ts", HOUR)
        rejected_label = F.when(F.col("reason") != "undecodable", "refused")
        outputs_df = (
            self.archive.lines()
            .select("archive_hour", F.lit("archived_lines"))
            .union(self.alerts.outbox.read().select(arrival_hour, F.lit("notified")))
            .union(self.alerts.quarantine.read().select(arrival_hour, rejected_label))
            .toDF("arrival_hour", "kind")
        )
        kinds = ("archived_lines", "notified", "refused")
        return outputs_df.groupBy("arrival_hour").agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]
        )


class RequestAlertPipeline:
    """End-to-end pipeline in which ``ingest`` writes the event log and ``consumers`` read it."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        markers: Sequence[str] = ALERT_MARKERS,
        topic: str = TOPIC,
    ):
        self.ingest = RequestIngest(spark, f"{output}/ingest")
        self.consumers = LogConsumers(spark, output, markers, topic)

    def start(
        self, requests: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> list[StreamingQuery]:
        """Start all three stages on a stream of ``http_requests``."""
        ingest_query = self.ingest.start(requests, checkpoint_dir, interval)
        if interval == BACKLOG:
            # Finish ingesting first: consumers only process what is in the log when they start.
            await_queries(ingest_query)
        return [
            ingest_query,
            *self.consumers.start(
                self.ingest.log.read_stream(), checkpoint_dir, interval
            ),
        ]
