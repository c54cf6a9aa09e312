"""Jobs that ingest gateway requests or structured events into the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.text import is_non_empty
from footfall.operators.events import (
    get_first_occurrences,
    to_log_records,
    with_duplicate_counts,
)
from footfall.operators.requests import normalize_requests
from footfall.schemas import EVENT_COLUMNS, EVENT_DDL, TABLE_SCHEMAS
from footfall.session import cached, run_concurrently
from footfall.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    large_state,
    start_foreach_batch,
    start_idempotent_write,
)
from footfall.tables.batches import BatchTable, Quarantine
from footfall.tables.hit_counter import HitCounter


class HitCountJob:
    """Maintains a running count of requests per path in ``hits``."""

    def __init__(self, spark: SparkSession, output: str):
        self.hits = HitCounter(spark, f"{output}/hits")

    def start(
        self, requests: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume a stream of ``http_requests``."""
        projected = requests.select("path", "request_ts")
        return start_foreach_batch(
            projected, self.process, "hits", checkpoint_dir, interval
        )

    def process(self, requests: DataFrame, batch: MicroBatch) -> None:
        self.hits.add(requests, batch.name)


class RequestIngest:
    """Counts every request in ``hits`` and publishes the event in each POST /event to ``log``.

    Routed requests without a valid event go to ``quarantine`` with reason 'bad_body' or 'no_id'.
    Records use the request ID as ``seq_no`` and the request time as ``arrival_ts`` and ``row_ts``.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.hits = HitCounter(spark, f"{output}/hits")
        self.log = BatchTable(spark, f"{output}/log", TABLE_SCHEMAS["event_records"])
        self.quarantine = Quarantine(
            spark,
            f"{output}/quarantine",
            f"{TABLE_SCHEMAS['http_requests']}, reason string",
        )

    def start(
        self, requests: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume a stream of ``http_requests``."""
        return start_foreach_batch(
            requests, self.process, "ingest", checkpoint_dir, interval
        )

    def process(self, requests: DataFrame, batch: MicroBatch) -> None:
        """Count and publish one micro-batch. A replay skips writes that already completed."""
        run_concurrently(
            requests.sparkSession,
            lambda: self.hits.add(requests, batch.name),
            lambda: self._publish(requests, batch.name),
        )

    def _publish(self, requests: DataFrame, batch_name: str) -> None:
        is_published = F.col("reason") == "published"
        request_ts = F.col("request_ts")
        routed = (
            normalize_requests(requests)
            .withColumnRenamed("outcome", "reason")
            .filter(F.col("reason") != "not_routed")
            .withColumn("body", F.when(~is_published, F.col("body")))
        )
        with cached(routed):
            events = routed.filter(is_published).withColumns(
                {
                    "seq_no": F.col("request_id"),
                    "arrival_ts": request_ts,
                    "row_ts": request_ts,
                }
            )
            self.log.append(to_log_records(events), batch_name)
            self.quarantine.append(routed.filter(~is_published), batch_name)


class EventPublisher:
    """Publishes events to ``log`` as JSON keyed by event ID and quarantines those without an ID."""

    def __init__(self, spark: SparkSession, output: str):
        self.log = BatchTable(spark, f"{output}/log", TABLE_SCHEMAS["event_records"])
        self.quarantine = Quarantine(
            spark,
            f"{output}/quarantine",
            f"{TABLE_SCHEMAS['behavior_events']}, reason string",
        )

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume a stream of ``behavior_events``."""
        return start_foreach_batch(
            events, self.process, "publish", checkpoint_dir, interval
        )

    def process(self, events: DataFrame, batch: MicroBatch) -> None:
        has_id = is_non_empty(F.col("event_id"))
        rejected = events.filter(~has_id).withColumn("reason", F.lit("no_id"))
        run_concurrently(
            events.sparkSession,
            lambda: self.log.append(to_log_records(events.filter(has_id)), batch.name),
            lambda: self.quarantine.append(rejected, batch.name),
        )


class EventDeduplicator:
    """Writes each event's first occurrence to ``passed``, dropping duplicates however late.

    Spark's state store holds one count per event with no expiry, so the cost of a micro-batch
    depends only on its own size. ``dropDuplicates`` would keep an arbitrary occurrence and shuffle
    all duplicates of an event to a single task.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.passed = BatchTable(
            spark, f"{output}/events", f"seq_no bigint, {EVENT_DDL}"
        )

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume a stream of ``behavior_events``, storing the counts under ``checkpoint_dir``."""
        counted = with_duplicate_counts(events.select("seq_no", *EVENT_COLUMNS))
        with large_state(events.sparkSession):
            return start_idempotent_write(
                counted, self._pass_on, "dedup", checkpoint_dir, interval, "update"
            )

    def _pass_on(self, counted: DataFrame, batch_name: str) -> bool:
        return self.passed.append(get_first_occurrences(counted), batch_name)
