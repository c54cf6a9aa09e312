"""Streaming job that applies interleaved inspections and deliveries to the alert store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.inspections import STEP_SCHEMA, union_as_steps, classify_steps
from footfall.schemas import ALERT_KEY, EVENT_COLUMNS
from footfall.session import run_concurrently
from footfall.streaming.runner import DEFAULT_INTERVAL, MicroBatch, start_foreach_batch
from footfall.tables.alert_store import AlertStore
from footfall.tables.batches import BatchTable, Quarantine
from footfall.tables.files import FileSystemClient
from footfall.tables.outbox import TOPIC, Outbox


class InspectingHandler:
    """Processes deliveries and inspections in one query, which is the only writer to ``store``.

    ``decisions`` records the outcome of each step and is written first. Accepted deliveries go to
    ``outbox``; rejected deliveries and no-op inspections go to ``quarantine``.

    An inspection is always buffered until the deliveries before its position have arrived. With
    ``in_step``, deliveries are also buffered until the inspection feed reaches their position, so
    the result does not depend on which feed is ahead; an inspection without a key is a heartbeat.
    Otherwise, deliveries are processed immediately and a late inspection locks its alert in its
    current state.
    """

    def __init__(
        self, spark: SparkSession, output: str, topic: str = TOPIC, in_step: bool = True
    ):
        decision_schema = f"{STEP_SCHEMA}, reason string"
        self.outbox = Outbox(spark, f"{output}/outbox", topic)
        self.store = AlertStore(spark, f"{output}/store")
        self.decisions = BatchTable(spark, f"{output}/decisions", decision_schema)
        self.quarantine = Quarantine(spark, f"{output}/quarantine", decision_schema)
        # Each queue batch holds the new steps plus those still pending from the previous batch.
        self._queue = BatchTable(spark, f"{output}/queue", STEP_SCHEMA)
        self._in_step = in_step
        self._files = FileSystemClient(spark)

    def start(
        self,
        deliveries: DataFrame,
        inspections: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Consume ``alert_deliveries`` and ``alert_inspections``. Each stream must be in order."""
        steps = union_as_steps(deliveries, inspections).to(self._queue.schema)
        return start_foreach_batch(
            steps, self.process, "inspect", checkpoint_dir, interval
        )

    def process(self, steps: DataFrame, batch: MicroBatch) -> None:
        """Enqueue one micro-batch and apply the steps that no future step can precede."""
        previous_batch = MicroBatch(batch.stream, batch.number - 1).name
        max_positions = {}
        if batch.number > 0:
            max_positions = self._files.read_json(self._progress_file(previous_batch))
            if self.decisions.has(f"{previous_batch}-end"):
                self._carry_out(f"{previous_batch}-end")
            else:
                steps = steps.union(
                    self._queue.read(previous_batch).filter(
                        ~self._is_due(max_positions)
                    )
                )
        self._queue.append(steps, batch.name)
        queued = self._queue.read(batch.name)
        feed = F.when(F.col("seq_no").isNull(), "inspections").otherwise("deliveries")
        for feed_name, position in (
            queued.groupBy(feed).agg(F.max("position")).collect()
        ):
            max_positions[feed_name] = max(
                position, max_positions.get(feed_name, position)
            )
        self._files.remember(self._progress_file(batch.name), max_positions)
        self._settle(queued.filter(self._is_due(max_positions)), batch.name)

    def close(self) -> None:
        """Signal the end of both feeds and apply all pending steps."""
        if last_batch := max(self._queue.batches(), default=None):
            is_due = self._is_due(
                self._files.read_json(self._progress_file(last_batch))
            )
            self._settle(
                self._queue.read(last_batch).filter(~is_due), f"{last_batch}-end"
            )

    def account(self) -> DataFrame:
        """Return the stored alerts with their accepted and rejected delivery counts."""
        reasons = {"accepted": "stored", "refused": "inspected"}
        agg_exprs = [
            F.count_if(F.col("reason") == reason).alias(name)
            for name, reason in reasons.items()
        ]
        counts_by_key = self.decisions.read().groupBy(*ALERT_KEY).agg(*agg_exprs)
        return (
            self.store.read()
            .join(counts_by_key, list(ALERT_KEY), "left")
            .select(
                *EVENT_COLUMNS,
                "inspected_at",
                *[F.zeroifnull(name).alias(name) for name in reasons],
            )
        )

    def _is_due(self, max_positions: dict[str, int]) -> Column:
        feeds = ["deliveries", "inspections"] if self._in_step else ["deliveries"]
        if not max_positions.keys() >= set(feeds):
            return F.lit(False)
        return F.col("position") <= min(max_positions[feed] for feed in feeds)

    def _settle(self, steps: DataFrame, batch_name: str) -> None:
        self.decisions.append(
            classify_steps(steps, self.store.rows_with(steps)), batch_name
        )
        self._carry_out(batch_name)

    def _carry_out(self, batch_name: str) -> None:
        decisions = self.decisions.read(batch_name)
        reason = F.col("reason")
        accepted = decisions.filter(reason == "stored")
        message = F.make_valid_utf8(F.col("payload").cast("string"))

        def upsert_and_publish() -> None:
            self.store.upsert(accepted, batch_name)
            self.store.inspect(
                decisions.filter(reason == "applied"), f"{batch_name}-inspections"
            )
            self.outbox.append(accepted.withColumn("message", message), batch_name)

        rejected = decisions.filter(~reason.isin("stored", "applied"))
        run_concurrently(
            decisions.sparkSession,
            upsert_and_publish,
            lambda: self.quarantine.append(rejected, batch_name),
        )

    def _progress_file(self, batch_name: str) -> str:
        """Return the path of the file storing each feed's maximum position as of ``batch_name``."""
        return f"{self._queue.path}/_reached/{batch_name}.json"
