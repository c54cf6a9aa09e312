"""Outbox message delivery with retries and an audit log of every attempt."""

import time
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.streaming.runner import DEFAULT_INTERVAL, MicroBatch, start_foreach_batch
from footfall.tables.batches import BatchTable, Quarantine
from footfall.tables.outbox import OUTBOX_SCHEMA

MAX_ATTEMPTS = 3
SUCCESS = "ok"

# Takes messages with their ``attempt_no``, and returns each with the service's ``outcome``.
type Sender = Callable[[DataFrame], DataFrame]


def make_callback_sender(send: Callable[[str, str], object]) -> Sender:
    """Build a sender that calls ``send(topic, message)`` on executors. Exceptions are failures."""

    def try_send(topic: str, message: str) -> str:
        try:
            send(topic, message)
        except Exception as error:
            return repr(error)
        return SUCCESS

    def send_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(outcome=list(map(try_send, pdf["topic"], pdf["message"])))

    return lambda attempts: attempts.mapInPandas(
        send_partition, f"{attempts.schema.toDDL()}, outcome string"
    )


def make_simulated_sender(outcomes: DataFrame) -> Sender:
    """Build a sender that simulates outages, joining outcomes on ``seq_no`` and ``attempt_no``."""
    # Force a sort-merge join: responses compress so well that Spark would otherwise broadcast
    # millions of rows on every attempt.
    responses = outcomes.hint("merge")
    return lambda attempts: attempts.join(responses, ["seq_no", "attempt_no"], "left")


class OutboxSender:
    """Sends each message with ``sender`` until it succeeds or reaches ``max_attempts``.

    This is an independent consumer, so a failed send cannot affect stored alerts or their statuses.
    ``ledger`` records every attempt with its outcome ('no_reply' if missing) and a status of
    'sent', 'retried' or 'given_up'. ``given_up`` is the dead-letter table for messages that exhaust
    their attempts. A recorded attempt is never repeated, but one left unrecorded by a crash is.
    Retries use exponential backoff, starting at ``backoff`` seconds and doubling each time.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        sender: Sender,
        max_attempts: int = MAX_ATTEMPTS,
        backoff: float = 0,
    ):
        if max_attempts < 1:
            raise ValueError("A message needs at least one attempt.")
        schema = f"{OUTBOX_SCHEMA}, attempt_no int, outcome string, status string"
        self.ledger = BatchTable(spark, f"{output}/ledger", schema)
        self.given_up = Quarantine(spark, f"{output}/given_up", schema)
        self._send = sender
        self._max_attempts = max_attempts
        self._backoff = backoff

    def start(
        self, outbox: BatchTable, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a query that sends existing and newly appended messages from ``outbox``."""
        return start_foreach_batch(
            outbox.read_stream(), self.process, "send", checkpoint_dir, interval
        )

    def process(self, messages: DataFrame, batch: MicroBatch) -> None:
        """Send one micro-batch, recording each round of attempts in ``ledger`` before retrying."""
        for attempt_no in count(1):
            attempt_name = f"{batch.name}-{attempt_no}"
            failure_status = (
                "given_up" if attempt_no >= self._max_attempts else "retried"
            )
            if not self.ledger.has(attempt_name):
                responses = self._send(
                    messages.withColumn("attempt_no", F.lit(attempt_no))
                )
                outcome = F.coalesce("outcome", F.lit("no_reply"))
                status = F.when(outcome == SUCCESS, "sent").otherwise(failure_status)
                self.ledger.append(
                    responses.withColumns({"outcome": outcome, "status": status}),
                    attempt_name,
                )
            attempts = self.ledger.read(attempt_name)
            messages = attempts.where(F.col("status") == "retried").select(
                *messages.columns
            )
            if messages.isEmpty():
                self.given_up.append(
                    attempts.where(F.col("status") == "given_up"), batch.name
                )
                return
            time.sleep(self._backoff * 2 ** (attempt_no - 1))
