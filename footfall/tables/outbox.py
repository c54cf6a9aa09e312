"""Outbox table of alert notifications, each addressed to a topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.tables.batches import BatchTable

TOPIC = "abnormal-events"
OUTBOX_SCHEMA = (
    "event_id string, created_at string, seq_no bigint, record_id string, arrival_ts timestamp, "
    "topic string, message string"
)


class Outbox(BatchTable):
    """A batch table that sets ``topic`` on every appended message."""

    def __init__(self, spark: SparkSession, path: str, topic: str = TOPIC):
        if not topic.strip():
            raise ValueError("Messages need a topic.")
        super().__init__(spark, path, OUTBOX_SCHEMA)
        self._topic = topic

    def append(self, df: DataFrame, batch_name: str) -> bool:
        return super().append(df.withColumn("topic", F.lit(self._topic)), batch_name)
