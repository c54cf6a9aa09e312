"""Combine deliveries and inspections into one sequence of steps and classify each step's outcome.

A step's ``position`` is a delivery's ``seq_no`` or an inspection's ``after_seq_no``. Within a
position, the delivery comes first, followed by inspections in id order. An alert can be marked as
inspected only once, so no sequential replay is needed: two minimums per key determine every
outcome, however many steps the key has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.alerts import decode_deliveries
from footfall.operators.events import has_key
from footfall.operators.keys import salted_join
from footfall.schemas import ALERT_KEY, EVENT_DDL

STEP_SCHEMA = (
    "position bigint, seq_no bigint, record_id string, arrival_ts timestamp, "
    f"inspection_id bigint, {EVENT_DDL}, inspected_at string, payload binary"
)

_MIN_POSITION = -(2**63)


def union_as_steps(deliveries: DataFrame, inspections: DataFrame) -> DataFrame:
    """Union both feeds into steps with :data:`STEP_SCHEMA` columns. Only deliveries have ``seq_no``."""
    decoded = decode_deliveries(deliveries).withColumnRenamed(
        "delivered_ts", "arrival_ts"
    )
    return decoded.withColumn("position", F.col("seq_no")).unionByName(
        inspections.withColumnRenamed("after_seq_no", "position"),
        allowMissingColumns=True,
    )


def classify_steps(steps: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Add each step's ``reason``, using ``stored_alerts`` as the state before the first step.

    For deliveries, the reason is 'stored', 'undecodable', 'empty_key' or 'inspected'. For
    inspections, it is 'applied', 'no_alert' or 'already_inspected'.
    """
    is_delivery = F.col("seq_no").isNotNull()
    position = F.col("position")
    alerts = (
        stored_alerts.select(
            *ALERT_KEY, F.lit(_MIN_POSITION), F.col("inspected_at").isNotNull()
        )
        .union(
            steps.filter(is_delivery & has_key()).select(
                *ALERT_KEY, position, F.lit(False)
            )
        )
        .toDF(*ALERT_KEY, "_since", "_frozen")
        .groupBy(*ALERT_KEY)
        .agg(F.min("_since").alias("_since"), F.bool_or("_frozen").alias("_frozen"))
    )
    alert_exists = position >= F.col("_since")
    first_inspections = (
        salted_join(steps.filter(~is_delivery), alerts, ALERT_KEY, ["inspection_id"])
        .filter(alert_exists & ~F.col("_frozen"))
        .groupBy(*ALERT_KEY)
        .agg(F.min(F.struct(position, "inspection_id")).alias("_first"))
    )
    delivery_reason = (
        F.when(F.col("event_id").isNull(), "undecodable")
        .when(~has_key(), "empty_key")
        .when(F.col("_frozen") | (position > F.col("_first.position")), "inspected")
        .otherwise("stored")
    )
    inspection_reason = (
        F.when(F.col("inspection_id") == F.col("_first.inspection_id"), "applied")
        .when(alert_exists, "already_inspected")
        .otherwise("no_alert")
    )
    alert_states = alerts.join(first_inspections, list(ALERT_KEY), "left")
    steps_with_state = salted_join(
        steps, alert_states, ALERT_KEY, ["seq_no", "inspection_id"], "left"
    )
    reason = F.when(is_delivery, delivery_reason).otherwise(inspection_reason)
    return steps_with_state.select(*steps.columns, reason.alias("reason"))
