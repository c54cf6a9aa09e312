"""Alert triage views: ranking, inspection backlog, reconciliation and grouping."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.markers import is_alert
from footfall.functions.text import is_non_empty
from footfall.functions.times import MINUTE, elapsed_micros, get_time_bucket
from footfall.operators.components import connected_components
from footfall.operators.events import has_key
from footfall.operators.keys import (
    get_last_per_key,
    null_safe_join,
    salted_join,
    with_group_totals,
)
from footfall.operators.ordering import add_row_numbers
from footfall.schemas import ALERT_KEY
from footfall.session import materialize


def rank_newest_first(alerts: DataFrame) -> DataFrame:
    """Add a ``position`` for pagination, ordered by ``created_at`` as a string, descending."""
    return add_row_numbers(
        alerts, [F.desc("created_at"), F.asc("event_id")], "position"
    )


def summarize_inspection_backlog(alerts: DataFrame) -> DataFrame:
    """Count alerts, open alerts and their users per business and action; add the newest open ID."""
    group_keys = ["biz_id", "action"]
    is_open = F.col("inspected_at").isNull()
    user = F.col("user_id")
    counts = alerts.groupBy(*group_keys).agg(
        F.count("*").alias("alerts"),
        F.count_if(is_open).alias("open_alerts"),
        F.count_distinct(F.when(is_open & is_non_empty(user), user)).alias(
            "open_users"
        ),
    )
    # Spark applies a limit on row_number() in each task before it shuffles.
    recency_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("created_at"), "event_id"
    )
    newest_open = (
        alerts.filter(is_open)
        .withColumn("_place", F.row_number().over(recency_window))
        .filter(F.col("_place") == 1)
        .select(*group_keys, F.col("event_id").alias("newest_open_id"))
    )
    return null_safe_join(counts, newest_open, group_keys, "left")


def reconcile(events: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Compare the stored alerts with the alerts expected from ``events``.

    Each key's ``status`` is 'missing', 'store_only', 'same' or, if the messages differ, 'stale'.
    """
    alerts = events.filter(is_alert() & has_key()).select(
        *ALERT_KEY, "seq_no", "error_msg"
    )
    expected = get_last_per_key(alerts, ALERT_KEY, ["seq_no"])
    actual = stored_alerts.select(
        *ALERT_KEY,
        F.col("error_msg").alias("stored_msg"),
        F.col("inspected_at").isNotNull().alias("inspected"),
    )
    status = (
        F.when(F.col("inspected").isNull(), "missing")
        .when(F.col("seq_no").isNull(), "store_only")
        .when(F.col("error_msg") == F.col("stored_msg"), "same")
        .otherwise("stale")
    )
    return expected.join(actual, list(ALERT_KEY), "full").select(
        *ALERT_KEY,
        status.alias("status"),
        "seq_no",
        F.coalesce("inspected", F.lit(False)).alias("inspected"),
    )


def group_alerts(events: DataFrame, gap: int = MINUTE) -> DataFrame:
    """Group alerts into connected components by shared users or objects.

    Two alerts are linked if they share a user or an object and arrived at most ``gap`` apart.
    Each alert gets ``group_id``, the minimum ``seq_no`` of its group, and ``group_size``.

    Pairwise links are never enumerated. Alerts are sessionized per user and per object, and each
    alert contributes a single edge from its user's session to its object's session.
    """
    alerts = events.filter(is_alert())
    edges = materialize(
        _assign_runs(alerts, gap)
        .groupBy("seq_no")
        .agg(F.min("run").alias("node"), F.max("run").alias("other_node"))
    )
    roots = connected_components(edges.select("node", "other_node"))
    grouped = salted_join(edges, roots, ["node"], ["seq_no"], "left").select(
        "seq_no", F.coalesce("root", "node").alias("group_id")
    )
    with_sizes = with_group_totals(
        grouped, ["group_id"], [F.count("*").alias("group_size")], ["seq_no"]
    )
    isolated_alerts = alerts.filter(
        ~is_non_empty(F.col("user_id")) & ~is_non_empty(F.col("object_id"))
    )
    return with_sizes.union(isolated_alerts.select("seq_no", "seq_no", F.lit(1)))


def _assign_runs(alerts: DataFrame, gap: int) -> DataFrame:
    """Sessionize alerts, returning one row per alert and non-empty user or object ID.

    ``run`` is the minimum ``seq_no`` of the session. Alerts within one slot of length ``gap`` are
    always linked, so the window function sees only one aggregate per slot, even for a hot key.
    """
    entity_keys = ["kind", "id"]
    slot_keys = ["kind", "id", "slot"]
    entity_alerts = alerts.select(
        "seq_no",
        "arrival_ts",
        get_time_bucket("arrival_ts", gap).alias("slot"),
        F.posexplode(F.array("user_id", "object_id")).alias(*entity_keys),
    ).filter(is_non_empty(F.col("id")))
    entity_window = Window.partitionBy(*entity_keys).orderBy("slot")
    exceeds_gap = elapsed_micros(F.lag("last").over(entity_window), "first") > gap
    sessions = (
        entity_alerts.groupBy(*slot_keys)
        .agg(
            F.min("arrival_ts").alias("first"),
            F.max("arrival_ts").alias("last"),
            F.min("seq_no").alias("least"),
        )
        .withColumn("after_pause", exceeds_gap)
        .withColumn("pauses", F.count_if("after_pause").over(entity_window))
        .select(
            *slot_keys,
            F.min("least")
            .over(Window.partitionBy(*entity_keys, "pauses"))
            .alias("run"),
        )
    )
    return salted_join(entity_alerts, sessions, slot_keys, ["seq_no"]).select(
        "seq_no", "run"
    )
