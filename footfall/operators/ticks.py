"""Price ticks: JSON parsing, per-minute averages and lateness metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import evaluate_once
from footfall.functions.json_objects import extract_json_fields, is_non_string_field
from footfall.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed_micros,
    parse_tick_time,
    step,
    to_whole_units,
)
from footfall.operators.keys import salted_join
from footfall.operators.ordering import compute_preceding_max
from footfall.schemas import Field

# The duration of an averaging window, and the watermark delay for out-of-order ticks.
WINDOW = MINUTE
ALLOWED_LATENESS = 5 * SECOND

_TICKER, _PRICE, _TIME = (
    Field(name, name, None) for name in ("ticker", "price", "event_time")
)


def parse_ticks(records: DataFrame) -> DataFrame:
    """Parse payloads into ``status`` and, if 'ok', ``ticker``, ``price`` and ``event_time``.

    The other statuses are 'malformed', 'bad_time' and 'bad_price', whichever applies first. A
    price must be a JSON number, null or absent.
    """
    payload = F.col("payload")
    parsed_tick = F.struct(
        extract_json_fields(
            payload, [_TICKER, _PRICE, _TIME], exact_numbers=False
        ).alias("texts"),
        is_non_string_field(payload, _PRICE).alias("bare_price"),
    )
    texts = F.col("_tick.texts")
    price = F.when(F.col("_tick.bare_price"), texts["price"].try_cast("double"))
    status = (
        F.when(texts.isNull(), "malformed")
        .when(F.col("_time").isNull(), "bad_time")
        .when(texts["price"].isNotNull() & price.isNull(), "bad_price")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        records.select("*", evaluate_once(parsed_tick).alias("_tick"))
        .select("*", evaluate_once(parse_tick_time(texts["event_time"])).alias("_time"))
        .withColumn("status", status)
        .select(
            *records.columns,
            "status",
            F.when(is_valid, texts["ticker"]).alias("ticker"),
            F.when(is_valid, price).alias("price"),
            F.when(is_valid, F.col("_time")).alias("event_time"),
        )
    )


def nullify_empty_tickers(ticks: DataFrame) -> DataFrame:
    """Replace empty tickers with null, since partition directories cannot distinguish the two."""
    return ticks.withColumn("ticker", F.nullif("ticker", F.lit("")))


def compute_window_averages(
    ticks: DataFrame, window: int = WINDOW, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Return the mean ``price`` and ``tick_count`` per ticker and window, timestamped at its end.

    In streaming mode a window closes once a tick ``allowed_lateness`` past its end has been seen.
    In batch mode every window is returned.
    """
    return (
        ticks.filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", f"{allowed_lateness} microseconds")
        .groupBy("ticker", F.window("event_time", f"{window} microseconds"))
        .agg(F.avg("price").alias("price"), F.count("*").alias("tick_count"))
        .select(
            "ticker", F.col("window.end").alias("event_time"), "price", "tick_count"
        )
    )


def audit_lateness(
    ticks: DataFrame, window: int = WINDOW, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Count ticks per ticker that are over ``allowed_lateness`` (``behind``) or ``dropped``.

    Lateness is measured against the maximum event time that arrived before the tick, across all
    tickers. A tick is dropped if that time had already closed its window.
    """
    tick_counts = (
        ticks.dropna(subset="event_time")
        .groupBy("ticker", "arrival_ts", "event_time")
        .count()
    )
    preceding_max = compute_preceding_max(tick_counts, "arrival_ts", "event_time")
    delay = F.greatest(elapsed_micros("event_time", "greatest_before"), F.lit(0))
    is_closed = (
        elapsed_micros(step("event_time", window), "greatest_before")
        >= window + allowed_lateness
    )
    return (
        salted_join(
            tick_counts, preceding_max, ["arrival_ts"], ["ticker", "event_time"]
        )
        .groupBy("ticker")
        .agg(
            F.sum("count").alias("tick_count"),
            F.sum(F.when(delay > allowed_lateness, F.col("count")).otherwise(0)).alias(
                "behind"
            ),
            F.sum(F.when(is_closed, F.col("count")).otherwise(0)).alias("dropped"),
            to_whole_units(F.max(delay), MILLISECOND).alias("max_delay_ms"),
        )
    )
