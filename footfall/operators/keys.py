"""Join, aggregation and deduplication helpers that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import fits_broadcast, get_shuffle_partitions

# A million rows with a few numeric columns make a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``.

    Adaptive query execution splits a skewed key in ``left`` across tasks, but only if both sides
    come directly from a shuffle. A plain join to an aggregate reuses the aggregate's shuffle and
    loses that optimization; the null-safe keys here always get their own shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti :func:`null_safe_join`, salting the keys to handle skew.

    ``left`` is salted with a hash of its ``spread_by`` columns. ``right``, which should have few
    rows per key, is replicated only for the salt values in use. A rare key costs one copy, while a
    hot key is spread across all tasks.
    """
    if fits_broadcast(right):
        return null_safe_join(left, right, keys, how)
    salted = _with_salt(left, spread_by)
    # The (key, salt) pairs grow with ``left``, so hint a sort-merge join to keep a low size estimate
    # from triggering a broadcast.
    replicated = null_safe_join(
        salted.select(*keys, "_share").distinct().hint("merge"), right, keys
    )
    return null_safe_join(salted, replicated, [*keys, "_share"], how).drop("_share")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this does not need all of a key's rows in one partition; see
    :func:`salted_join`.
    """
    salted = _with_salt(df, spread_by)
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_share").alias("_share")
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn("_share", F.explode("_share"))
    return null_safe_join(salted, replicated, [*keys, "_share"]).drop("_share")


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    # Use several salt values per partition to even out the load when they hash to the same one.
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "_share", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
    )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it has at most :data:`MAX_BROADCAST_ROWS` rows.

    ``df`` should have only a few numeric columns. Broadcasting it avoids shuffling a text-heavy
    table on the other side of the join. Runs ``df.count()`` unless ``row_count`` is given.
    """
    is_small = (df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
    return F.broadcast(df) if is_small else df


def prefilter_by_keys(
    table: DataFrame, keys: DataFrame, batch: DataFrame | None = None
) -> DataFrame:
    """Filter ``table`` to the rows matching ``keys``, if that can be done during the scan.

    Left and anti joins can broadcast only their right side, so every micro-batch joined to a large
    table would shuffle the whole table. A semi join beforehand avoids that if the batch is small.

    If the keys are parsed from payloads or projected from wide rows, pass the source ``batch`` so
    that its size is checked instead. Spark severely underestimates the size of such keys.
    """
    if fits_broadcast(table) or not fits_broadcast(keys if batch is None else batch):
        return table
    return null_safe_join(table, keys, keys.columns, "left_semi")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, with nulls sorting first.

    Uses an aggregate rather than a window, so each task deduplicates its rows before the shuffle.
    """
    return _deduplicate_by_key(df, keys, F.max_by, order_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``; see :func:`get_last_per_key`."""
    return _deduplicate_by_key(df, keys, F.min_by, order_by)


def _deduplicate_by_key(df, keys, agg_func, order_by) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_chosen")
    )
    return deduplicated.select(*keys, "_chosen.*").select(*df.columns)
