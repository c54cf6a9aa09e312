"""A salted left join that stays parallel when keys are skewed on either or both sides.

Adaptive query execution cannot split the right side of a left join, and it does not detect skew
that appears only in the join output. So hot keys are detected up front and salted explicitly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType

from footfall.functions.columns import quoted
from footfall.operators.keys import null_safe_join
from footfall.session import fits_broadcast, get_shuffle_partitions, run_concurrently

# Target number of salt buckets per task. A key is hot only if its rows fill at least two buckets.
_SALT_BUCKETS_PER_TASK = 4
# The maximum number of keys that Spark's frequent-items sketch can track.
_SKETCH_LIMIT = 1_000_000


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Return the same rows as a left :func:`~footfall.operators.keys.null_safe_join` on ``key``.

    Rows with a hot key are hashed into salt buckets by ID, and the matching rows on the other side
    are replicated to every bucket. Salting is skipped if Spark can broadcast ``right``.
    """
    if fits_broadcast(right):
        return null_safe_join(left, right, [key], "left")
    left_buckets, right_buckets = run_concurrently(
        left.sparkSession,
        lambda: _salt_bucket_count(left, key),
        lambda: _salt_bucket_count(right, key),
    )
    left = left.select(
        "*",
        _assign_salt(left_id, left_buckets).alias("_left_share"),
        _explode_salts(right_buckets).alias("_right_share"),
    )
    right = right.select(
        "*",
        _explode_salts(left_buckets).alias("_left_share"),
        _assign_salt(right_id, right_buckets).alias("_right_share"),
        F.lit(True).alias("_matched"),
    )
    # If few of its columns are used, Spark underestimates ``right`` and would broadcast all of it.
    joined = null_safe_join(
        left, right.hint("merge"), [key, "_left_share", "_right_share"], "left"
    )
    # A key that is hot on the right always has matches, so drop replicas that hit an empty bucket.
    should_keep = F.col("_matched").isNotNull() | (right_buckets == 1)
    return joined.filter(should_keep).drop("_left_share", "_right_share", "_matched")


def repartition_with_salt(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key``, spreading hot keys across multiple partitions.

    Duplicate rows are indistinguishable, so hot keys are salted by source partition ID.
    """
    salt = F.pmod(F.spark_partition_id(), _salt_bucket_count(df, key))
    return df.withColumn("_share", salt).hint("rebalance", key, "_share").drop("_share")


def _salt_bucket_count(df: DataFrame, key: str) -> Column:
    """Return how many salt buckets a row's ``key`` needs for each to be a fraction of a task."""
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    max_tracked = min(max(10_000, 8 * total_buckets), _SKETCH_LIMIT)
    key_column = F.col(quoted(key))
    row_count, null_count, frequent_keys = df.agg(
        F.count("*"),
        F.count_if(key_column.isNull()),
        F.call_function(
            "approx_top_k",
            key_column,
            F.lit(min(total_buckets, max_tracked)),
            F.lit(max_tracked),
        ),
    ).first()
    buckets_by_key = {
        item: total_buckets * count // max(row_count, 1)
        for item, count in [(None, null_count), *frequent_keys]
    }
    num_buckets = F.when(key_column.isNull(), max(1, buckets_by_key.pop(None)))
    if hot_key_literals := [
        F.lit(value) for pair in buckets_by_key.items() if pair[1] > 1 for value in pair
    ]:
        # Small literals are 32-bit, and a lookup would narrow every key to the map's key type.
        map_type = MapType(df.select(key_column).schema[0].dataType, IntegerType())
        num_buckets = num_buckets.otherwise(
            F.create_map(*hot_key_literals).cast(map_type)[key_column]
        )
    return F.coalesce(num_buckets, F.lit(1))


def _assign_salt(row_id: str, num_buckets: Column) -> Column:
    return F.pmod(F.hash(row_id), num_buckets)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
