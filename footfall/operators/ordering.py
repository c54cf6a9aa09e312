"""Global row numbers and running aggregates that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import DAY, SECOND, step
from footfall.operators.keys import null_safe_join
from footfall.session import materialize

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend ``output_column``, a 1-based row number by ``order_by``, which must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes are collected, to compute each partition's offset. The checkpoint keeps the partitioning
    stable between those two steps.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = F.lit(offsets).cast("array<bigint>")[partition_id]
    local_index = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return partitioned.select(
        (offset + local_index + 1).alias(output_column), *df.columns
    )


def compute_preceding_max(
    df: DataFrame,
    time_column: str,
    value_column: str,
    bucket_sizes: Sequence[int] = (SECOND, DAY),
) -> DataFrame:
    """Compute ``greatest_before`` per distinct timestamp: the maximum value at any earlier time.

    The running maximum is computed hierarchically: within each second, across the seconds of each
    day, then across days. Only the last level, with one row per day, runs in a single task.
    """
    max_values = df.groupBy(time_column).agg(F.max(value_column).alias(value_column))
    preceding_frame = Window.orderBy(time_column).rowsBetween(
        Window.unboundedPreceding, -1
    )
    if not bucket_sizes:
        return max_values.select(
            time_column,
            F.max(value_column).over(preceding_frame).alias("greatest_before"),
        )

    buckets = max_values.select(
        step(time_column, bucket_sizes[0]).alias(time_column), value_column
    )
    prior_max = compute_preceding_max(
        buckets, time_column, value_column, bucket_sizes[1:]
    ).toDF("_block", "_before_block")
    in_bucket_max = max_values.withColumn(
        "_block", step(time_column, bucket_sizes[0])
    ).withColumn(
        "_in_block", F.max(value_column).over(preceding_frame.partitionBy("_block"))
    )
    return null_safe_join(in_bucket_max, prior_max, ["_block"]).select(
        time_column, F.greatest("_in_block", "_before_block").alias("greatest_before")
    )
