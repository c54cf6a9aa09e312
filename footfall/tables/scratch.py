"""Intermediate tables stored in the shared work directory so that they survive executor loss."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from footfall.session import new_work_dir, session_setting

# A materialized table replaces its upstream shuffle files, so free their disk space immediately.
_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Keep Arrow batches small: the JVM and Python each hold several copies, all off-heap.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in the shared work directory.

    Unlike a checkpoint, the table supports column pruning and gives Spark size statistics.
    """
    return _write_and_reload(df, new_work_dir(df.sparkSession, label))


class ScratchSpace:
    """Temporary tables needed only until a job's result is stored; see :func:`scratch_tables`."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_work_dir(spark, label)
        self._numbers = count()

    def table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as a temporary table; see :func:`materialize`."""
        return _write_and_reload(
            df, f"{self._folder}/{next(self._numbers)}", partition_by
        )

    def discard(self) -> None:
        """Delete the scratch directory and all its tables."""
        sc = self._spark.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Yield a scratch space that is deleted on exit. Results must not read from it afterwards."""
    scratch = ScratchSpace(spark, label)
    try:
        yield scratch
    finally:
        scratch.discard()


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    with session_setting(spark, *_SHUFFLE_CLEANUP_CONF), session_setting(
        spark, *_ARROW_BATCH_SIZE_CONF
    ):
        df.write.parquet(
            path, partitionBy=list(partition_by) or None, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
