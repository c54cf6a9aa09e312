"""DataFrame helpers for reading documents and processing them in bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.functions.columns import quoted
from footfall.llm.arrays import iter_bounded_slices
from footfall.operators.keys import broadcast_if_small
from footfall.session import distribute_package

MEGABYTE = 1 << 20
# Arrays derived from a chunk of text use tens of times its size in memory.
CHUNK_BYTES = MEGABYTE // 2

# Added to each row's text size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 16

type Batches = Iterator[pa.RecordBatch]
type Columns = Mapping[str, np.ndarray | pa.Array | list]


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8: null becomes empty and invalid bytes become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, a sanitized non-null ``text``, and ``extra_cols``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text(), *extra_cols)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest text for each id.

    Checks for duplicate ids first, to avoid shuffling the text when they are already unique.
    """
    non_null_df = docs.where(F.col("doc_id").isNotNull())
    if non_null_df.groupBy("doc_id").count().where(F.col("count") > 1).count() == 0:
        return non_null_df
    row_struct = F.struct(*map(quoted, docs.columns))
    max_row = F.max_by(row_struct, F.struct("text", F.to_json(row_struct))).alias("row")
    return non_null_df.groupBy("doc_id").agg(max_row).select("row.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, which should be cheap to read twice."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``; see :func:`filter_by_ids`."""
    return _join_on_ids(docs, ids, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    joined_df = docs.join(broadcast_if_small(ids.select("doc_id")), "doc_id", how)
    return joined_df.select(*map(quoted, docs.columns))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, modulo ``num_folds``, is ``fold``; false for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of ``schema``."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [pa.array(columns[f.name], f.type) for f in arrow_schema], arrow_schema
            )
        # Workers are reused, so release the last batches' memory before going idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``budget`` bytes of ``column``."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, column, budget)), schema
    )


def iter_chunks(batches: Iterable[pa.RecordBatch], column: str, budget: int) -> Batches:
    """Split ``batches`` into chunks of whole rows with about ``budget`` bytes of ``column``."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_OVERHEAD_BYTES
        yield from (batch[chunk] for chunk in iter_bounded_slices(row_sizes, budget))


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by the numeric column ``key`` so that no group spans multiple batches."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
