"""Read Parquet files, resolving columns by position instead of by name."""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.session import create_local_df
from footfall.sources.feeds import literal_path


def read_by_position(
    spark: SparkSession, folder: str, target_schema: StructType
) -> DataFrame:
    """Read all files under ``folder``, mapping their columns to ``target_schema`` by position.

    Spark resolves Parquet columns by name, so files are grouped by schema and each group is read
    separately. Raises ValueError if the column count or types do not match.
    """
    all_files_df = spark.read.schema(target_schema).parquet(
        folder, recursiveFileLookup=True
    )
    expected_types = [field.dataType.simpleString() for field in target_schema]
    group_dfs = []
    for paths in _group_by_schema(spark, all_files_df.inputFiles()):
        df = spark.read.parquet(*map(literal_path, paths))
        actual_types = [data_type for _, data_type in df.dtypes]
        if actual_types != expected_types:
            raise ValueError(
                f"{paths[0]} has the column types {actual_types}, but {expected_types} are needed."
            )
        group_dfs.append(df.toDF(*target_schema.names))
    return reduce(DataFrame.union, group_dfs) if group_dfs else all_files_df


def _group_by_schema(spark: SparkSession, uris: list[str]) -> list[list[str]]:
    """Group file paths by schema, reading the Parquet footers on the executors."""

    def read_schema_key(uri: str) -> str:
        schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
        return repr([(field.name, str(field.type)) for field in schema])

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(layout=pdf["uri"].map(read_schema_key))

    files_df = create_local_df(spark, [(uri,) for uri in uris], "uri string")
    paths_by_schema = {}
    for uri, schema_key in files_df.mapInPandas(
        read_footers, "uri string, layout string"
    ).collect():
        paths_by_schema.setdefault(schema_key, []).append(unquote(uri))
    return list(paths_by_schema.values())
