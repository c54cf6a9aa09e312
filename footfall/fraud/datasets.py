"""Encoded train, validation, test and full datasets, stored as CSV with the label column first."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from footfall.fraud.features import (
    LABEL_COLUMN,
    ROW_KEY,
    FeatureEncoding,
    join_policyholders,
    is_labelled,
)
from footfall.fraud.splits import TEST_FRACTION, VALIDATION_FRACTION, exact_split
from footfall.functions.columns import quoted
from footfall.schemas import TABLE_SCHEMAS
from footfall.session import cached, run_concurrently
from footfall.sources.csv_exports import read_export, read_numeric_csv, write_csv

SPLITS = ("train", "validation", "test")


def read_exports(
    spark: SparkSession, claims_path: str, policyholders_path: str
) -> DataFrame:
    """Read and join the claims and policyholders CSV exports, tolerating messy headers."""
    return join_policyholders(
        read_export(spark, claims_path, TABLE_SCHEMAS["claims"]),
        read_export(spark, policyholders_path, TABLE_SCHEMAS["policyholders"]),
    )


class DatasetStore:
    """A directory of CSV datasets (each split plus ``full``) and their :class:`FeatureEncoding`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.encoding = FeatureEncoding.load(spark, f"{folder}/encoding.json")

    @classmethod
    def prepare(
        cls,
        joined_claims: DataFrame,
        folder: str,
        test_fraction: float = TEST_FRACTION,
        validation_fraction: float = VALIDATION_FRACTION,
    ) -> Self:
        """Encode, split and write the claims. Those without a label go to ``unlabelled``."""
        spark = joined_claims.sparkSession
        with cached(joined_claims):
            labelled = joined_claims.filter(is_labelled())
            encoding = FeatureEncoding.learn(labelled)
            with_split = exact_split(
                labelled, ROW_KEY, test_fraction, validation_fraction
            )
            encoded = encoding.encode(with_split, [LABEL_COLUMN, "split"])
            datasets = {
                split: encoded.filter(F.col("split") == split) for split in SPLITS
            }
            datasets |= {
                "full": encoded,
                "unlabelled": joined_claims.filter(~is_labelled()),
            }
            write_tasks = [
                partial(write_csv, df.drop("split"), f"{folder}/{name}")
                for name, df in datasets.items()
            ]
            run_concurrently(spark, *write_tasks)
        encoding.save(spark, f"{folder}/encoding.json")
        return cls(spark, folder)

    def read(self, name: str) -> DataFrame:
        """Read the label and features of the 'train', 'validation', 'test' or 'full' dataset."""
        schema = StructType().add(LABEL_COLUMN, IntegerType())
        for feature in self.encoding.features:
            schema.add(
                feature.name,
                IntegerType() if feature.kind == "indicator" else DoubleType(),
            )
        return read_numeric_csv(self.spark, f"{self.folder}/{name}", schema)

    def read_splits(self, splits: Sequence[str] = SPLITS) -> DataFrame:
        """Union the given splits, adding a ``split`` column that identifies each row's source."""
        split_dfs = (
            self.read(split).withColumn("split", F.lit(split)) for split in splits
        )
        return reduce(DataFrame.union, split_dfs)

    def sizes(self) -> dict[str, int]:
        """Return the row count of each stored split."""
        counts = dict(self.read_splits().groupBy("split").count().collect())
        return {split: counts.get(split, 0) for split in SPLITS}

    def profile(self) -> DataFrame:
        """Return the non-null count (``filled``) and sum (``total``) of each column in ``full``."""
        full_df = self.read("full")
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(quoted(name)).alias("filled"),
                F.coalesce(F.sum(quoted(name)).cast("double"), F.lit(0.0)).alias(
                    "total"
                ),
            )
            for name in full_df.columns
        ]
        return full_df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )
