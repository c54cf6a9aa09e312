"""Read and write CSV files with a header row and RFC 4180 quote escaping."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new ``folder`` with a header in every file, preserving whitespace."""
    rows.write.options(**_DIALECT_OPTIONS).csv(folder, header=True)


def read_numeric_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read numeric CSV files whose headers must match ``schema``. Fails on non-numeric values."""
    has_multiline_header = any(set(name) & set("\r\n") for name in schema.names)
    return spark.read.csv(
        path,
        schema,
        multiLine=has_multiline_header,
        **_DIALECT_OPTIONS,
        **_STRICT_READ_OPTIONS,
    )


def read_export(
    spark: SparkSession,
    path: str,
    declared_schema: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export and normalize its column names. Empty strings are read as null.

    Columns in ``declared_schema`` use their declared type. Any others require an extra schema
    inference pass and are read as strings unless they are numeric. All files must have the same
    header, and a type mismatch fails the read.

    With ``multi_line``, values may contain line breaks, but each file is read by a single task.
    Disable it for large files without multiline values so that Spark can split them.
    """
    csv_options = {**_DIALECT_OPTIONS, "multiLine": multi_line}
    first_row = spark.read.csv(path, **csv_options).first()
    if first_row is None:
        raise ValueError(f"{path} has no header.")
    header = [name or "" for name in first_row]
    names = normalize_column_names(header)
    types = {
        field.name: field.dataType
        for field in StructType.fromDDL(declared_schema or "struct<>")
    }
    if not types.keys() >= set(names):
        inferred_schema = spark.read.csv(
            path, header=True, inferSchema=True, **csv_options
        ).schema
        for name, field in zip(names, inferred_schema, strict=True):
            is_numeric = isinstance(field.dataType, NumericType)
            types.setdefault(name, field.dataType if is_numeric else StringType())
    schema = StructType(
        [StructField(raw_name, types[name]) for raw_name, name in zip(header, names)]
    )
    return spark.read.csv(path, schema, **csv_options, **_STRICT_READ_OPTIONS).toDF(
        *names
    )


def normalize_column_names(header: Sequence[str]) -> list[str]:
    """Trim and lowercase column names, and replace spaces with underscores.

    Raises ValueError if the normalized names are not unique.
    """
    names = [name.strip().lower().replace(" ", "_") for name in header]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"These column names collide after cleaning: {duplicates}")
    return names
