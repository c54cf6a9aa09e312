"""The raw-event table, registered in the Spark catalog so it can be queried with SQL."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import quoted
from footfall.operators.salting import repartition_with_salt
from footfall.schemas import EVENT_FIELDS, Field
from footfall.tables.batches import BatchTable
from footfall.tables.files import FileSystemClient

_JSON_NAMES = {field.column: field.json_name for field in EVENT_FIELDS}
# Parquet tables accept NOT NULL but do not persist it, so it is stored as a column comment.
_REQUIRED = "required"


def first_violation(
    fields: Sequence[Field], length_fn: Callable[[Column], Column] = F.octet_length
) -> Column:
    """Return the row's first constraint violation, such as 'too_long: action', or null if valid.

    Widths are measured in UTF-8 bytes unless a different ``length_fn`` is given.
    """
    violations = [F.lit(None).cast("string")]
    for field in fields:
        value = F.col(quoted(field.column))
        if field.required:
            violations.append(F.when(value.isNull(), f"missing: {field.column}"))
        if field.width is not None:
            violations.append(
                F.when(length_fn(value) > field.width, f"too_long: {field.column}")
            )
    return F.coalesce(*violations)


class EventTable:
    """A Parquet table of string columns, created at ``location`` if it is not in the catalog.

    Each load is written atomically as one partition, identified by the ``batch`` partition column.
    The table measures widths in characters; the file loads are stricter and measure bytes.
    Duplicate event ids are allowed; see :mod:`footfall.warehouse.keyed` for a deduplicated table.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        fields: Sequence[Field] = EVENT_FIELDS,
    ):
        self.spark = spark
        self.name = name
        # Qualify the path, since the catalog resolves relative ones against its warehouse directory.
        self.location = FileSystemClient(spark).qualified(location)
        if not spark.catalog.tableExists(name):
            FileSystemClient(spark).make_folder(location)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_column_ddl, fields))}, "
                "batch STRING) USING parquet PARTITIONED BY (batch) LOCATION :location",
                {"location": self.location},
            )
            for batch in self._folder().batches():
                self._register(batch)

    def fields(self) -> list[Field]:
        """Return the table's current columns and constraints from the catalog."""
        fields = []
        for column, data_type, comment in self.spark.sql(
            f"DESCRIBE TABLE {self.name}"
        ).collect():
            if column == "batch":
                break
            varchar_match = re.fullmatch(r"varchar\((\d+)\)", data_type)
            width = int(varchar_match[1]) if varchar_match else None
            json_name = _JSON_NAMES.get(column, column)
            fields.append(Field(column, json_name, width, comment == _REQUIRED))
        return fields

    def add_column(self, field: Field) -> None:
        """Add a nullable column if missing. Existing rows are not rewritten and read it as null."""
        if field.required:
            raise ValueError(
                f"{field.column} cannot be required: stored rows would lack it."
            )
        if field.column not in self.read().columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_column_ddl(field)})"
            )

    def append(self, events: DataFrame, batch: str) -> None:
        """Append ``events``, repartitioned by event id and sorted by creation time per partition.

        The write is idempotent per ``batch``. Any constraint violation fails the whole load.
        """
        fields = self.fields()
        violation = first_violation(fields, F.char_length)
        event_id_or_error = F.when(violation.isNull(), F.col("event_id")).otherwise(
            F.raise_error(violation)
        )
        repartitioned_df = repartition_with_salt(
            events.select(*[quoted(field.column) for field in fields]), "event_id"
        )
        sorted_df = repartitioned_df.withColumn(
            "event_id", event_id_or_error
        ).sortWithinPartitions("created_at")
        self._folder().append(sorted_df, batch)
        self._register(batch)

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self.spark.table(self.name).drop("batch")

    def _folder(self) -> BatchTable:
        schema = ", ".join(f"{quoted(column)} string" for column in self.read().columns)
        return BatchTable(self.spark, self.location, schema)

    def _register(self, batch: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (batch = :batch) LOCATION :path",
            {"batch": batch, "path": self._folder().folder(batch)},
        )


def _column_ddl(field: Field) -> str:
    data_type = "STRING" if field.width is None else f"VARCHAR({field.width})"
    return (
        f"{quoted(field.column)} {data_type}"
        + f" COMMENT '{_REQUIRED}'" * field.required
    )
