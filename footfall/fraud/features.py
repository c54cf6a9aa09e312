"""Feature engineering: join claims to policyholders and encode them as numeric features."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import quoted
from footfall.functions.text import is_non_empty
from footfall.operators.salting import salted_left_join
from footfall.tables.files import FileSystemClient

LABEL_COLUMN = "fraud"
POLICY_KEY = "policy_id"
ROW_KEY = ("claim_id", "holder_id")
NON_FEATURE_COLUMNS = (*ROW_KEY, POLICY_KEY, "customer_zip", LABEL_COLUMN)

# Levels of each ordinal column, encoded as their zero-based index.
ORDINAL_LEVELS = {
    "police_report_available": ("No", "Yes"),
    "policy_liability": ("15/30", "25/50", "30/60", "100/200"),
    "customer_education": (
        "Below High School",
        "High School",
        "Associate",
        "Bachelor",
        "Advanced Degree",
    ),
}
# Placeholder level for null or empty nominal values.
MISSING_LEVEL = "na"
# One-hot indicators to exclude. The spelling matches the customer export.
DROPPED_INDICATORS = ("customer_gender_unkown",)
# Cardinality limit. Exceeding it means an ID or free-text column was treated as categorical.
MAX_LEVELS = 10_000


def join_policyholders(
    claims: DataFrame, holders: DataFrame, key: str = POLICY_KEY
) -> DataFrame:
    """Left-join ``holders`` to ``claims`` with null-safe equality. Duplicate join keys fan out.

    Non-key columns present on both sides are suffixed with _x (claims) and _y (holders).
    """
    shared_cols = set(claims.columns) & set(holders.columns) - {key}
    return salted_left_join(
        claims.withColumnsRenamed({name: f"{name}_x" for name in shared_cols}),
        holders.withColumnsRenamed({name: f"{name}_y" for name in shared_cols}),
        key,
        *ROW_KEY,
    )


def is_labelled() -> Column:
    """Return whether the claim has a fraud label of 0 or 1. Never null."""
    return F.col(LABEL_COLUMN).isNotNull() & F.col(LABEL_COLUMN).isin(0, 1)


def encode_ordinal(column: str) -> Column:
    """Encode ``column`` as its zero-based level index, or null if no level matches exactly."""
    position = F.array_position(F.lit(list(ORDINAL_LEVELS[column])), F.col(column))
    return (F.nullif(position, F.lit(0)) - 1).cast("double")


def indicator_name(column: str) -> Column:
    """Return the one-hot indicator name for the value of a nominal ``column``."""
    value = F.col(quoted(column))
    level = F.when(is_non_empty(value), value).otherwise(MISSING_LEVEL)
    return F.lower(F.concat(F.lit(f"{column}_"), level))


@dataclass(frozen=True)
class Feature:
    """A model input and its source column."""

    name: str
    column: str
    kind: Literal["numeric", "ordinal", "indicator"]


@dataclass(frozen=True)
class FeatureEncoding:
    """An ordered feature list, saved with a model so new data cannot change the feature schema."""

    features: tuple[Feature, ...]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def indicators(self) -> list[str]:
        return [
            feature.name for feature in self.features if feature.kind == "indicator"
        ]

    @classmethod
    def learn(cls, rows: DataFrame) -> Self:
        """Fit an encoding to ``rows``: numeric and ordinal features, then one-hot indicators."""
        nominal_cols = get_nominal_columns(rows)
        names = F.array(*map(indicator_name, nominal_cols)).cast("array<string>")
        levels = (
            rows.select(F.posexplode(names)).distinct().limit(MAX_LEVELS + 1).collect()
        )
        if len(levels) > MAX_LEVELS:
            raise ValueError(
                f"{nominal_cols} hold more than {MAX_LEVELS} levels; drop id columns."
            )
        features = _get_numeric_and_ordinal_features(rows) + [
            Feature(name, nominal_cols[col_index], "indicator")
            for col_index, name in sorted(levels)
            if name not in DROPPED_INDICATORS
        ]
        duplicates = [
            name
            for name, count in Counter(f.name for f in features).items()
            if count > 1
        ]
        if duplicates:
            raise ValueError(
                f"Different columns give the same feature names: {duplicates}"
            )
        return cls(tuple(features))

    @classmethod
    def for_names(cls, names: Sequence[str], rows: DataFrame) -> Self:
        """Resolve feature ``names`` against the schema of ``rows`` without reading any data."""
        numeric_and_ordinal = {
            feature.name: feature for feature in _get_numeric_and_ordinal_features(rows)
        }
        nominal_cols = get_nominal_columns(rows)

        def resolve_feature(name: str) -> Feature:
            if name in numeric_and_ordinal:
                return numeric_and_ordinal[name]
            source_cols = [
                column for column in nominal_cols if name.startswith(f"{column}_")
            ]
            if not source_cols:
                raise ValueError(f"No column provides the feature {name!r}.")
            return Feature(name, max(source_cols, key=len), "indicator")

        return cls(tuple(map(resolve_feature, names)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            tuple(
                Feature(**record) for record in FileSystemClient(spark).read_json(path)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystemClient(spark).write_json(
            path, [asdict(feature) for feature in self.features]
        )

    def encode(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns plus one column per feature. Supports streaming DataFrames.

        Numeric and ordinal features are doubles, null where missing. Indicators are 0 or 1, and an
        unseen or dropped level is encoded as all zeros.
        """
        nominal_cols = {
            feature.column for feature in self.features if feature.kind == "indicator"
        }

        def encode_feature(feature: Feature) -> Column:
            if feature.kind == "indicator":
                return (F.col(quoted(f"_{feature.column}")) == feature.name).cast("int")
            if feature.kind == "ordinal":
                return encode_ordinal(feature.column)
            return F.nanvl(F.col(quoted(feature.column)).cast("double"), F.lit(None))

        levels_df = rows.withColumns(
            {f"_{column}": indicator_name(column) for column in nominal_cols}
        )
        return levels_df.select(
            *keep, *[encode_feature(f).alias(f.name) for f in self.features]
        )

    def active_indicators(self) -> Column:
        """Return the names of the indicators set to 1 in an encoded row, sorted by code point."""
        active_names = [
            F.when(F.col(quoted(name)) == 1, name) for name in sorted(self.indicators)
        ]
        return F.array_compact(F.array(*active_names).cast("array<string>"))


def get_nominal_columns(rows: DataFrame) -> list[str]:
    """Return the string feature columns that are not ordinal."""
    excluded = (*NON_FEATURE_COLUMNS, *ORDINAL_LEVELS)
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in excluded
    ]


def _get_numeric_and_ordinal_features(rows: DataFrame) -> list[Feature]:
    excluded = (*NON_FEATURE_COLUMNS, *get_nominal_columns(rows))
    return [
        Feature(name, name, "ordinal" if name in ORDINAL_LEVELS else "numeric")
        for name in rows.columns
        if name not in excluded
    ]


def assemble_features(names: Sequence[str], fill_value: float = float("nan")) -> Column:
    """Assemble encoded features into an array of doubles, replacing nulls with ``fill_value``."""
    exprs = (
        f"coalesce(double({quoted(name)}), double('{fill_value}'))" for name in names
    )
    return F.expr(f"array({', '.join(exprs)})").cast("array<double>")
