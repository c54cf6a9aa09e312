"""Boosted trees represented as a table of leaves, the single format for saving and scoring."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.fraud.features import FeatureEncoding
from footfall.functions.columns import let, quoted
from footfall.schemas import TABLE_SCHEMAS
from footfall.session import create_local_df
from footfall.sources.feeds import read_feed

# The model is shipped with every task, so its size is validated on load.
MAX_LEAVES = 100_000


class SplitCondition(NamedTuple):
    """The predicate ``low <= value < high``, where None means unbounded.

    Missing values evaluate to ``if_missing``.
    """

    feature: str
    low: float | None
    high: float | None
    if_missing: bool


class Leaf(NamedTuple):
    """A leaf that adds ``value`` to the log-odds of rows meeting every condition in ``tests``."""

    tree_no: int
    value: float
    tests: tuple[SplitCondition, ...]


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble. A row's log-odds of fraud are the sum of its matching leaf values."""

    leaves: tuple[Leaf, ...]

    @property
    def features(self) -> list[str]:
        """The features used in split conditions. Other features do not affect the score."""
        return sorted({cond.feature for leaf in self.leaves for cond in leaf.tests})

    @property
    def trees(self) -> int:
        return len({leaf.tree_no for leaf in self.leaves})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from a Parquet table with the ``model_leaves`` schema."""
        rows = read_feed(spark, path, "model_leaves").limit(MAX_LEAVES + 1).collect()
        if len(rows) > MAX_LEAVES:
            raise ValueError(f"The model at {path} has more than {MAX_LEAVES} leaves.")
        return cls(
            tuple(
                Leaf(
                    row.tree_no,
                    row.leaf_value,
                    tuple(SplitCondition(*cond) for cond in row.tests),
                )
                for row in sorted(rows, key=lambda row: row.leaf_id)
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a ``model_leaves`` Parquet table."""
        rows = [
            (leaf_id, leaf.tree_no, leaf.value, [cond._asdict() for cond in leaf.tests])
            for leaf_id, leaf in enumerate(self.leaves, start=1)
        ]
        create_local_df(spark, rows, TABLE_SCHEMAS["model_leaves"]).coalesce(
            1
        ).write.parquet(path)

    def first_trees(self, num_trees: int) -> Self:
        """Return the model truncated to its first ``num_trees`` boosting rounds."""
        return type(self)(
            tuple(leaf for leaf in self.leaves if leaf.tree_no <= num_trees)
        )

    def score(self, encoded_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the ``keep`` columns and the fraud probability ``score``, using one SQL expression."""
        margin = F.expr(
            _leaves_to_sql([(leaf.tests, leaf.value) for leaf in self.leaves])
        )
        # Whole-stage codegen would put all the trees in one Java method, too large to JIT-compile
        # and twenty times slower. Adding a lambda makes Spark generate many small methods instead.
        margin += let(F.lit(0.0), lambda zero: zero)
        return encoded_df.select(*keep, (1 / (1 + F.exp(-margin))).alias("score"))

    def predict(self, joined_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode and :meth:`score` claims joined to policyholders, resolving features by name."""
        return self.score(
            FeatureEncoding.for_names(self.features, joined_df).encode(joined_df, keep),
            keep,
        )


def _leaves_to_sql(leaves: Sequence[tuple[tuple[SplitCondition, ...], float]]) -> str:
    """Compile leaves into a SQL expression for the log-odds.

    Common condition prefixes are factored out, so a row only evaluates conditions near its
    decision path.
    """
    terms, branches = [], defaultdict(list)
    for conditions, value in leaves:
        if conditions:
            branches[conditions[0]].append((conditions[1:], value))
        else:
            terms.append(_number(value))
    terms += [
        f"if({_condition_to_sql(cond)}, {_leaves_to_sql(subtree)}, 0D)"
        for cond, subtree in branches.items()
    ]
    return _build_balanced_sum(terms)


def _build_balanced_sum(terms: Sequence[str]) -> str:
    """Sum ``terms`` as a balanced tree; a long chain would nest too deeply for Spark's analyzer."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return f"({_build_balanced_sum(terms[:middle])} + {_build_balanced_sum(terms[middle:])})"


def _condition_to_sql(condition: SplitCondition) -> str:
    column = quoted(condition.feature)
    predicates = [
        f"{column} {operator} {_number(bound)}"
        for operator, bound in ((">=", condition.low), ("<", condition.high))
        if bound is not None
    ]
    return f"coalesce({' AND '.join(predicates) or f'{column} = {column}'}, {condition.if_missing})"


def _number(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
