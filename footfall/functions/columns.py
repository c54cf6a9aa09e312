"""Helpers for quoting column names and evaluating expensive expressions only once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling any dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in ``select`` so downstream filters do not recompute it.

    Predicate pushdown inlines a plain projection into every filter, which would parse a JSON
    payload once per condition. Filters are not pushed through a generator.
    """
    return F.explode(F.array(value))
