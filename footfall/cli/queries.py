"""CLI entry point for the predefined queries."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from footfall.cli.options import CommandGroup, option
from footfall.plans import (
    alerts,
    bursts,
    claims,
    events,
    reports,
    saved_model,
    ticks,
    training,
    warehouse,
)

commands = CommandGroup()

_QUERIES = {
    name: function
    for module in (
        alerts,
        bursts,
        claims,
        events,
        reports,
        saved_model,
        ticks,
        training,
        warehouse,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


@commands(
    option("--name", "one of: %(choices)s", choices=sorted(_QUERIES), metavar="NAME"),
    option("--data", "folder that holds the input tables as <table>.parquet"),
    option(
        "--output",
        "new folder for the result; without it the first rows are shown",
        None,
    ),
    option("--format", "format of the result", "parquet", choices=("parquet", "json")),
    option(
        "--samples",
        "for explanations: feature sets per row, in place of all",
        None,
        type=int,
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query or report over a directory of tables."""
    query_kwargs = {"samples": options.samples} if options.samples else {}
    result = _QUERIES[options.name](spark, options.data, **query_kwargs)
    if options.output:
        result.write.save(options.output, options.format)
    else:
        result.show()
