"""Command-line interface. Run with ``python -m footfall <job> ...`` or ``spark-submit``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.cli import fraud, queries, streams, warehouse
from footfall.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code, which is 1 if a quality gate or drift check failed."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="User-behaviour analytics jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for module in (streams, warehouse, fraud, queries):
        module.commands.add_to(subparsers)
    options = parser.parse_args(argv)
    succeeded = options.run(spark or build_session(), options)
    return 1 if succeeded is False else 0
