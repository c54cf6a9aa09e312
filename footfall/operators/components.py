"""Distributed connected components for graphs too large for one machine.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and a chain of n nodes
converges in about log n iterations. Each step is a per-node minimum and a salted join, so no single
task has to hold all of a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.keys import salted_join, with_group_totals
from footfall.tables.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``edges`` must have exactly two columns of node ids. Root nodes get no row of their own.
    """
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    # Write to a table for accurate size statistics. A checkpoint keeps its plan's size estimate,
    # which multiplies with each iteration.
    links = materialize(
        links.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_forest_of_stars(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    min_neighbours = (
        links.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    return salted_join(links, min_neighbours, ["root"], ["node"], "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    links_with_min = with_group_totals(
        links, ["node"], [F.min("root").alias("least")], ["root"]
    )
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return links_with_min.select(relinked_node, "least").toDF("node", "root").distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
