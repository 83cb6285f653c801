"""Connected components by alternating large-star and small-star contractions.

This follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. A node's minimum neighbour is found by aggregation, so no task has to
hold all of its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.relational import lookup_join, union_all
from tickloom.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected ``links`` (a, b) to ``root``, the minimum node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of the node in ``node_col``, or null if it has no lower neighbour."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, [node_col], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of that node and its neighbours."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one edge to a lower node or a root with only incoming edges."""
    endpoints = union_all(
        edges.select(F.col("high").alias("node"), F.lit(True).alias("points")),
        edges.select(F.col("low").alias("node"), F.lit(False).alias("points")),
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.where(F.col("points") & (F.col("edges") > 1)).isEmpty()
