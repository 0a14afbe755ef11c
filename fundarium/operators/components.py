"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges
in few iterations even on long chains, and the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundarium.operators.joins import join_lookup
from fundarium.sources.scratch import Scratch


def _with_min_neighbour(edges: DataFrame, endpoint_column: str) -> DataFrame:
    """Add ``lowest``: the smallest neighbour of the node in ``endpoint_column``, or null if no neighbour is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias(endpoint_column)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, [endpoint_column])


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its minimum neighbour."""
    large_star = _with_min_neighbour(edges, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(large_star, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return nodes.filter("is_leaf AND degree > 1").isEmpty()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column ``edges`` table to its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    oriented_edges = scratch.keep(oriented_edges.filter("high <> low").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = scratch.keep(_contract_edges(oriented_edges))
    return oriented_edges.toDF("node", "root")
