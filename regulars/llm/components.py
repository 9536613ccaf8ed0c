"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.sources.folders import make_rolling_materializer

# The session's partition count is sized for documents, which far outnumber edges.
_EDGES_PER_TASK = 50_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``high`` and ``low``, with high > low. In each iteration a node's
    parent is its smallest neighbour. The edge to the parent is redirected to the grandparent
    (pointer jumping), and all other edges to the parents of their endpoints. This halves path
    lengths without increasing the edge count, until every component is a star.

    Both sides of each join are materialized so that Spark can split the skewed partition of a
    high-degree node. Each iteration's tables replace those of the previous one.
    """
    materialize_edges, materialize_parents = (
        make_rolling_materializer(edges.sparkSession) for _ in range(2)
    )
    edges = materialize_edges(
        edges.select("high", "low", F.lit(True).alias("moved")).distinct()
    )
    num_partitions = edges.count() // _EDGES_PER_TASK + 1
    parent = F.min("low").alias("parent")
    moved = F.max("moved").alias("moved")
    while not edges.filter("moved").isEmpty():
        parents = materialize_parents(
            edges.coalesce(num_partitions).groupBy("high").agg(parent)
        )
        new_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(low_parent, low) AS other",
                "low != parent OR low_parent IS NOT NULL AS moved",
            )
            .filter("one != other")
            .selectExpr(
                "greatest(one, other) AS high", "least(one, other) AS low", "moved"
            )
        )
        edges = materialize_edges(
            new_edges.coalesce(num_partitions).groupBy("high", "low").agg(moved)
        )
    return edges.selectExpr("high AS node", "low AS root")
