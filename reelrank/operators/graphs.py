"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from reelrank.operators.joins import join_aggregate
from reelrank.sources.scratch import materialize


def connected_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots are omitted.

    ``raw_edges`` has two columns of integer node ids, in either order. Self-loops and duplicate
    edges are ignored.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The iteration count is logarithmic in path length. Minimum neighbours are found
    by aggregation, so a high-degree node's edges are never collected in one task.
    """
    endpoints = raw_edges.toDF("one", "other").filter("one != other")
    oriented = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(oriented.distinct(), "graph")
    while not _are_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "graph")
    return edges.selectExpr("high AS node", "low AS root")


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _least_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregate(edges, min_neighbours, "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _least_neighbours(edges), "high")
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _least_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _are_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
