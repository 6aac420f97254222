"""Connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows with
the logarithm of the graph's size rather than with its diameter, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import join_dimension
from stocktide.sources.scratch import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` holds undirected edges as two columns of non-null nodes. Self-loops are ignored.
    """
    checkpoint = IterationCheckpoint("components")
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = checkpoint.advance(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            roots = edges.selectExpr("low AS high", "low").distinct()
            return edges.unionByName(roots).toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str, how: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest")
    )
    return join_dimension(edges, min_neighbours, endpoint_col, how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, "high", "inner")
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_by_node = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    ).groupBy("node")
    return (
        endpoints_by_node.agg(F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
