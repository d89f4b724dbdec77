"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It flattens a
path of n nodes in about log n iterations and never increases the number of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from funnelmill.operators.joins import with_group_aggregate
from funnelmill.sources.scratch import LoopState


def find_component_roots(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``root``, the minimum node in its component. Roots are omitted."""
    endpoints = src_column, dst_column
    oriented_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    forest = LoopState(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(forest.rows):
        forest.advance(_large_star(forest.rows))
        forest.advance(_small_star(forest.rows))
    return forest.rows


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning each non-root node has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("neighbour").alias("least"))
    )
    return nodes.filter("least < node AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    with_min_df = with_group_aggregate(
        _symmetrize_edges(edges), "node", "least", F.min, col("neighbour"), "neighbour"
    )
    return with_min_df.filter("neighbour > node").selectExpr(
        "neighbour AS node", "least(least, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min_df = with_group_aggregate(
        edges, "node", "least", F.min, col("root"), "root"
    )
    return with_min_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
