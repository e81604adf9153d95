"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Path lengths
shrink geometrically with each iteration, and a node's neighbours are only aggregated with ``min``,
so the algorithm scales to both long paths and high-degree nodes with millions of edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from slotbook.operators.joins import splittable_join
from slotbook.scratch import materialize


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Root nodes have no row of their own in the result.
    """
    edges = edge_list.toDF("a", "b").where("a <> b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _with_smallest_neighbour(
    df: DataFrame, edges: DataFrame, join_key: str
) -> DataFrame:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )
    return splittable_join(df, min_neighbours, [join_key], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = _with_smallest_neighbour(edges, edges, "root")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_smallest_neighbour(edges, edges, "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf connected to exactly one root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, hangs)")
    node_stats = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    return node_stats.where("hangs = 1 AND links > 1").isEmpty()
