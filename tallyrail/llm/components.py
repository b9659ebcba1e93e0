"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyrail.operators.joins import join_dimension
from tallyrail.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` has the columns ``node`` and ``root``, with ``root`` the smaller endpoint. Large-star and small-star steps
    alternate until the graph is a star forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    This takes a logarithmic number of iterations even for a long chain, and the edge count never grows. To handle
    skew, a node's neighbors are only aggregated with ``min``, and hot keys are salted in the joins.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))).distinct())
    return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_dimension(
        edges,
        _min_neighbors(edges).withColumnRenamed("node", "root"),
        "root",
        "left",
        spread_by=["node"],
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbor, and connect its other smaller neighbors to that neighbor."""
    joined = join_dimension(edges, _min_neighbors(edges), "node", spread_by=["root"])
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        nodes.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
