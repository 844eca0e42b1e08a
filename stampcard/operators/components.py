"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and a node's neighbours are never collected into a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.sources.scratch import materialize


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(min_parents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        edges.join(_get_min_parents(edges), "node")
        .selectExpr("explode(array(node, parent)) AS node", "least AS parent")
        .filter("node <> parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is either a star centre or a leaf with a single edge."""
    endpoints = edges.selectExpr("posexplode(array(parent, node)) AS (is_child, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Use a self-loop to include a node that may have no neighbours.
    """
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = materialize(oriented.distinct())
    parent_edges = edges.filter("node <> parent")
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    nodes = edges.selectExpr("explode(array(node, parent)) AS node").distinct()
    return nodes.join(parent_edges, "node", "left").select(
        "node", F.coalesce("parent", "node").alias("component")
    )
