"""Union-find over an edge list using native Spark operators (based on Liu and Tarjan, 2019).

In each iteration, every node takes its smallest neighbour as its parent. An edge to that parent is
redirected to the grandparent, which halves all paths. Any other edge is replaced by one between
the parents of its endpoints, which merges their trees. The number of iterations is therefore
polylogarithmic, and the number of edges never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.workspace import Workspace, join_aggregate


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is either a root or connected only to a single root."""
    endpoints = edges.select(
        "target", F.explode(F.array("target", "node")).alias("end")
    )
    conflict_flags = endpoints.groupBy("end").agg(
        F.expr("min(target) <> max(target) AS is_torn")
    )
    return conflict_flags.filter("is_torn").isEmpty()


def find_roots(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``.

    The root is the smallest node in the connected component.
    """
    edges = edges.select(*_orient_edge(edges[0], edges[1])).filter("node <> target")
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("target").alias("parent"))
        with_parent = join_aggregate(edges, parents, "node")
        with_both_parents = join_aggregate(
            with_parent, parents.toDF("target", "above"), "target", "left"
        )
        new_src = F.expr("IF(target = parent, node, parent)")
        new_edges = with_both_parents.select(
            *_orient_edge(new_src, F.coalesce("above", "target"))
        )
        edges = workspace.table(new_edges.filter("node <> target"))
    return edges.toDF("node", "root").distinct()
