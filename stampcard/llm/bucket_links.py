"""Clustering of similar sets within buckets, without enumerating all pairs in each bucket.

Only connected components are needed, so members of the same component need no comparison. Each
member is first compared with one pivot per bucket, which resolves a near-duplicate group of any
size in linear time. Members outside their bucket's largest component are then sampled as pivots in
growing numbers, until no bucket has two components left to compare. No connectivity is lost.

A bitmap filter prunes false candidates inside the join (Sandes, Teodoro and Melo, 2020). Each set
element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of
the sets' symmetric difference.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.union_find import find_roots
from stampcard.llm.workspace import Workspace, join_aggregate

PIVOT_GROWTH = 64
BITMAP_WORDS = 32


def _passes_bitmap_filter(threshold_pct: int) -> Column:
    """Build the filter predicate. Sizes are checked first, so pairs they prune read no bitmaps."""

    def within_threshold(distance_sql: str) -> Column:
        return F.expr(
            f"{100 + threshold_pct} * ({distance_sql}) <= {100 - threshold_pct} * (a.size + b.size)"
        )

    hamming_sql = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(BITMAP_WORDS)
    )
    return within_threshold("abs(a.size - b.size)") & within_threshold(hamming_sql)


def _join_profile(
    rows: DataFrame, node: str, profiles: DataFrame, name: str
) -> DataFrame:
    profile_structs = profiles.select(
        F.col("node").alias("profiled"), F.struct("*").alias(name)
    )
    return rows.join(profile_structs, F.col(node) == F.col("profiled")).drop("profiled")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    node_cols = "pivot.node", "member.node"
    return pairs.select(
        F.least(*node_cols).alias("one"), F.greatest(*node_cols).alias("other")
    ).distinct()


def _unsettled(labelled: DataFrame) -> DataFrame:
    """Return multi-component buckets with their largest (``main``) and ``outsiders`` count."""
    sizes = labelled.groupBy("bucket", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"].alias("main")
    n_outside_largest = (F.sum("count") - F.max("count")).alias("outsiders")
    return (
        sizes.groupBy("bucket")
        .agg(largest_root, n_outside_largest)
        .filter("outsiders > 0")
    )


def cluster_within_buckets(
    members: DataFrame,
    profiles: DataFrame,
    threshold_pct: int,
    verify: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    may_link: str = "true",
) -> DataFrame:
    """Return ``node`` and ``root`` as ``find_roots`` would for all matching pairs within buckets.

    Both inputs must be materialized. ``members`` has ``bucket`` and ``member``, a struct with a
    ``node`` field. The minimum member is a bucket's first pivot. ``profiles`` has each ``node``
    with the ``size`` and ``bitmap`` of its set. A match requires a Jaccard similarity of at least
    ``threshold_pct`` percent.

    ``verify`` receives nodes ``one`` and ``other`` with their profiles as structs ``a`` and ``b``,
    and returns the true matches. ``may_link`` is a cheap SQL predicate on the ``pivot`` and
    ``member`` structs.
    """
    sketches = profiles.select("node", "size", "bitmap")
    bitmap_filter = _passes_bitmap_filter(threshold_pct)

    def find_edges(pairs: DataFrame, node_profiles: DataFrame) -> DataFrame:
        joined = _join_profile(
            _join_profile(pairs, "other", node_profiles, "b"), "one", node_profiles, "a"
        )
        return workspace.table(
            verify(joined.filter(bitmap_filter)).select("one", "other")
        )

    pivots = members.groupBy("bucket").agg(
        F.min("member").alias("pivot"), F.count("*").alias("n")
    )
    pending = workspace.table(
        join_aggregate(members, pivots, "bucket").filter("member.node <> pivot.node")
    )
    compared = workspace.table(_deduplicate_pairs(pending.filter(may_link)))
    roots = find_roots(find_edges(compared, profiles), workspace)
    # The first pass fully resolves buckets with two members.
    pending = pending.filter("n > 2")
    sample_size = 1
    while not pending.isEmpty():
        sample_size *= PIVOT_GROWTH
        root = F.coalesce("root", "member.node").alias("root")
        labelled = pending.select("bucket", "member", "member.node").join(
            roots, "node", "left"
        )
        labelled = workspace.table(labelled.select("bucket", "member", root))
        is_sampled = (
            F.pmod(F.xxhash64("member.node", F.lit(sample_size)), "outsiders")
            < sample_size
        )
        members = workspace.table(
            join_aggregate(labelled, _unsettled(labelled), "bucket").withColumn(
                "is_pivot", (F.col("root") != F.col("main")) & is_sampled
            )
        )
        pivots = members.filter("is_pivot").selectExpr(
            "bucket", "member AS pivot", "root AS own"
        )
        candidates = _join_profile(pivots, "pivot.node", sketches, "a").join(
            _join_profile(members, "member.node", sketches, "b"), "bucket"
        )
        pairs = _deduplicate_pairs(
            candidates.filter(f"root <> own AND ({may_link})").filter(bitmap_filter)
        )
        new_pairs = workspace.table(pairs.join(compared, ["one", "other"], "anti"))
        endpoints = new_pairs.select(F.explode(F.array("one", "other")).alias("node"))
        endpoint_profiles = profiles.join(endpoints, "node", "semi")
        if (
            not new_pairs.isEmpty()
            and not (edges := find_edges(new_pairs, endpoint_profiles)).isEmpty()
        ):
            roots = find_roots(roots.union(edges), workspace)
        compared = compared.union(new_pairs)
        pending = members.filter(
            ~F.col("is_pivot") & (F.col("outsiders") > sample_size)
        )
    return roots
