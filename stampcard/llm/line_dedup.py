"""Fuzzy line deduplication: remove near-duplicates of earlier lines in the corpus.

Exact duplicates are merged first. Each distinct line then gets a MinHash signature over its
character shingles. Lines that share an LSH band are compared exactly, and matches are clustered
with union-find. Each line is identified by its ``node``: its document id and line number.

The default ``sketching`` backend uses only built-in Spark functions. ``NUMPY_BACKEND`` uses less
CPU but requires Python on the executors. The backends use different hash functions, so the few
near-threshold pairs that banding misses differ between them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.bucket_links import cluster_within_buckets
from stampcard.llm.corpus import apply_edits, select_texts
from stampcard.llm.expressions import split_lines, remove_lines
from stampcard.llm.line_sketches_sql import SQL_BACKEND
from stampcard.llm.lines import (
    LINE_KEY,
    LineSimilarityConfig,
    SketchBackend,
    explode_lines,
    select_lines,
)
from stampcard.llm.workspace import Workspace, stored

DIGEST_COLUMNS = ("high", "low")


def _node() -> Column:
    return F.struct(*LINE_KEY).alias("node")


def _group_by_document(nodes: DataFrame) -> DataFrame:
    line_numbers = F.sort_array(F.collect_set("node.line_no")).alias("line_numbers")
    return nodes.groupBy("node.doc_id").agg(line_numbers)


def _find_exact_duplicates(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``node`` of each exact duplicate line, along with its ``first`` occurrence."""
    hash_cols = [F.xxhash64(F.lit(name), "line").alias(name) for name in DIGEST_COLUMNS]
    lines = workspace.table(explode_lines(docs).select(*LINE_KEY, *hash_cols))
    line_counts = lines.groupBy(*DIGEST_COLUMNS).agg(
        F.min(_node()).alias("first"), F.count("*").alias("n")
    )
    duplicates = lines.join(
        workspace.table(line_counts.filter("n > 1")).hint("shuffle_hash"),
        list(DIGEST_COLUMNS),
    )
    return workspace.table(duplicates.select(_node(), "first").filter("node <> first"))


def _get_bucket_members(
    band_keys: DataFrame, shared_buckets: DataFrame, exact_duplicates: DataFrame
) -> DataFrame:
    """Return the members of ``shared_buckets``.

    The most frequently duplicated line sorts first, as the others are likely to be variants of it.
    """
    postings = band_keys.select(*LINE_KEY, F.explode("buckets").alias("bucket"))
    duplicate_counts = exact_duplicates.select("first.*").groupBy(*LINE_KEY).count()
    member = F.struct((-F.zeroifnull("count")).alias("rarity"), _node()).alias("member")
    candidates = postings.join(shared_buckets.hint("shuffle_hash"), "bucket")
    return candidates.join(duplicate_counts, list(LINE_KEY), "left").select(
        "bucket", member
    )


def find_duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    sketching: SketchBackend = SQL_BACKEND,
) -> DataFrame:
    """Find every line that matches an earlier line, directly or through a chain of similar lines.

    Each row has the line's ``doc_id`` and zero-based ``line_no``, and the ``kept_doc_id`` and
    ``kept_line_no`` of the first line in its cluster. Blank lines are never duplicates. A line
    shorter than a shingle matches only its exact duplicates. Null texts, null and duplicate ids,
    extra columns and empty tables are handled as described in ``corpus``.
    """
    docs = select_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        exact_duplicates = _find_exact_duplicates(docs, workspace)
        # A hash join avoids sorting the texts, and joining by document avoids shuffling signatures.
        annotated_docs = docs.join(
            _group_by_document(exact_duplicates).hint("shuffle_hash"), "doc_id", "left"
        )
        band_keys = workspace.table(sketching.band_keys(annotated_docs, config))
        shared_buckets = workspace.table(sketching.shared_buckets(band_keys))
        members = workspace.table(
            _get_bucket_members(band_keys, shared_buckets, exact_duplicates)
        )
        candidate_docs = docs.join(
            _group_by_document(members.select("member.node")), "doc_id"
        )
        lines = workspace.table(
            select_lines(candidate_docs, lambda _: F.col("line_numbers"))
        )
        roots = cluster_within_buckets(
            members,
            workspace.table(sketching.profiles(lines, config)),
            config.percent,
            lambda pairs: sketching.alike(pairs, config),
            workspace,
        )
        duplicate_roots = exact_duplicates.join(
            roots.toDF("first", "root"), "first", "left"
        )
        assignments = roots.union(
            duplicate_roots.select("node", F.coalesce("root", "first"))
        )
        return stored(
            assignments.selectExpr(
                "node.*", "root.doc_id AS kept_doc_id", "root.line_no AS kept_line_no"
            )
        )


def remove_duplicate_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    sketching: SketchBackend = SQL_BACKEND,
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines``. Drop documents that lose all words."""
    duplicates = find_duplicate_lines(docs, config, sketching).select(
        F.struct("*").alias("node")
    )
    return apply_edits(
        docs,
        _group_by_document(duplicates),
        lambda edit: remove_lines(F.col("text"), edit["line_numbers"]),
    )


def build_line_dedup_report(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    sketching: SketchBackend = SQL_BACKEND,
) -> DataFrame:
    """Return every document's ``n_lines``, ``removed_lines`` and deduplicated ``text``."""
    duplicates = find_duplicate_lines(docs, config, sketching).select(
        F.struct("*").alias("node")
    )
    removed_lines = F.coalesce("line_numbers", F.array().cast("array<int>"))
    return (
        select_texts(docs)
        .join(_group_by_document(duplicates), "doc_id", "left")
        .select(
            "doc_id",
            F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
            F.size(removed_lines).cast("long").alias("n_removed"),
            removed_lines.alias("removed_lines"),
            remove_lines(F.col("text"), removed_lines).alias("text"),
        )
    )
