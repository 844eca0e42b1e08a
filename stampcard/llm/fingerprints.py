"""Merkle trees over paragraphs and sections, using only built-in Spark functions.

A paragraph is a line. A section ends after an empty paragraph, or after one whose digest starts
with 0 or 1. Boundaries are thus content-defined, and an inserted paragraph changes only its own
section. Equal roots mean equal texts, and edits are located by following the branches that differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.corpus import select_texts
from stampcard.llm.expressions import indices, let, split_lines, array_sum

DIGEST_CHARS = 64


def _digest(level: str, content: Column) -> Column:
    """Hash the content, prefixed with its level so that leaf and branch digests cannot collide."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_branch(level: str, children: Column, children_field: str) -> Column:
    return F.struct(
        _digest(level, F.array_join(children["digest"], "")).alias("digest"),
        children.alias(children_field),
    )


def _build_leaf(paragraph: Column, number: Column) -> Column:
    return F.struct(
        _digest("paragraph", paragraph).alias("digest"),
        number.alias("number"),
        F.length(paragraph).alias("n_chars"),
    )


def _build_sections(leaves: Column) -> Column:
    def is_section_start(number: Column) -> Column:
        previous = F.get(leaves, number - 1)
        return (number == 0) | (previous["n_chars"] == 0) | (previous["digest"] < "2")

    def split_sections(starts: Column) -> Column:
        def slice_section(start: Column, index: Column) -> Column:
            stop = F.coalesce(F.get(starts, index + 1), F.size(leaves))
            return F.slice(leaves, start + 1, stop - start)

        return F.transform(starts, slice_section)

    groups = let(F.filter(indices(F.size(leaves)), is_section_start), split_sections)
    return F.transform(
        groups, lambda group: _build_branch("section", group, "paragraphs")
    )


def build_merkle_tree(text: Column) -> Column:
    """Build a text's root ``digest`` and ``sections``, each with ``digest`` and ``paragraphs``.

    A null text has the same tree as an empty text: a single empty paragraph.
    """
    leaves = F.transform(split_lines(F.coalesce(text, F.lit(""))), _build_leaf)
    return let(
        let(leaves, _build_sections),
        lambda sections: _build_branch("document", sections, "sections"),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of two trees' distinct paragraphs."""

    def get_leaf_keys(tree: Column) -> Column:
        # Encode leaves as strings: set operations hash strings, but compare structs pairwise.
        paragraphs = F.flatten(tree["sections"]["paragraphs"])
        return F.transform(
            paragraphs, lambda leaf: F.concat(leaf["digest"], leaf["n_chars"] + 1)
        )

    def sum_weights(leaf_keys: Column) -> Column:
        lengths = F.transform(
            leaf_keys, lambda key: F.substr(key, F.lit(DIGEST_CHARS + 1))
        )
        return array_sum(lengths.cast("array<long>"))

    intersection_weight = sum_weights(
        F.array_intersect(get_leaf_keys(left), get_leaf_keys(right))
    )
    union_weight = sum_weights(F.array_union(get_leaf_keys(left), get_leaf_keys(right)))
    return F.when(left["digest"] == right["digest"], 1.0).otherwise(
        intersection_weight / union_weight
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, Merkle ``tree`` and ``fingerprint`` (the root digest).

    Null texts, null and duplicate ids, extra columns and empty tables are handled as described in
    ``corpus``.
    """
    trees = select_texts(docs).select(
        "doc_id", build_merkle_tree(F.col("text")).alias("tree")
    )
    return trees.withColumn("fingerprint", F.col("tree.digest"))


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose digest appears in only one version of their document."""
    return (
        nodes.groupBy("doc_id", "node.digest")
        .agg(F.collect_list(F.struct("change", "section", "node")).alias("alike"))
        .filter(F.size(F.array_distinct("alike.change")) == 1)
        .select("doc_id", F.inline("alike"))
    )


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs ``removed`` or ``added`` between two ``fingerprint_documents`` results.

    Each row has ``doc_id``, ``change``, and the zero-based ``section`` and ``paragraph`` indices in
    the version that contains the paragraph. Only differing roots and sections are expanded. Moved
    paragraphs are not reported, and a document present in only one version is reported in full.
    """
    versions = before.select("doc_id", F.col("tree").alias("removed")).join(
        after.select("doc_id", F.col("tree").alias("added")), "doc_id", "full"
    )
    changed = versions.filter("removed.digest IS DISTINCT FROM added.digest")
    sections = changed.unpivot("doc_id", ["removed", "added"], "change", "tree").select(
        "doc_id", "change", F.posexplode("tree.sections").alias("section", "node")
    )
    paragraphs = _find_unmatched_nodes(sections).withColumn(
        "node", F.explode("node.paragraphs")
    )
    return _find_unmatched_nodes(paragraphs).select(
        "doc_id",
        "change",
        "section",
        F.col("node.number").alias("paragraph"),
        "node.n_chars",
    )
