"""Tests for Merkle tree document fingerprints."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from stampcard.llm.fingerprints import (
    fingerprint_documents,
    tree_similarity,
    diff_paragraphs,
    build_merkle_tree,
)
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import create_df


def compute_root_hash(text: str) -> str:
    def hash_node(level: str, content: str) -> str:
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in text.split("\n"):
        sections[-1] += hash_node("paragraph", paragraph)
        if not paragraph or hash_node("paragraph", paragraph)[0] in "01":
            sections.append("")
    return hash_node(
        "document",
        "".join(hash_node("section", section) for section in sections if section),
    )


def test_root_hashes_match_brute_force_on_edge_cases(odd_docs, odd):
    actual = dict(
        fingerprint_documents(odd_docs).select("doc_id", "fingerprint").collect()
    )
    assert actual == {doc_id: compute_root_hash(text) for doc_id, text in odd.items()}
    assert len(set(actual.values())) == len(set(odd.values()))


def test_similarity_weights_paragraphs_by_length(spark):
    pairs = [
        ("same", "same"),
        (None, ""),
        ("one", "two"),
        ("kept text\nold", "kept text\nnewer"),
    ]
    pairs_df = create_df(spark, pairs, "a string, b string")
    actual = pairs_df.select(
        tree_similarity(build_merkle_tree(F.col("a")), build_merkle_tree(F.col("b")))
    ).collect()
    assert [value for (value,) in actual] == [1.0, 1.0, 0.0, 10 / 20]


def test_diff_locates_edits_and_other_section_hashes_are_unchanged(spark):
    rng = random.Random(9)
    old = [generate_text(rng, 8) for _ in range(200)]
    new = [*old[:20], "inserted", *old[20:150], "reworded", *old[151:]]
    before_df, after_df = (
        fingerprint_documents(create_documents_df(spark, texts))
        for texts in (
            [(1, "\n".join(old)), (2, "same"), (3, "gone")],
            [(1, "\n".join(new)), (2, "same"), (4, "new")],
        )
    )
    diff_df = diff_paragraphs(before_df, after_df).select(
        "doc_id", "change", "paragraph"
    )
    assert sorted(diff_df.collect()) == [
        (1, "added", 20),
        (1, "added", 151),
        (1, "removed", 150),
        (3, "removed", 0),
        (4, "added", 0),
    ]
    trees = (df.filter("doc_id = 1").first().tree for df in (before_df, after_df))
    old_digests, new_digests = (
        {section.digest for section in tree.sections} for tree in trees
    )
    assert len(old_digests) > 15
    assert len(old_digests - new_digests) <= 3
