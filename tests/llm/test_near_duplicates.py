"""Tests for union-find, bucket clustering, and document- and line-level fuzzy deduplication."""

import random
import re
from collections import Counter
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import functions as F

from stampcard.llm import bucket_links, jobs
from stampcard.llm.duckdb_sql import JACCARD_GROUPS
from stampcard.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from stampcard.llm.line_dedup import (
    find_duplicate_lines,
    build_line_dedup_report,
    remove_duplicate_lines,
)
from stampcard.llm.line_sketches_numpy import NUMPY_BACKEND
from stampcard.llm.line_sketches_sql import (
    SQL_BACKEND,
    MAX_SEARCH_CHARS,
    _count_shared_shingles,
)
from stampcard.llm.lines import LineSimilarityConfig
from stampcard.llm.union_find import find_roots
from stampcard.llm.workspace import Workspace
from stampcard.session import temporary_settings
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, replace_random_words, generate_text
from tests.support import create_df

parametrize_sketching = pytest.mark.parametrize(
    "sketching", [SQL_BACKEND, NUMPY_BACKEND], ids=["sql", "numpy"]
)


def test_finds_roots_of_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, n) for n in range(100, 199)),
        (7, 7),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    with Workspace(spark) as workspace:
        actual = dict(
            find_roots(
                create_df(spark, edges * 2, "a bigint, b bigint"), workspace
            ).collect()
        )
    expected = brute_force.find_connected_components(range(400), edges)
    assert actual == {node: root for node, root in expected.items() if node != root}


def cluster_single_bucket(
    spark, bucket_size: int, match_condition: str
) -> tuple[dict, int]:
    """Cluster one bucket of the given size and return its roots and the number of pairs compared."""
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.where(match_condition)

    with Workspace(spark) as workspace:
        members_df = spark.range(bucket_size).selectExpr(
            "0 AS bucket", "named_struct('node', id) AS member"
        )
        zero_bitmap = F.array_repeat(F.lit(0), bucket_links.BITMAP_WORDS).alias(
            "bitmap"
        )
        profiles_df = members_df.select(
            "member.node", F.lit(9).alias("size"), zero_bitmap
        )
        roots_df = bucket_links.cluster_within_buckets(
            workspace.table(members_df), profiles_df, 80, verify_pairs, workspace
        )
        return dict(roots_df.collect()), sum(pair_counts)


def test_large_cluster_needs_one_comparison_per_member(spark):
    assert cluster_single_bucket(spark, 5000, "true") == (
        dict.fromkeys(range(1, 5000), 0),
        4999,
    )


def test_finds_edges_between_non_pivot_members(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "PIVOT_GROWTH", 8)
    roots, _ = cluster_single_bucket(spark, 41, "one % 2 = 1 AND other = one + 1")
    assert roots == {node: node - 1 for node in range(2, 41, 2)}


def test_size_filter_prunes_pairs_without_reading_bitmaps(spark):
    # The bitmaps are empty, so indexing into one would raise an error.
    nodes_df = create_df(spark, [(1, 79), (2, 100)], "node bigint, size bigint")
    with Workspace(spark) as workspace:
        profiles_df = workspace.table(
            nodes_df.withColumn("bitmap", F.array().cast("array<bigint>"))
        )
        members_df = workspace.table(
            nodes_df.selectExpr("0 AS bucket", "struct(node) AS member")
        )
        roots_df = bucket_links.cluster_within_buckets(
            members_df, profiles_df, 80, lambda pairs_df: pairs_df, workspace
        )
        assert roots_df.collect() == []


def test_two_member_buckets_resolve_after_one_comparison(spark, monkeypatch):
    checked_buckets = set()
    original_unsettled = bucket_links._unsettled

    def spy_on_unsettled(labelled_df):
        checked_buckets.update(row.bucket for row in labelled_df.collect())
        return original_unsettled(labelled_df)

    monkeypatch.setattr(bucket_links, "_unsettled", spy_on_unsettled)
    nodes_df = spark.range(9).selectExpr(
        "least(id DIV 2, 3) AS bucket", "id AS node", "9 AS size"
    )
    profiles_df = nodes_df.withColumn(
        "bitmap", F.array_repeat(F.lit(0), bucket_links.BITMAP_WORDS)
    )
    with Workspace(spark) as workspace:
        members_df = workspace.table(
            nodes_df.selectExpr("bucket", "struct(node) AS member")
        )
        roots_df = bucket_links.cluster_within_buckets(
            members_df,
            profiles_df,
            80,
            lambda pairs_df: pairs_df.where("one IN (0, 7)"),
            workspace,
        )
        assert dict(roots_df.collect()) == {1: 0, 8: 7}
    assert checked_buckets == {3}


def assert_groups(docs_df, texts: dict[int, str], width: int, percent: int) -> None:
    shingle_sets = {
        doc_id: brute_force.build_word_shingles(text, width)
        for doc_id, text in texts.items()
    }
    roots = brute_force.find_jaccard_components(shingle_sets, percent)
    actual_df = cluster_near_duplicates(
        docs_df, SimilarityConfig(width, percent, counter_bits=16)
    )
    assert sorted(row[:3] for row in actual_df.collect()) == [
        (n, len(shingle_sets[n]), roots[n]) for n in shingle_sets
    ]


def test_clusters_match_brute_force_on_edge_cases(odd_docs, odd):
    assert_groups(odd_docs, odd, 4, 85)


def test_clusters_match_duckdb_on_sample(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(JACCARD_GROUPS).fetchall()
    assert sorted(jobs.jaccard_groups(spark, sample).collect()) == sorted(expected)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_clusters_match_brute_force_near_threshold(spark, width, percent):
    rng, texts = random.Random(width), []
    for _ in range(12):
        variants = [generate_text(rng, rng.randrange(45, 130))]
        while len(variants) < 25:
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    words = [f"w{n}" for n in range(99 + width)]
    texts += map(
        " ".join, (words, words[100 - percent :], words[: percent + width - 2])
    )
    rng.shuffle(texts)
    assert_groups(
        create_documents_df(spark, enumerate(texts)),
        dict(enumerate(texts)),
        width,
        percent,
    )


@parametrize_sketching
def test_line_dedup_matches_brute_force_on_edge_cases(odd_docs, odd, sketching):
    canonical_lines = brute_force.find_canonical_lines(odd, 7, 80)
    expected = []
    for doc_id, text in odd.items():
        lines = text.split("\n")
        removed = [
            line[1]
            for line, canonical in canonical_lines.items()
            if line[0] == doc_id and line != canonical
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        expected.append((doc_id, len(lines), len(removed), removed, deduped_text))
    assert (
        sorted(build_line_dedup_report(odd_docs, sketching=sketching).collect())
        == expected
    )


@parametrize_sketching
def test_finds_shared_buckets_within_and_across_partitions(spark, sketching):
    unique_key = "xxhash64(id)"
    cross_partition_key = "xxhash64(id % 600, 1)"
    local_key = "id DIV 2"
    hot_key = -(2**63) + 1
    buckets = F.expr(
        f"array({unique_key}, {cross_partition_key}, {local_key}, {hot_key})"
    ).alias("buckets")
    band_keys_df = spark.range(1000, numPartitions=3).select(buckets)
    bucket_sizes = Counter(
        bucket for row in band_keys_df.collect() for bucket in row.buckets
    )
    actual = [row.bucket for row in sketching.shared_buckets(band_keys_df).collect()]
    assert sorted(actual) == sorted(
        bucket for bucket, size in bucket_sizes.items() if size > 1
    )


@parametrize_sketching
def test_line_dedup_has_high_recall_and_no_false_positives_near_threshold(
    spark, sketching
):
    rng = random.Random(8)
    originals = [generate_text(rng, rng.randrange(14, 60)) for _ in range(600)]
    texts = {
        n: f"{line}\n{replace_random_words(rng, line, 2)}"
        for n, line in enumerate(originals)
    }
    canonical_lines = brute_force.find_canonical_lines(texts, 7, 80)
    expected = {
        (*line, *canonical)
        for line, canonical in canonical_lines.items()
        if line != canonical
    }
    docs_df = create_documents_df(spark, texts.items())
    actual = set(
        map(tuple, find_duplicate_lines(docs_df, sketching=sketching).collect())
    )
    assert 200 < len(expected) < 500
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)


def build_line_profiles(spark, lines: list[bytes], config: LineSimilarityConfig):
    hex_df = create_df(
        spark, enumerate(map(bytes.hex, lines)), "doc_id bigint, digits string"
    )
    lines_df = hex_df.selectExpr(
        "doc_id", "0 AS line_no", "string(unhex(digits)) AS line"
    )
    return SQL_BACKEND.profiles(lines_df, config)


def test_profiles_aggregate_shingles_with_whole_stage_codegen(spark, capsys):
    profiles_df = build_line_profiles(
        spark, [b"abcdefgabcdefg"], LineSimilarityConfig()
    )
    assert [row.size for row in profiles_df.collect()] == [7]
    profiles_df.explain()
    assert re.search(r"\*\(\d+\) Generate explode", capsys.readouterr().out)


def test_profiles_flip_one_bit_per_distinct_shingle_without_interpreted_lambdas(
    spark, capsys
):
    text = generate_text(random.Random(11), 900)
    texts = [
        *(text[:n] for n in (1, 7, 37, 38, 39, 70, 71, 3000)),
        text[:50] * 3,
        "é😀字" * 30,
    ]
    shingle_sets = [
        {line[n : n + 7] for n in range(max(len(line) - 6, 1))} for line in texts
    ]
    shingle_rows = [
        (n, shingle) for n, shingles in enumerate(shingle_sets) for shingle in shingles
    ]
    shingles_df = create_df(spark, shingle_rows, "n bigint, shingle string")
    expected = [0] * len(texts)
    for n, shingle_hash in shingles_df.select(
        "n", F.xxhash64(F.encode("shingle", "UTF-32"))
    ).collect():
        expected[n] ^= 1 << shingle_hash % (64 * bucket_links.BITMAP_WORDS)
    profiles_df = build_line_profiles(
        spark, list(map(str.encode, texts)), LineSimilarityConfig()
    )
    actual = sorted(profiles_df.collect())
    bitmaps = [
        sum(word % 2**64 << 64 * n for n, word in enumerate(row.bitmap))
        for row in actual
    ]
    assert [row.size for row in actual] == list(map(len, shingle_sets))
    assert bitmaps == expected
    profiles_df.explain()
    assert "lambdafunction" not in capsys.readouterr().out


@pytest.mark.parametrize("width", [1, 7])
def test_shared_shingle_counts_are_exact_across_line_lengths(spark, width):
    rng = random.Random(10)
    config = LineSimilarityConfig(shingle_chars=width)
    text = generate_text(rng, 900)
    lengths = [1, 6, 7, 8, 22, 23, 24, 300, MAX_SEARCH_CHARS, MAX_SEARCH_CHARS + 1]
    texts = [
        source[:n]
        for source in (text, replace_random_words(rng, text, 60))
        for n in lengths
    ]
    texts += [
        "ab" * 40,
        text[:50] * 3,
        text[150:300] + text[:150],
        "\ufeffé😀字" * 9,
        "é😀字" * 9,
    ]
    # The invalid UTF-8 is synthetic test data.
    lines = [
        *map(str.encode, texts),
        b"broken \xff text",
        "broken \ufffd text".encode(),
    ]
    decoded = [line.decode(errors="replace") for line in lines]
    shingle_sets = [
        {line[n : n + width] for n in range(max(len(line) - width, 0) + 1)}
        for line in decoded
    ]
    with Workspace(spark) as workspace:
        profiles_df = workspace.table(build_line_profiles(spark, lines, config))
        left_df, right_df = (
            profiles_df.select(F.struct("*").alias(side)) for side in "ab"
        )
        pairs_df = left_df.crossJoin(right_df)
        actual_df = pairs_df.select(
            "a.node.doc_id", "b.node.doc_id", _count_shared_shingles(config)
        )
        assert sorted(actual_df.collect()) == [
            (m, n, len(left & right))
            for m, left in enumerate(shingle_sets)
            for n, right in enumerate(shingle_sets)
        ]


def test_line_dedup_job_uses_no_python_udfs(spark, tmp_path, monkeypatch, capsys):
    line = generate_text(random.Random(9), 40)
    docs_df = create_documents_df(spark, [(1, line), (2, f"{line}!\nthe end")])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    materialize = Workspace.table

    def explain_and_materialize(workspace, df):
        df.explain()
        return materialize(workspace, df)

    monkeypatch.setattr(Workspace, "table", explain_and_materialize)
    report_df = jobs.fuzzy_line_dedup(spark, str(tmp_path))
    report_df.explain()
    plans = capsys.readouterr().out
    assert [
        operator
        for operator in ("InArrow", "InPandas", "EvalPython")
        if operator in plans
    ] == []
    assert sorted(report_df.select("doc_id", "text").collect()) == [
        (1, line),
        (2, "the end"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_band_keys_plan_avoids_text_sort_and_signature_shuffle(
    spark, capsys, broadcast_limit
):
    def compute_and_explain_band_keys(docs_df, config):
        band_keys_df = SQL_BACKEND.band_keys(docs_df, config)
        band_keys_df.explain()
        return band_keys_df

    docs_df = create_documents_df(
        spark, [(1, "menu\nfirst story"), (2, "second tale\nmenu")]
    )
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual_df = find_duplicate_lines(
            docs_df,
            sketching=replace(SQL_BACKEND, band_keys=compute_and_explain_band_keys),
        )
    assert actual_df.collect() == [(2, 1, 1, 0)]
    assert not re.search(
        r"Sort |hashpartitioning\([^)]*line_no", capsys.readouterr().out
    )


def test_line_dedup_keeps_blank_lines_and_drops_emptied_documents(spark):
    texts = {
        1: "menu\n\nfirst story",
        2: "menu\n\nsecond tale\nmenu",
        3: "first story\n",
        4: None,
    }
    deduped_df = remove_duplicate_lines(create_documents_df(spark, texts.items()))
    assert sorted(deduped_df.select("doc_id", "text", "n_chars").collect()) == [
        (1, texts[1], 17),
        (2, "\nsecond tale", 12),
        (4, None, 0),
    ]
