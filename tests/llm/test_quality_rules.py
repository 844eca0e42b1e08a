"""Tests for per-document quality metrics and per-host boilerplate removal."""

import random

import duckdb
import pytest

from stampcard.llm import jobs
from stampcard.llm.duckdb_sql import QUALITY_VERDICTS
from stampcard.llm.quality_rules import QualityThresholds, evaluate_quality
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import generate_text
from tests.support import create_df

PAGE_SCHEMA = "doc_id bigint, text string, source string"


def test_metrics_match_brute_force_on_edge_cases(odd_docs, odd):
    actual = sorted(row[:7] for row in evaluate_quality(odd_docs).collect())
    assert actual == [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in odd.items()
    ]


def test_sample_matches_brute_force_and_keeps_clean_documents(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    results = sorted(evaluate_quality(docs_df).collect())
    texts = sorted(docs_df.select("doc_id", "text").collect())
    assert [row[:7] for row in results] == [
        (n, *compute_quality_metrics(text)) for n, text in texts
    ]
    assert sum(row.kept for row in results) > 0.98 * sum(
        not row.base_failed for row in results
    )


def test_quality_results_match_duckdb_on_sample(spark, sample):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = connection.sql(QUALITY_VERDICTS)
        columns = expected.columns
        rows = expected.fetchall()
    actual_df = jobs.quality_verdicts(spark, sample)
    assert (actual_df.columns, sorted(actual_df.collect())) == (columns, sorted(rows))
    assert any(removed_lines for *_, removed_lines in rows)


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(spark):
    rng = random.Random(10)
    footer = generate_text(rng, 30)
    bodies = [generate_text(rng, 25) for _ in range(9)]
    rows = [
        (0, f"{bodies[0]}\n{footer} 2019", "busy"),
        (1, f" {footer.upper()}\t7 \n{bodies[1]}", "busy"),
        (2, f"too little of its own\n{footer}  12", "busy"),
        (3, f"{bodies[3]}\n{footer} 1", "quiet"),
        (4, f"{footer} 1\n{generate_text(rng, 200)}\n{footer} 2", "quiet"),
        *((n, f"{bodies[n]}\nhome", None) for n in (5, 6, 7)),
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA)
    results = sorted(
        evaluate_quality(pages_df, limits=QualityThresholds(max_line_docs=2)).collect()
    )
    assert [row.removed_lines for row in results] == [
        [1],
        [0],
        [1],
        [],
        [],
        [1],
        [1],
        [1],
    ]
    assert [row.doc_id for row in results if not row.kept] == [2]
    assert not results[2].base_failed
    assert (results[1].text, results[1].n_kept_words) == (bodies[1], 25)


def test_boilerplate_threshold_scales_with_host_document_count(spark):
    rows = [
        (n, "common" if n < 30 else "rare" if n < 40 else "", "site")
        for n in range(100)
    ]
    result_df = evaluate_quality(
        create_df(spark, rows, PAGE_SCHEMA),
        limits=QualityThresholds(max_line_share=0.1),
    )
    assert sorted(
        row.doc_id for row in result_df.collect() if row.removed_lines
    ) == list(range(30))


@pytest.mark.parametrize("unrelated", [0, 50_000])
def test_unrelated_documents_on_same_host_do_not_affect_results(
    spark, tmp_path, unrelated
):
    footer = generate_text(random.Random(15), 30)
    boilerplate_df = create_df(
        spark, [(n, footer, "site") for n in range(20)], PAGE_SCHEMA
    )
    unrelated_df = spark.range(20, 20 + unrelated).selectExpr(
        "id", "translate(string(id), '0123456789', 'abcdefghij')", "'site'"
    )
    boilerplate_df.union(unrelated_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(n, False, [0]) for n in range(20)]
    stripped_docs = jobs.quality_verdicts(spark, str(tmp_path)).filter(
        "size(removed_lines) > 0"
    )
    assert (
        sorted(stripped_docs.select("doc_id", "kept", "removed_lines").collect())
        == expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        stripped_docs = connection.sql(QUALITY_VERDICTS).filter(
            "len(removed_lines) > 0"
        )
        assert (
            sorted(stripped_docs.select("doc_id, kept, removed_lines").fetchall())
            == expected
        )
