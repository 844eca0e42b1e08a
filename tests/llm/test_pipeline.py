"""Integration tests for the pipeline stages, and empty-input tests for every job."""

import random

import pytest

import corpus_pipeline
from stampcard.llm import jobs
from stampcard.llm.workspace import stored
from tests.llm.corpora import create_documents_df, generate_text


@pytest.mark.parametrize(
    "job",
    [
        jobs.sequence_packing,
        jobs.bit_packed_tokens,
        jobs.repeated_passages,
        jobs.jaccard_groups,
        jobs.language_mixtures,
        jobs.fuzzy_line_dedup,
        jobs.sentence_piece_ids,
        jobs.quality_verdicts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, no_docs, job):
    result_df = job(spark, no_docs)
    assert result_df.collect() == []
    assert result_df.dtypes[0] == ("doc_id", "bigint")


def test_filter_stages_preserve_all_columns_on_edge_cases(spark, odd_docs):
    docs_df = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, odd_docs, ""))
        assert docs_df.dtypes == odd_docs.dtypes
        rows = docs_df.collect()
        assert len({row.doc_id for row in rows} - {None}) == len(rows) > 30
        assert {row[5:] for row in rows} == {tuple(docs_df.columns[5:])}
    packed_df = corpus_pipeline.packing(spark, docs_df, "")
    assert {row.doc_id for row in packed_df.collect()} == {row.doc_id for row in rows}


def test_each_stage_removes_its_target_defect_and_preserves_clean_documents(spark):
    rng = random.Random(18)
    clean_texts = {
        n: "\n".join(generate_text(rng, 70) for _ in range(3)) for n in range(20)
    }
    unique_text = generate_text(rng, 80)
    dirty_texts = {
        100: "12345 67890",
        101: clean_texts[1],
        102: clean_texts[2].replace("\n", " "),
        103: f"{unique_text} #{clean_texts[3][:350]}#",
    }
    docs_df = create_documents_df(spark, (clean_texts | dirty_texts).items())
    dirty_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, ""))
        remaining_texts = dict(docs_df.select("doc_id", "text").collect())
        dirty_ids_by_stage.append(sorted(remaining_texts.keys() - clean_texts.keys()))
    assert dirty_ids_by_stage == [[101, 102, 103], [102, 103], [103], [103]]
    assert remaining_texts == clean_texts | {103: f"{unique_text} ##"}
