"""Tests for multikey quicksort and exact substring deduplication."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stampcard.llm.buffers import get_bytes_and_offsets
from stampcard.llm.multikey_sort import PADDING, sort_strings
from stampcard.llm.suffix_dedup import remove_repeated_spans, build_repeated_span_report
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import create_documents_df, generate_text

BYTE_STRINGS = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"abcdefg"]), max_size=6
).map(b"".join)


def report(docs_df, *options) -> list[tuple]:
    return sorted(
        build_repeated_span_report(docs_df, *options)
        .withColumn("spans", F.size("spans"))
        .collect()
    )


@given(st.lists(BYTE_STRINGS, max_size=40))
def test_sort_is_stable_and_flags_first_occurrences(strings):
    data, offsets = get_bytes_and_offsets(pa.array(strings, pa.binary()))
    sorted_indices, is_first_occurrence = sort_strings(
        np.append(data, PADDING), offsets[:-1], np.diff(offsets)
    )
    assert sorted_indices.tolist() == sorted(
        range(len(strings)), key=strings.__getitem__
    )
    assert is_first_occurrence.tolist() == [
        strings.index(strings[n]) == n for n in sorted_indices
    ]


@pytest.mark.parametrize(
    ("width", "bucket_suffixes"), [(100, 1 << 20), (100, 300), (9, 500)]
)
def test_span_dedup_matches_brute_force_on_edge_cases(
    odd_docs, odd, width, bucket_suffixes
):
    assert report(odd_docs, width, bucket_suffixes) == remove_duplicate_spans(
        odd, width
    )


def test_finds_matching_suffixes_across_bucket_boundaries(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 40)[:104]
    texts = {
        n: f"{generate_text(rng, 4)}{n}|{passage}|{n}{generate_text(rng, 4)}"
        for n in range(200)
    }
    assert report(
        create_documents_df(spark, texts.items(), 16), 100, 32
    ) == remove_duplicate_spans(texts, 100)


def test_ignores_matches_below_min_length_or_spanning_document_boundaries(spark):
    text = generate_text(random.Random(4), 60)
    texts = {
        1: text,
        2: f"#{text[:99]}#",
        3: text[:60],
        4: text[60:120],
        5: f"%{text[:100]}%",
    }
    assert [row[2] for row in report(create_documents_df(spark, texts.items(), 1))] == [
        0,
        0,
        0,
        0,
        100,
    ]


def test_span_dedup_matches_brute_force_on_sample(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    texts = dict(docs_df.select("doc_id", "text").collect())
    assert report(docs_df, 100, 1 << 16) == remove_duplicate_spans(texts, 100)


def test_span_dedup_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(random.Random(5), 40)
    # In UTF-8, é and ĩ end in the same byte, and é and è start with the same byte.
    texts = {1: f"é{passage}é", 2: f"one ĩ{passage}è two", 3: f"{passage}\n", 4: None}
    deduped_df = remove_repeated_spans(
        create_documents_df(spark, texts.items())
    ).select("doc_id", "text", "n_chars")
    unchanged_row = 1, texts[1], len(texts[1])
    assert sorted(deduped_df.collect()) == [
        unchanged_row,
        (2, "one  two", 8),
        (4, None, 0),
    ]
