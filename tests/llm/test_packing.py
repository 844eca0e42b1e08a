"""Tests for the cutting-stock solver and the sequence packing built on it."""

import random
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from stampcard.llm import jobs
from stampcard.llm.cutting_stock import (
    MAX_GAP_BINS,
    find_best_patterns,
    plan_bins,
    solve_lp_relaxation,
)
from stampcard.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from tests.llm.corpora import WORD_TOKENIZER_FILE


def test_pricing_finds_highest_value_pattern():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.27, -0.2, 0.55])
    feasible_patterns = [
        counts for counts in product(range(7), repeat=4) if sizes @ counts <= 20
    ]
    best_patterns = find_best_patterns(sizes, prices, 20)
    assert (best_patterns @ sizes <= 20).all()
    for size_index in range(4):
        max_value = max(
            prices @ counts for counts in feasible_patterns if counts[size_index]
        )
        assert best_patterns[size_index] @ prices == pytest.approx(max_value)


def test_column_generation_improves_on_greedy_solution():
    # First-fit decreasing needs 11 bins for every 9 in the optimal solution.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert sum(bin_count for _, bin_count in plan_bins(histogram, 100)) == 9000


def test_lp_relaxation_reaches_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, bin_counts = solve_lp_relaxation(sizes, demand, 100)
    assert bin_counts @ patterns == pytest.approx(demand, abs=1e-3)
    assert bin_counts.sum() == pytest.approx(452.25, abs=MAX_GAP_BINS)


@pytest.mark.parametrize("most", [3, 1000, 10**10])
def test_bin_plan_meets_demand_exactly_within_capacity(most):
    rng = random.Random(most)
    histogram = {size: rng.randint(1, most) for size in rng.sample(range(1, 129), 70)}
    packed_counts = Counter()
    for pattern, bin_count in plan_bins(histogram, 128):
        assert sum(size * item_count for size, item_count in pattern.items()) <= 128
        packed_counts.update(
            {size: item_count * bin_count for size, item_count in pattern.items()}
        )
    assert packed_counts == histogram


def test_sequences_contain_every_token_exactly_once(odd_docs, odd):
    assignments_df = assign_chunks_to_sequences(
        chunk_documents(odd_docs, WORD_TOKENIZER_FILE, 1, 301), 301, size_classes=64
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(assignments_df, 301, -1).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    ids_by_doc = {doc_id: [] for doc_id in odd}
    for chunk in assignments_df.orderBy("start").collect():
        ids = sequences[chunk.sequence_id].ids[
            chunk.offset : chunk.offset + chunk.length
        ]
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        ids_by_doc[chunk.doc_id] += ids
    encode = Tokenizer.from_file(WORD_TOKENIZER_FILE).encode
    assert ids_by_doc == {
        n: encode(text, add_special_tokens=False).ids + [1] for n, text in odd.items()
    }
    unpadded_lengths = [len(row.ids) - row.ids.count(-1) for row in sequences.values()]
    assert sum(unpadded_lengths) == sum(map(len, ids_by_doc.values()))
    for row, length in zip(sequences.values(), unpadded_lengths, strict=True):
        assert -1 not in row.ids[:length]
        assert len(row.ids) == (length if length.bit_count() == 1 else 301)


def test_equal_length_chunks_fill_sequences(spark):
    chunks_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "256L AS length"
    )
    sequence_lengths_df = (
        assign_chunks_to_sequences(chunks_df, 2048).groupBy("sequence_id").sum("length")
    )
    assert sorted(sequence_lengths_df.collect()) == [
        (sequence_id, 2048) for sequence_id in range(375)
    ]


def test_padding_is_under_one_percent_on_sample(spark, sample):
    chunks = (
        jobs.sequence_packing(spark, sample).orderBy("sequence_id", "offset").collect()
    )
    lengths = [
        sum(chunk.length for chunk in group)
        for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.99 * 2048 * len(lengths)
