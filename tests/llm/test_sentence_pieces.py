"""Tests that compare the streaming tokenizer with the sentencepiece library."""

import random
import struct
from itertools import cycle, islice
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from stampcard.llm.piece_model import SentencePieceModel
from stampcard.llm.sentence_pieces import decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_CHARACTERS,
    SENTENCEPIECE_MODEL_FILE,
    SYLLABLES,
    generate_text,
)

MODEL_BYTES = Path(SENTENCEPIECE_MODEL_FILE).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_BYTES)


def generate_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(15)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARACTERS, k=rng.randrange(40)))
        for _ in range(count)
    ]
    texts += [generate_text(rng, 30, lang) for lang in list(SYLLABLES) * 20]
    return texts + [f"a{character * n}b" for character in " a=." for n in range(70)]


def test_bpe_encoding_matches_reference():
    model = SentencePieceModel(MODEL_BYTES)
    for text in generate_fuzz_texts(1500):
        assert model.encode(model.normalize(text)) == REFERENCE_PROCESSOR.encode(text)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model containing <unk> and the given pieces with synthetic scores."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        message = bytes([0x0A, len(text.encode())]) + text.encode() + fields
        return bytes([0x0A, len(message)]) + message

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, 1) for entry in scores.items()
    )


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = random.Random(16)
    pieces = [
        *map(REFERENCE_PROCESSOR.id_to_piece, range(260, 3000)),
        *"▁abcdefghilnorstu",
    ]
    model_proto = build_unigram_model({piece: -rng.uniform(2, 12) for piece in pieces})
    model = SentencePieceModel(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text in (generate_text(rng, 10, lang) for lang in list(SYLLABLES) * 100):
        actual = model.encode(model.normalize(text))
        expected = reference.encode(text)
        # Permutations of the same pieces have equal scores, so rounding error breaks the tie.
        assert sorted(actual) == sorted(expected)
        assert reference.decode(actual) == reference.decode(expected)


def test_segment_streams_pieces_from_unbounded_input():
    model = SentencePieceModel(MODEL_BYTES)
    first_pieces = list(islice(model.segment(cycle("international")), 500))
    assert first_pieces == list(model.segment("international" * 500))[:500]


def test_encode_and_decode_match_reference_on_edge_cases(odd_docs, odd):
    encoded_df = encode_documents(odd_docs, SENTENCEPIECE_MODEL_FILE)
    expected_ids = {
        doc_id: REFERENCE_PROCESSOR.encode(text) for doc_id, text in odd.items()
    }
    assert sorted(encoded_df.collect()) == [
        (n, expected_ids[n], "▁" not in text) for n, text in odd.items()
    ]
    decoded = dict(decode_documents(encoded_df, SENTENCEPIECE_MODEL_FILE).collect())
    assert decoded == {
        doc_id: REFERENCE_PROCESSOR.decode(ids) for doc_id, ids in expected_ids.items()
    }


@pytest.mark.parametrize(
    ("ids", "text"),
    [
        (None, ""),
        ([], ""),
        ([1, 264, 2], "a"),
        ([264, 0, None, 10**6], "a ⁇  ⁇  ⁇ "),
        ([258], "�"),
    ],
)
def test_decode_handles_null_empty_special_and_invalid_ids(spark, ids, text):
    encoded_df = spark.createDataFrame(
        [(None, ids)], "doc_id long, ids array<int>"
    ).coalesce(1)
    assert decode_documents(encoded_df, SENTENCEPIECE_MODEL_FILE).collect() == [
        (None, text)
    ]
