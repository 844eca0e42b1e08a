"""Tests for per-word tokenization, bit packing, and reading and writing token shards."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from stampcard.llm import tokenizing
from stampcard.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    get_bit_width,
    pack,
    unpack,
)
from stampcard.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    BYTE_TOKENIZER_FILE,
    EDGE_CASE_CHARACTERS,
    WORD_TOKENIZER_FILE,
)


def build_prefix_space_tokenizer() -> Tokenizer:
    """Build a tokenizer that adds a prefix space, so words cannot be encoded independently."""
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_FILE)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer


@pytest.mark.parametrize("path", [BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE, None])
def test_per_word_encoding_matches_reference(path, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(path) if path else build_prefix_space_tokenizer()
    encoder = tokenizing.library_encoder(tokenizer.to_str().encode())
    rng = random.Random(2)
    fragments = [*EDGE_CASE_CHARACTERS, "<|endoftext|>"]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)
        ]
        ids, offsets = encoder.encode(pa.array(texts), end_id=2)
        encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
        expected = [encoding.ids + [2] for encoding in encodings]
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_bit_width_is_minimal_for_vocab_size():
    expected_widths = {1: 1, 2: 1, 3: 2, 32000: 15, 50257: 16, 65536: 16, 65537: 17}
    assert {
        vocab_size: get_bit_width(vocab_size) for vocab_size in expected_widths
    } == expected_widths


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_is_lsb_first_and_round_trips_at_every_width(bits):
    ids = np.append(np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1)
    packed = pack(ids.astype("<u4"), bits)
    expected_value = sum(int(token_id) << bits * n for n, token_id in enumerate(ids))
    assert int.from_bytes(packed, "little") == expected_value
    assert len(packed) == 3 * bits
    assert unpack(packed, bits)[:21].tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8], "<u4"), 3)


def test_shard_supports_random_access_by_range_and_doc_id():
    ids = np.random.default_rng(0).integers(2**15, size=20_001, dtype="<u4")
    stream = io.BytesIO()
    writer = ShardWriter(stream, 15)
    writer.add(np.array([-4, 7]), np.array([1, 8999]), ids[:9000])
    writer.add(np.array([9]), np.array([11_001]), ids[9000:])
    assert writer.finish() == (-4, 9)
    assert stream.tell() < len(ids) * 15 / 8 + 200
    reader = ShardReader(stream)
    for start, stop in [
        (0, 0),
        (0, 20_001),
        (4095, 4097),
        (4096, 8192),
        (20_000, 20_001),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(7).tolist() == ids[1:9000].tolist()
    with pytest.raises(KeyError):
        reader.document(8)
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(io.BytesIO(stream.getvalue()[:-1]))


def test_corpus_round_trips_in_order_and_ignores_orphaned_shard(
    spark, odd_docs, odd, tmp_path
):
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        odd_docs, str(output_dir), BYTE_TOKENIZER_FILE, end_id=2, shard_tokens=2000
    )
    assert manifest_df.count() > 2
    (output_dir / "shards" / "left-by-a-lost-task.bin").write_bytes(b"half a shard")
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_FILE)
    token_offset = 0
    expected = []
    for doc_id, text in odd.items():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4"
        )
        expected.append((doc_id, token_offset, len(ids), ids.tobytes()))
        token_offset += len(ids)
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected
