"""Encode and decode documents with a SentencePiece model."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stampcard.llm.buffers import (
    split_batches,
    get_bytes_and_offsets,
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from stampcard.llm.corpus import select_texts
from stampcard.llm.piece_model import SentencePieceModel
from stampcard.llm.tokenizing import (
    BATCH_BYTES,
    CachingWordEncoder,
    flatten_ids,
    broadcast_cached_loader,
    has_no_word_splits,
)

IDS_PER_DECODE = 1 << 18


class PieceCodec:
    """Converts between Arrow arrays of text and Arrow arrays of token ids."""

    def __init__(self, content: bytes):
        model = self._model = SentencePieceModel(content)
        self._spellings = pa.array(model.spellings, pa.large_binary())
        self._encoder = CachingWordEncoder(
            lambda words: flatten_ids([model.encode(word.decode()) for word in words]),
            splits_words=has_no_word_splits(list(model.ids))
            and model.ids.keys() >= set(" .,"),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        ids, offsets = self._encoder.encode(pa.array(normalized, pa.string()))
        return build_list_array(ids.view(np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        dummy_prefix = b" " if self._model.adds_space else b""
        decoded = []
        for row_slice in slice_by_size(lengths, IDS_PER_DECODE):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unknown_id
            )
            data, offsets = get_bytes_and_offsets(self._spellings.take(ids))
            for text in np.split(
                data, offsets[lengths_to_offsets(lengths[row_slice])[1:-1]]
            ):
                decoded.append(
                    text.tobytes().removeprefix(dummy_prefix).decode(errors="replace")
                )
        return pa.array(decoded, pa.string())


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each document as token ``ids`` and flag whether it round-trips (``lossless``).

    Null or empty text yields no ids. See ``corpus`` for the handling of null and duplicate document
    ids, extra columns and empty tables.
    """
    get_codec = broadcast_cached_loader(docs.sparkSession, model_path, PieceCodec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            ids = get_codec().encode(batch["text"])
            lossless = pc.equal(get_codec().decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "lossless": lossless}
            )

    sanitized = select_texts(docs).selectExpr("doc_id", "make_valid_utf8(text) AS text")
    return sanitized.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string, and control ids produce no text. Null and
    out-of-vocabulary ids decode as the unknown piece. Invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = broadcast_cached_loader(encoded.sparkSession, model_path, PieceCodec)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    token_ids = encoded.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return token_ids.mapInArrow(decode_batches, "doc_id long, text string")
