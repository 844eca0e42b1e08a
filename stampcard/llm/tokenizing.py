"""Tokenize text columns, encoding each distinct word only once.

Common tokenizers never merge a word with the space or punctuation that follows it. A text's token
ids are therefore the concatenated ids of its words, most of which can be served from a cache.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stampcard.llm.buffers import (
    build_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_bytes,
)

Built = TypeVar("Built")
Encoded = tuple[np.ndarray, np.ndarray]

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 8 << 20
BYTES_PER_CALL = 8 << 10
WORDS_PER_GROUP = 32
REMEMBERED_BYTES = 32 << 20

# This cannot occur inside a word, because the text would be split before the space.
WORD_SEPARATOR = "\x7f "

# Words can be encoded separately if these pre-tokenize the same individually and concatenated.
PROBE_WORDS = ("It's", " of", " the", ",", " 12", " .", "  a\n b", ".c", ".\nD", " ")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_cached_loader(
    spark: SparkSession, path: str, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Broadcast a vocabulary file and return a loader that caches ``build(content)`` per worker."""
    state_bc = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load() -> Built:
        state = state_bc.value
        if "built" not in state:
            # Disable tokenizer threads by default, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["built"] = build(state["content"])
        return state["built"]

    return load


def flatten_ids(rows: list[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(
        [len(ids) for ids in rows]
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before a run of spaces, and between a lowercase letter and a
    period or comma. In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    is_boundary[spaces] = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev1 = data.take(punctuation - 1, mode="clip")
    is_boundary[punctuation] = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def has_no_word_splits(tokens: list[str]) -> bool:
    """Return True if none of the non-empty ``tokens`` would be split into multiple words."""
    data, offsets = get_bytes_and_offsets(pa.array(tokens, pa.string()))
    return len(_word_offsets(data, offsets)) == len(offsets)


class CachingWordEncoder:
    """Encodes texts with ``encode_words``, keeping its results in a size-limited cache.

    ``encode_words`` returns a flat array of token ids and the offsets of the words in it.
    """

    def __init__(
        self, encode_words: Callable[[list[bytes]], Encoded], splits_words: bool
    ):
        self._encode_words = encode_words
        self._splits_words = splits_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if set."""
        data, text_offsets = get_bytes_and_offsets(texts)
        bounds = (
            _word_offsets(data, text_offsets) if self._splits_words else text_offsets
        )
        id_bytes, word_offsets = get_bytes_and_offsets(
            self._look_up(build_binary_array(data, bounds))
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            word_offsets[np.searchsorted(bounds, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Evict the second half: words are cached in first-seen order, so common ones come first.
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        new_ids = [
            build_binary_array(
                *self._encode_words(new_words[chunk].to_numpy(False).tolist())
            )
            for chunk in slice_by_bytes(new_words, BYTES_PER_CALL)
        ]
        self._words, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])


def _splits_words(tokenizer: Tokenizer) -> bool:
    def pre_tokenize(text: str) -> list[str]:
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content.lower() for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or not has_no_word_splits(added_tokens):
        return False
    return pre_tokenize("".join(PROBE_WORDS)) == [
        part for word in PROBE_WORDS for part in pre_tokenize(word)
    ]


def library_encoder(definition: bytes) -> CachingWordEncoder:
    """Build an encoder matching a tokenizer file's ``encode(text, add_special_tokens=False)``."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_each(parts: list[bytes]) -> Encoded:
        strings = [part.decode(errors="replace") for part in parts]
        rows = [
            row.ids
            for row in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        return flatten_ids(rows)

    def encode_grouped(words: list[bytes]) -> Encoded:
        groups = (
            words[i : i + WORDS_PER_GROUP]
            for i in range(0, len(words), WORDS_PER_GROUP)
        )
        ids, _ = encode_each(
            [WORD_SEPARATOR.encode().join([*group, b""]) for group in groups]
        )
        ends = np.flatnonzero(ids == tokenizer.token_to_id(WORD_SEPARATOR))
        return np.delete(ids, ends), np.append(0, ends - np.arange(len(words)))

    if not _splits_words(tokenizer):
        return CachingWordEncoder(encode_each, splits_words=False)
    tokenizer.add_special_tokens([WORD_SEPARATOR])
    return CachingWordEncoder(encode_grouped, splits_words=True)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], CachingWordEncoder]:
    return broadcast_cached_loader(spark, tokenizer_path, library_encoder)
