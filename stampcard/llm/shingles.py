"""Word shingling, document frequency estimation and prefix filtering under global orderings."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from stampcard.llm.buffers import split_batches, lengths_to_offsets
from stampcard.llm.corpus import WORD_PATTERN

BATCH_BYTES = 2 << 20
COUNTER_SLICES = 64
LEVEL_BITS = 6

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles of the ASCII-lowercased text.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words = re.findall(WORD_PATTERN.encode(), text.lower())
    shifted = (words[start:] for start in range(min(width, len(words))))
    return set(zip(*shifted, strict=False))


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's shingles (see ``extract_shingles``)."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    # Zero-pad each text so that one shorter than ``width`` still forms a complete shingle.
    word_hashes = np.insert(
        vocab_hashes[encoded.indices.to_numpy()[is_word]], offsets[1:].repeat(width), 0
    )
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for shift in range(width):
        shingles = (
            shingles + word_hashes[shift : shift + len(shingles)]
        ) * HASH_MULTIPLIER
        shingles ^= shingles >> 32
    n_words = np.diff(offsets)
    starts = offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        sorted_distinct(shingles[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def estimate_frequency_levels(
    docs: DataFrame, width: int, counter_bits: int
) -> np.ndarray:
    """Estimate each shingle's log document frequency, indexed by the low bits of its hash.

    All documents are counted into a fixed-size table. Background noise from hash collisions is
    subtracted so that rare shingles are at level 0.
    """
    n_counters = 1 << counter_bits

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.uint32)
        for batch in split_batches(batches, BATCH_BYTES):
            hashes = np.concatenate(hash_shingles(batch["text"], width))
            np.add.at(counts, hashes.view(np.int64) & (n_counters - 1), np.uint32(1))
        compressed = [
            zstandard.compress(part.tobytes(), 1)
            for part in np.split(counts, COUNTER_SLICES)
        ]
        yield pa.record_batch({"part": np.arange(COUNTER_SLICES), "values": compressed})

    def compute_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            counts = np.frombuffer(zstandard.decompress(row["values"]), np.uint32)
            totals[row["part"]] = totals.get(row["part"], 0) + counts.astype(np.int64)
        for slice_id, counts in totals.items():
            noise_floor = np.median(counts)
            levels = np.ceil(
                np.log2(np.maximum(counts - noise_floor - 3 * np.sqrt(noise_floor), 1))
            )
            yield pa.record_batch(
                {"part": [slice_id], "values": [levels.astype(np.uint8).tobytes()]}
            )

    schema = "part long, values binary"
    slices = (
        docs.mapInArrow(count_shingles, schema)
        .repartition("part")
        .mapInArrow(compute_levels, schema)
        .collect()
    )
    return np.frombuffer(b"".join(levels for _, levels in sorted(slices)), np.uint8)


def select_prefix(
    shingles: np.ndarray, levels: np.ndarray, ordering: int, percent: int
) -> np.ndarray:
    """Return the shingle prefix under a global ordering, long enough to overlap any similar set.

    Even orderings put rare shingles first, each breaking ties differently. Odd ones are random.
    """
    ranks = shingles * np.uint64(pow(int(HASH_MULTIPLIER), ordering, 2**64)) >> (
        LEVEL_BITS + 1
    )
    if ordering % 2 == 0:
        ranks |= levels[shingles & (len(levels) - 1)].astype(np.uint64) << (
            63 - LEVEL_BITS
        )
    return np.sort(ranks)[: len(shingles) * (100 - percent) // 100 + 1].astype(np.int64)


def build_parity_bitmap(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words in which each shingle flips one bit."""
    flips = np.bincount(
        (shingles % (64 * n_words)).astype(np.intp), minlength=64 * n_words
    )
    return np.packbits(flips & 1).view(np.int64)
