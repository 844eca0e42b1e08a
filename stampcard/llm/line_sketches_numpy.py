"""MinHash signatures and exact Jaccard verification of lines, vectorised over Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stampcard.llm.bucket_links import BITMAP_WORDS
from stampcard.llm.buffers import (
    build_binary_array,
    split_batches,
    get_bytes_and_offsets,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stampcard.llm.lines import LINE_KEY, LineSimilarityConfig, SketchBackend
from stampcard.llm.shingles import HASH_MULTIPLIER, build_parity_bitmap, sorted_distinct

# Small enough that a batch's hashes stay in the CPU cache across all MinHash permutations.
BATCH_BYTES = 1 << 17
KEYS_PER_SORT = 1 << 22


def _hash_shingles(
    lines: pa.Array, width: int, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and per-line offsets. Each line must have at least one shingle."""
    utf32 = str(get_bytes_and_offsets(lines)[0], "utf-8").encode("utf-32-le")
    chars = np.frombuffer(utf32, "<u4")
    lengths = pc.utf8_length(lines).to_numpy()
    multiplier = HASH_MULTIPLIER.astype(dtype)
    half_bits = 4 * np.dtype(dtype).itemsize
    hashes = np.zeros(len(chars), dtype)
    for shift in range(width):
        hashes[: len(chars) - shift] += chars[shift:]
        hashes *= multiplier
        hashes ^= hashes >> half_bits
    partial_indices = concat_ranges(
        lengths_to_offsets(lengths)[1:] - width + 1, np.full(len(lines), width - 1)
    )
    return np.delete(hashes, partial_indices), lengths_to_offsets(lengths - width + 1)


def _compute_lsh_buckets(
    lines: pa.Array, width: int, multipliers: np.ndarray
) -> pa.Array:
    """Return each line's LSH bucket per band. Multiplying by an odd number permutes the hashes."""
    hashes, offsets = _hash_shingles(lines, width, np.uint32)
    permuted = np.empty_like(hashes)
    n_bands = len(multipliers)
    signatures = np.empty((*multipliers.shape, len(lines)), np.uint32)
    for index, multiplier in np.ndenumerate(multipliers):
        np.multiply(hashes, multiplier, out=permuted)
        np.minimum.reduceat(permuted, offsets[:-1], out=signatures[index])
    keys = np.arange(n_bands, dtype=np.uint64)[:, None] << 32
    for row in signatures.swapaxes(0, 1):
        keys = (keys + row) * HASH_MULTIPLIER
        keys ^= keys >> 32
    return build_list_array(
        keys.T.ravel().view(np.int64), n_bands * np.arange(len(lines) + 1)
    )


def _compute_band_keys(docs: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Compute LSH buckets, skipping lines shorter than a shingle, which only match exact copies."""
    width = similarity.shingle_chars
    shape = (similarity.bands, similarity.rows)
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32) | 1
    )

    def compute_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            excluded = batch["line_numbers"]
            lines = doc_lines.values
            doc_offsets = doc_lines.offsets.to_numpy()
            is_blank = pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)
            is_eligible = (pc.utf8_length(lines).to_numpy() >= width) & ~is_blank
            base_offsets = np.repeat(
                doc_offsets[:-1], excluded.value_lengths().fill_null(0).to_numpy()
            )
            is_eligible[base_offsets + excluded.flatten().to_numpy()] = False
            if not is_eligible.any():
                continue
            line_indices = np.flatnonzero(is_eligible)
            doc_indices = np.searchsorted(doc_offsets, line_indices, "right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "line_no": (line_indices - doc_offsets[doc_indices]).astype(
                        np.int32
                    ),
                    "buckets": _compute_lsh_buckets(
                        lines.take(line_indices), width, multipliers
                    ),
                }
            )

    sanitized = docs.selectExpr(
        "doc_id", "make_valid_utf8(text) AS text", "line_numbers"
    )
    return sanitized.mapInArrow(
        compute_buckets, "doc_id long, line_no int, buckets array<long>"
    )


def _find_shared_buckets(signed: DataFrame) -> DataFrame:
    """Return the buckets shared by multiple lines.

    Keys are shuffled in sorted blocks, one per key range. Each batch emits a key at most twice.
    """
    shuffle_partitions = int(
        signed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    (n_keys,) = signed.selectExpr("zeroifnull(sum(size(buckets)))").first()
    n_partitions = max(shuffle_partitions, n_keys // KEYS_PER_SORT)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch["buckets"].flatten().to_numpy())
            keys = np.concatenate((keys[:2], keys[2:][keys[2:] != keys[:-2]]))
            partition_ids, sizes = np.unique(
                (keys >> 32) * n_partitions >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "keys": build_binary_array(keys, lengths_to_offsets(sizes)),
                }
            )

    def find_duplicate_keys(partition: pa.Table) -> pa.Table:
        keys = np.sort(
            get_bytes_and_offsets(partition["keys"].combine_chunks())[0].view(np.int64)
        )
        return pa.table({"bucket": sorted_distinct(keys[1:][keys[1:] == keys[:-1]])})

    blocks = signed.select("buckets").mapInArrow(
        partition_keys, "part long, keys binary"
    )
    return blocks.groupBy("part").applyInArrow(find_duplicate_keys, "bucket long")


def _build_profiles(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            hashes, offsets = _hash_shingles(
                batch["text"], similarity.shingle_chars, np.uint64
            )
            shingle_sets = [
                sorted_distinct(line_hashes)
                for line_hashes in np.split(hashes, offsets[1:-1])
            ]
            bitmaps = np.concatenate(
                [
                    build_parity_bitmap(shingles, BITMAP_WORDS)
                    for shingles in shingle_sets
                ]
            )
            yield pa.record_batch(
                {
                    "node": batch.select(LINE_KEY).to_struct_array(),
                    "line": batch["text"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "bitmap": build_list_array(
                        bitmaps, BITMAP_WORDS * np.arange(len(shingle_sets) + 1)
                    ),
                }
            )

    schema = "node struct<doc_id: long, line_no: int>, line string, size long, bitmap array<long>"
    return lines.selectExpr(*LINE_KEY, "make_valid_utf8(line) AS text").mapInArrow(
        profile_batches, schema
    )


def _verify_pairs(pairs: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    percent = similarity.percent
    width = similarity.shingle_chars

    def to_shingles(line: str) -> set[str]:
        return {line[start : start + width] for start in range(len(line) - width + 1)}

    def is_similar(left: set[str], right: set[str]) -> bool:
        return (100 + percent) * len(left & right) >= percent * (len(left) + len(right))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_pairs = zip(batch["a"], batch["b"], strict=True)
            mask = [
                is_similar(to_shingles(a.as_py()), to_shingles(b.as_py()))
                for a, b in line_pairs
            ]
            yield batch.select(["one", "other"]).filter(pa.array(mask, pa.bool_()))

    with_lines = pairs.selectExpr("one", "other", "a.line AS a", "b.line AS b")
    return with_lines.mapInArrow(verify_batches, pairs.select("one", "other").schema)


NUMPY_BACKEND = SketchBackend(
    _compute_band_keys, _find_shared_buckets, _build_profiles, _verify_pairs
)
