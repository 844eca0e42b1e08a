"""MinHash signatures and exact Jaccard verification of lines, using built-in Spark functions."""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.bucket_links import BITMAP_WORDS
from stampcard.llm.expressions import let
from stampcard.llm.lines import (
    LINE_KEY,
    LineSimilarityConfig,
    SketchBackend,
    select_lines,
)

SHINGLES_PER_BLOCK = 32
HASH_COLUMNS = [f"hash_{i}" for i in range(SHINGLES_PER_BLOCK)]

# Number of shingles combined before each update of the bitmap words.
SHINGLES_PER_ROW = 8

# Lines are sliced in fixed-width encodings, so locating the n-th character needs no scan. Exact
# verification uses UTF-32. Signatures use UTF-16, where only the rare surrogate pairs count twice.
CHAR_BYTES, UNIT_BYTES = 4, 2

# Up to this line length, substring search is cheaper than building both shingle sets.
MAX_SEARCH_CHARS = 2048
SHINGLES_PER_CHUNK = 16


def _hash_shingle_blocks(
    lines: DataFrame, shingle_chars: int, encoding: str, step: int
) -> DataFrame:
    """Hash each line's shingles into ``HASH_COLUMNS``, one block per row.

    The final block is padded by repeating the last shingle.
    """
    width = step * shingle_chars
    hashes = (
        f"xxhash64(substring(units, least(start + {step * i}, last), {width})) AS {name}"
        for i, name in enumerate(HASH_COLUMNS)
    )
    return (
        lines.select(*LINE_KEY, F.encode("line", encoding).alias("units"))
        .selectExpr("*", f"greatest(length(units) - {width}, 0) + 1 AS last")
        .selectExpr(
            "*",
            f"explode_outer(sequence(1, last, {step * SHINGLES_PER_BLOCK})) AS start",
        )
        .selectExpr(*LINE_KEY, *hashes)
    )


def _compute_band_keys(docs: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Compute each line's LSH ``buckets``, one per band.

    Shingles are exploded and aggregated within one codegen stage, so they are never shuffled.
    Processing them in blocks avoids most signature updates.
    """
    lines = select_lines(
        docs,
        lambda line_numbers: F.coalesce(
            F.array_except(line_numbers, "line_numbers"), line_numbers
        ),
    )
    blocks = _hash_shingle_blocks(
        lines, similarity.shingle_chars, "UTF-16LE", UNIT_BYTES
    )
    rng = random.Random(0)

    def next_minhash() -> Column:
        mask = rng.getrandbits(64) - 2**63
        return F.expr(
            f"min(least({', '.join(f'{name} ^ {mask}L' for name in HASH_COLUMNS)}))"
        )

    bands = (
        [next_minhash() for _ in range(similarity.rows)]
        for _ in range(similarity.bands)
    )
    buckets = F.array(
        *(F.xxhash64(F.lit(band), *rows) for band, rows in enumerate(bands))
    )
    return blocks.groupBy(*LINE_KEY).agg(buckets.alias("buckets"))


def _find_shared_buckets(signed: DataFrame) -> DataFrame:
    bucket_counts = (
        signed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    return bucket_counts.filter("count > 1").select("bucket")


def _shingles(line_col: str, similarity: LineSimilarityConfig) -> Column:
    """Return a line's shingles as strings, since set operations on binary values are quadratic."""
    width = CHAR_BYTES * similarity.shingle_chars

    def slice_shingles(encoded: Column) -> Column:
        last_start = F.greatest(F.length(encoded) - width, F.lit(0)) + 1
        starts = F.sequence(F.lit(1), last_start, F.lit(CHAR_BYTES))
        return F.transform(
            starts, lambda start: F.substring(encoded, start, width).cast("string")
        )

    return let(F.encode(line_col, "UTF-32"), slice_shingles)


def _compute_bit_flips(lines: DataFrame) -> DataFrame:
    """Compute the bitmap position flipped by each of ``hashes``, ``SHINGLES_PER_ROW`` per row.

    Each ``word`` column is a one-hot mask of the word index, or 0 past the last hash.
    """
    slots = range(SHINGLES_PER_ROW)
    hashes = (f"get(hashes, start + {i}) AS hash_{i}" for i in slots)
    positions = (
        f"coalesce(int(hash_{i} & {64 * BITMAP_WORDS - 1}), 0) AS place_{i}"
        for i in slots
    )
    counts = (f"IF(hash_{i} IS NULL, 0L, 1L) AS count_{i}" for i in slots)
    word_masks = (
        f"shiftleft(count_{i}, shiftright(place_{i}, 6)) AS word_{i}" for i in slots
    )
    bit_offsets = (f"place_{i} & 63 AS bit_{i}" for i in slots)
    size = f"{' + '.join(f'count_{i}' for i in slots)} AS size"
    starts = (
        f"explode_outer(sequence(0, size(hashes) - 1, {SHINGLES_PER_ROW})) AS start"
    )
    return (
        lines.selectExpr("*", starts)
        .selectExpr(*LINE_KEY, *hashes)
        .selectExpr(*LINE_KEY, *positions, *counts)
        .selectExpr(*LINE_KEY, size, *word_masks, *bit_offsets)
    )


def _build_profiles(lines: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    """Return each line with the ``size`` and parity ``bitmap`` of its shingle set.

    Avoids higher-order functions over shingles, which Spark interprets instead of using codegen.
    Bitmap words are selected with shifts because the CPU cannot predict a branch on a hash.
    """

    def aggregate_word(word_index: int) -> Column:
        flips = (
            f"shiftleft(shiftright(word_{i}, {word_index}) & 1L, bit_{i})"
            for i in range(SHINGLES_PER_ROW)
        )
        return F.expr(f"bit_xor({' ^ '.join(flips)})")

    repartitioned = lines.repartition(*LINE_KEY)
    blocks = _hash_shingle_blocks(
        repartitioned, similarity.shingle_chars, "UTF-32", CHAR_BYTES
    )
    hashes = F.array_distinct(F.flatten(F.collect_list("block"))).alias("hashes")
    hashed = (
        blocks.select(*LINE_KEY, F.array(*HASH_COLUMNS).alias("block"))
        .groupBy(*LINE_KEY)
        .agg(hashes)
    )
    return (
        _compute_bit_flips(hashed)
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("size").alias("size"),
            F.array(*map(aggregate_word, range(BITMAP_WORDS))).alias("bitmap"),
        )
        .join(repartitioned, list(LINE_KEY))
        .select(F.struct(*LINE_KEY).alias("node"), "line", "size", "bitmap")
    )


def _count_missing_shingles(line: Column, other: Column, width: int) -> Column:
    """Count the distinct shingles of ``line`` that do not occur in ``other``.

    Near-duplicates share long substrings, so one matching chunk confirms all its shingles at once.
    """

    def find_missing(text: Column, step: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - width + 1, F.lit(step))
        substrings = F.transform(
            starts, lambda start: F.substring(text, start, width + step - 1)
        )
        return F.filter(substrings, lambda substring: ~other.contains(substring))

    missing_by_chunk = F.transform(
        find_missing(line, SHINGLES_PER_CHUNK), lambda chunk: find_missing(chunk, 1)
    )
    return F.size(F.array_distinct(F.flatten(missing_by_chunk)))


def _count_shared_shingles(similarity: LineSimilarityConfig) -> Column:
    """Return the exact number of distinct shingles shared by profiles ``a`` and ``b``."""
    left = F.col("a.line")
    right = F.col("b.line")
    width = similarity.shingle_chars

    def is_searchable(text: Column) -> Column:
        return F.length(text).between(width, MAX_SEARCH_CHARS) & F.is_valid_utf8(text)

    search_count = F.col("a.size") - _count_missing_shingles(left, right, width)
    shingle_sets = (_shingles(f"{side}.line", similarity) for side in "ab")
    intersection_size = F.size(F.array_intersect(*shingle_sets)).cast("long")
    return F.when(is_searchable(left) & is_searchable(right), search_count).otherwise(
        intersection_size
    )


def _verify_pairs(pairs: DataFrame, similarity: LineSimilarityConfig) -> DataFrame:
    n_shared = _count_shared_shingles(similarity)
    percent = similarity.percent
    return pairs.filter(
        (100 + percent) * n_shared >= percent * (F.col("a.size") + F.col("b.size"))
    )


SQL_BACKEND = SketchBackend(
    _compute_band_keys, _find_shared_buckets, _build_profiles, _verify_pairs
)
