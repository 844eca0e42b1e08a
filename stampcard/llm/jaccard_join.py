"""Jaccard similarity join over word shingles, with prefix filtering under several global orderings.

Two similar sets share an element in their prefixes under any global ordering. The first ordering
buckets the documents. Candidates that share a bucket must also overlap under the other orderings
before their texts are compared. The filters have no false negatives, so the clusters are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.bucket_links import BITMAP_WORDS, cluster_within_buckets
from stampcard.llm.buffers import split_batches, build_list_array, lengths_to_offsets
from stampcard.llm.corpus import select_texts, exclude_documents
from stampcard.llm.shingles import (
    BATCH_BYTES,
    estimate_frequency_levels,
    extract_shingles,
    hash_shingles,
    build_parity_bitmap,
    select_prefix,
)
from stampcard.llm.workspace import Workspace, stored


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold (``percent``) and shingle size (``shingle_words``) for a match.

    ``orders`` and ``counter_bits`` affect only performance. The shingle frequency table takes
    ``2 ** counter_bits`` bytes and is the only data that is broadcast.
    """

    shingle_words: int = 5
    percent: int = 80
    orders: int = 3
    counter_bits: int = 22

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.orders < 2:
            raise ValueError(
                "a similarity needs a word per shingle, 1 to 100% and two orders"
            )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return build_list_array(
        np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])
    )


def _summarize_shingle_sets(
    docs: DataFrame, config: SimilarityConfig, freq_levels: Broadcast
) -> DataFrame:
    """Compute each set's ``size``, full-set ``digest``, and ``prefix`` under the first ordering."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            shingle_sets = hash_shingles(batch["text"], config.shingle_words)
            prefixes = [
                select_prefix(shingles, freq_levels.value, 0, config.percent)
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "prefix": _to_list_array(prefixes),
                }
            )

    return docs.mapInArrow(
        summarize_batches, "node long, size long, digest binary, prefix array<long>"
    )


def _deduplicate_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, identified by its smallest node id."""
    aggregations = (F.any_value(name).alias(name) for name in ("size", "prefix"))
    return (
        shingle_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), *aggregations)
    )


def _build_profiles(
    docs: DataFrame, config: SimilarityConfig, freq_levels: Broadcast
) -> DataFrame:
    """Build the inputs for pair verification: the text and ``prefixes`` under the other orderings.

    Prefixes keep 32 bits of each shingle hash. Collisions can only cause false positives, which
    the exact check removes.
    """
    orderings = range(1, config.orders)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            shingle_sets = hash_shingles(batch["text"], config.shingle_words)
            prefixes = [
                select_prefix(
                    shingles, freq_levels.value, ordering, config.percent
                ).astype(np.int32)
                for shingles in shingle_sets
                for ordering in orderings
            ]
            set_offsets = len(orderings) * np.arange(len(shingle_sets) + 1)
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "size": [len(shingles) for shingles in shingle_sets],
                    "bitmap": _to_list_array(
                        [
                            build_parity_bitmap(shingles, BITMAP_WORDS)
                            for shingles in shingle_sets
                        ]
                    ),
                    "prefixes": build_list_array(_to_list_array(prefixes), set_offsets),
                    "text": batch["text"],
                }
            )

    schema = "node long, size long, bitmap array<long>, prefixes array<array<int>>, text string"
    return docs.mapInArrow(profile_batches, schema)


def _build_postings(
    distinct_sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Build an inverted index with one bucket per shingle that appears in multiple prefixes.

    Applies a positional filter: if two sets first share a shingle at ``place``, all earlier ones
    are unshared. That bounds the size of a matching set by ``reach``, and a set is dropped from a
    bucket if no member is small enough. Most buckets hold two sets that collide by chance. For
    those, the other set's size and bound are recovered from the bucket sums.
    """
    postings = distinct_sets.select(
        "node", "size", F.posexplode("prefix").alias("place", "bucket")
    ).withColumn(
        "reach", F.expr(f"(size - place) * {100 + percent} DIV {percent} - size")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.min("size").alias("least"),
        F.sum("size").alias("sizes"),
        F.sum("reach").alias("reaches"),
    )
    return (
        postings.join(
            workspace.table(bucket_stats.filter("n > 1")).hint("shuffle_hash"), "bucket"
        )
        .filter(
            "IF(n = 2, reach >= sizes - size AND size <= reaches - reach, reach >= least)"
        )
        .select("bucket", F.struct("place", "node", "size", "reach").alias("member"))
    )


def _verify_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    percent = config.percent
    shingle_words = config.shingle_words

    def is_similar(text_a: bytes, text_b: bytes) -> bool:
        set_a = extract_shingles(text_a, shingle_words)
        set_b = extract_shingles(text_b, shingle_words)
        return (100 + percent) * len(set_a & set_b) >= percent * (
            len(set_a) + len(set_b)
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["a"], batch["b"], strict=True)
            is_match = [is_similar(a.as_py(), b.as_py()) for a, b in text_pairs]
            yield batch.select(["one", "other"]).filter(pa.array(is_match, pa.bool_()))

    # Shingles unique to the prefix that ends earlier in the ordering are absent from the entire
    # other set, which gives an upper bound on the overlap.
    def passes_prefix_filter(a: Column, b: Column) -> Column:
        n_only_a = F.size(F.array_except(a, b))
        n_only_b = F.size(F.array_except(b, a))
        max_overlap = F.greatest(F.col("a.size") - n_only_a, F.col("b.size") - n_only_b)
        return (100 + percent) * max_overlap >= percent * (
            F.col("a.size") + F.col("b.size")
        )

    passes_all_filters = F.array_min(
        F.zip_with("a.prefixes", "b.prefixes", passes_prefix_filter)
    )
    return (
        pairs.filter(passes_all_filters)
        .selectExpr("one", "other", "binary(a.text) AS a", "binary(b.text) AS b")
        .mapInArrow(verify_batches, "one long, other long")
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and connected component.

    ``component_id`` is the smallest id in the component, and ``same_set_as`` is the smallest id
    with an identical shingle set. The similarity threshold is inclusive. A null text or one without
    words has no shingles and matches nothing. Null and duplicate ids, extra columns and empty
    tables are handled as described in ``corpus``.
    """
    docs, spark = select_texts(docs), docs.sparkSession
    freq_levels = spark.sparkContext.broadcast(
        estimate_frequency_levels(docs, config.shingle_words, config.counter_bits)
    )
    with Workspace(spark) as workspace:
        shingle_sets = workspace.table(
            _summarize_shingle_sets(docs, config, freq_levels)
        )
        distinct_sets = workspace.table(_deduplicate_sets(shingle_sets))
        postings = workspace.table(
            _build_postings(distinct_sets, config.percent, workspace)
        )
        # The candidate ids grow with the corpus, so use a sort-merge join and never broadcast them.
        candidate_ids = (
            postings.selectExpr("member.node AS doc_id").distinct().hint("merge")
        )
        candidate_docs = docs.join(candidate_ids, "doc_id", "semi")
        profiles = workspace.table(_build_profiles(candidate_docs, config, freq_levels))
        roots = cluster_within_buckets(
            postings,
            profiles,
            config.percent,
            lambda pairs: _verify_pairs(pairs, config),
            workspace,
            may_link="pivot.size <= member.reach AND member.size <= pivot.reach",
        )
        representatives = distinct_sets.select("digest", "node")
        clusters = representatives.join(roots, "node", "left").withColumnRenamed(
            "node", "first"
        )
        return stored(
            shingle_sets.join(clusters, "digest", "left").selectExpr(
                "node AS doc_id",
                "size AS n_shingles",
                "coalesce(root, first, node) AS component_id",
                "coalesce(first, node) AS same_set_as",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs, config).filter("doc_id <> component_id")
    )
