"""Exact substring deduplication using a distributed suffix sort of the corpus.

Suffixes are range-partitioned into equal-sized buckets using sampled boundaries. Each bucket is
sorted in one task, which makes equal suffixes adjacent, earliest occurrence first. A bucket also
receives the last suffix of the previous bucket, so duplicates are detected across boundaries, and
even a passage that dominates the corpus is spread over many tasks. Equality is always checked on
bytes, never on hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.llm.buffers import build_binary_array, split_batches
from stampcard.llm.corpus import apply_edits, select_texts
from stampcard.llm.expressions import let, array_sum
from stampcard.llm.suffix_runs import POSITION_BYTES, Runs, anchor_bytes
from stampcard.llm.workspace import Workspace, stored

BATCH_BYTES = 16 << 20
SUFFIXES_PER_BUCKET = 1 << 20
SAMPLES_PER_BUCKET = 32
MAX_BUCKETS = 1 << 19
SHUFFLE_SCHEMA = "bucket long, block binary, spans binary"


def _sample_range_boundaries(
    docs: DataFrame, width: int, suffixes_per_bucket: int
) -> DataFrame:
    """Return every nth ``key`` of a sorted, evenly spaced suffix sample as range boundaries."""

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = Runs.of_texts(np.arange(len(batch)), batch["text"], width)
            runs.doc_id[:], runs.start[:] = batch["doc_id"], batch["start"]
            key_offsets = np.arange(len(batch) + 1)
            yield pa.record_batch(
                {"key": build_binary_array(runs.sort_keys(), key_offsets)}
            )

    stride = max(1, suffixes_per_bucket // SAMPLES_PER_BUCKET)
    first = F.pmod(F.hash("doc_id"), stride)
    last = F.octet_length("text") - width

    def sample_suffixes(content: Column) -> Column:
        def suffix_at(pos: Column) -> Column:
            return F.struct(
                pos.alias("start"), F.substring(content, pos + 1, width).alias("text")
            )

        return F.transform(F.sequence(first, last, F.lit(stride)), suffix_at)

    suffixes = F.inline(
        F.when(first <= last, let(F.col("text").cast("binary"), sample_suffixes))
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.table(
            docs.select("doc_id", suffixes).mapInArrow(compute_sort_keys, "key binary")
        )
        step = max(SAMPLES_PER_BUCKET, -(-sample.count() // MAX_BUCKETS))
        ranked = sample.orderBy("key").withColumn(
            "rank", F.monotonically_increasing_id() % 2**33
        )
        return stored(ranked.filter(F.col("rank") % step == step - 1).select("key"))


def _build_shuffle_batch(
    blocks: Iterator[tuple[int, bytes]], column: str = "block"
) -> pa.RecordBatch:
    schema = pa.schema(
        [("bucket", pa.int64()), ("block", pa.binary()), ("spans", pa.binary())]
    )
    rows = [{"bucket": bucket, column: content} for bucket, content in blocks]
    return pa.RecordBatch.from_pylist(rows, schema)


def _partition_suffixes(runs: Runs, boundaries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Assign suffixes to range buckets. Duplicates within the batch are emitted as spans only."""

    def build_spans_batch(duplicates: Runs) -> pa.RecordBatch:
        arbitrary_bucket = int(duplicates.doc_id[:1].sum()) % (len(boundaries) + 1)
        return _build_shuffle_batch(
            [(arbitrary_bucket, duplicates.spans().tobytes())], "spans"
        )

    is_duplicate = runs.later_copies()
    yield build_spans_batch(runs[is_duplicate])
    runs = runs[~is_duplicate]
    anchors = runs.anchor_keys()
    boundary_anchors = boundaries.astype(anchors.dtype)
    buckets = np.searchsorted(boundary_anchors, anchors)
    # A run can only have suffixes on both sides of a boundary if it shares that boundary's anchor.
    on_boundary = buckets < np.searchsorted(boundary_anchors, anchors, "right")
    yield _build_shuffle_batch(runs[~on_boundary].blocks(buckets[~on_boundary]))
    for suffixes in runs[on_boundary].in_singles():
        is_duplicate = suffixes.later_copies()
        yield build_spans_batch(suffixes[is_duplicate])
        suffixes = suffixes[~is_duplicate]
        yield _build_shuffle_batch(
            suffixes.blocks(np.searchsorted(boundaries, suffixes.sort_keys()))
        )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: F.coalesce(
            span["end"] < F.get(spans, i + 1)["start"], F.lit(True)
        ),
    )
    return F.arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    )


def find_repeated_spans(
    docs: DataFrame, width: int = 100, suffixes_per_bucket: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return ``doc_id`` and the merged byte ``spans`` for each document with repeated text.

    A byte is repeated if it lies in a ``width``-byte window of UTF-8 that also occurs in a document
    with a smaller id, or earlier in the same document. Matches may overlap, but never cross
    documents. A task sorts about ``suffixes_per_bucket`` suffixes at a time, or more if needed to
    stay within ``MAX_BUCKETS``, which limits the size of the broadcast boundaries. See ``corpus``
    for the handling of null texts, null and duplicate ids, extra columns and empty tables.
    """
    docs = select_texts(docs)
    boundaries_df = _sample_range_boundaries(docs, width, suffixes_per_bucket)
    key_dtype = f"S{anchor_bytes(width) + width + POSITION_BYTES}"
    sorted_keys = np.array(
        sorted(bytes(key) for (key,) in boundaries_df.collect()), key_dtype
    )
    boundaries_bc = docs.sparkSession.sparkContext.broadcast(sorted_keys)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            runs = Runs.of_texts(batch["doc_id"].to_numpy(), batch["text"], width)
            yield from _partition_suffixes(runs, boundaries_bc.value)

    def replicate_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array(batch["key"].to_pylist(), key_dtype)
            next_buckets = np.searchsorted(boundaries_bc.value, keys, "right")
            yield _build_shuffle_batch(Runs.of_keys(keys, width).blocks(next_buckets))

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        map_side_spans = np.frombuffer(
            b"".join(bucket["spans"].drop_null().to_pylist()), np.int64
        )
        runs = Runs.of_blocks(bucket["block"].drop_null().to_pylist(), width)
        spans = np.vstack([map_side_spans.reshape(-1, 3), *runs.repeats()])
        return pa.table(list(spans.T), names=["doc_id", "start", "end"])

    bucketed = docs.mapInArrow(assign_buckets, SHUFFLE_SCHEMA).union(
        boundaries_df.mapInArrow(replicate_boundaries, SHUFFLE_SCHEMA)
    )
    spans = bucketed.groupBy("bucket").applyInArrow(
        find_bucket_spans, "doc_id long, start long, end long"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return stored(
        spans.groupBy("doc_id").agg(let(sorted_spans, _merge_spans).alias("spans"))
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text segments outside the spans. A segment may start or end mid-character."""

    def extract_segments(content: Column) -> Column:
        starts = F.array_prepend(spans["end"].cast("array<int>"), 0)
        ends = F.array_append(spans["start"].cast("array<int>"), F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda pos, end: F.substring(content, pos + 1, end - pos).cast("string"),
        )

    return let(text.cast("binary"), extract_segments)


def build_repeated_span_report(
    docs: DataFrame, width: int = 100, suffixes_per_bucket: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Report each document's ``n_bytes``, repeated ``spans``, their size and the ``kept`` bytes."""
    spans = F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>"))
    return (
        select_texts(docs)
        .join(find_repeated_spans(docs, width, suffixes_per_bucket), "doc_id", "left")
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            array_sum(
                F.transform(spans, lambda span: span["end"] - span["start"])
            ).alias("n_removed"),
            spans.alias("spans"),
            F.concat_ws("", _text_outside_spans(F.col("text"), spans))
            .cast("binary")
            .alias("kept"),
        )
    )


def remove_repeated_spans(docs: DataFrame, width: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, dropping documents that lose all words.

    A character that is only partly covered by a span is removed entirely to keep valid UTF-8.
    """

    def trim_partial_characters(segment: Column) -> Column:
        return F.btrim(F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}"))

    def remove_spans(edit: Column) -> Column:
        segments = _text_outside_spans(F.col("text"), edit["spans"])
        return F.concat_ws("", F.transform(segments, trim_partial_characters))

    return apply_edits(docs, find_repeated_spans(docs, width), remove_spans)
