"""Pack tokenized documents into fixed-length sequences with little padding.

Spark builds a histogram of chunk lengths. A linear program over that histogram determines which
lengths share a sequence and how often each pattern is used. Spark then ranks the chunks of each
length and assigns them to sequences by rank.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampcard.llm.buffers import (
    build_binary_array,
    split_batches,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from stampcard.llm.corpus import select_texts
from stampcard.llm.cutting_stock import plan_bins
from stampcard.llm.tokenizing import BATCH_BYTES, ID_TYPE, broadcast_encoder
from stampcard.llm.workspace import stored

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_length: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it if it exceeds ``sequence_length``.

    Each chunk holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``.
    ``ids`` stores them as little-endian 32-bit integers, and ``ids_crc32`` is their checksum. Null
    or empty text yields one chunk containing only the EOS id. See ``corpus`` for the handling of
    null and duplicate document ids, extra columns and empty tables.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"], eos_id)
            doc_tokens = np.diff(offsets)
            chunk_counts = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (
                concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * sequence_length
            )
            chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": build_binary_array(ids, chunk_offsets),
                }
            )

    checksum = F.crc32("ids").alias("ids_crc32")
    chunks = select_texts(docs).mapInArrow(tokenize_and_chunk, CHUNK_SCHEMA)
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _rank_within_size(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each size from 0. Salting prevents skew on common sizes."""
    n_salts = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = chunks.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), n_salts))
    counts = salted.groupBy("size", "salt").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("salt")
    ) - F.col("count")
    salt_window = Window.partitionBy("size", "salt").orderBy("doc_id", "start")
    return salted.join(
        counts.withColumn("before", rank_offset), ["size", "salt"]
    ).withColumn("rank", F.col("before") + F.row_number().over(salt_window) - 1)


def _build_slots(
    spark: SparkSession, plan: list[tuple[dict[int, int], int]]
) -> DataFrame:
    """Build a lookup table of each pattern's rank range per size and its first sequence id."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        for size, n_chunks in pattern.items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + n_chunks * n_sequences,
                    n_chunks,
                    first_sequence,
                )
            )
            next_rank[size] += n_chunks * n_sequences
        first_sequence += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=SLOT_COLUMNS))


def assign_chunks_to_sequences(
    chunks: DataFrame, sequence_length: int, size_classes: int = 512
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``. Other columns pass through unless
    they share a name with a new column. Lengths are rounded up to at most ``size_classes`` sizes,
    which bounds the histogram, the linear program and the broadcast plan regardless of the chunk
    count. Chunks of the same size are interchangeable and are distributed by a hash of ``doc_id``
    and ``start``.
    """
    granularity = -(-sequence_length // size_classes)
    capacity = sequence_length // granularity
    size = F.least(F.ceil(F.col("length") / granularity), F.lit(capacity))
    chunks = stored(chunks.drop("sequence_id", "offset"))
    chunk_sizes = chunks.select("doc_id", "start", "length", size.alias("size"))
    histogram = dict(chunk_sizes.groupBy("size").count().collect())
    slots = _build_slots(chunks.sparkSession, plan_bins(histogram, capacity))
    assigned_chunks = (
        _rank_within_size(chunk_sizes)
        .join(F.broadcast(slots), "size")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("length").over(sequence_window) - F.col("length")
    assignments = assigned_chunks.select(
        "doc_id", "start", "sequence_id", offset.alias("offset")
    )
    return chunks.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    assigned_chunks: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and its chunks' ``doc_ids`` and ``offsets``.

    A sequence whose length is a power of two is already hardware-friendly and is not padded.
    """

    def concat_and_pad(chunks: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(chunks), ID_TYPE).astype(np.int32)
        pad_length = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return np.pad(ids, (0, pad_length), constant_values=pad_id)

    @F.arrow_udf("array<int>")
    def assemble_ids(sequences: pa.Array) -> pa.Array:
        rows = [concat_and_pad(chunks) for chunks in sequences.to_pylist()]
        return build_list_array(
            np.concatenate(rows), lengths_to_offsets([len(ids) for ids in rows])
        )

    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            assemble_ids("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
