"""Write and read a corpus as shards of bit-packed token ids.

The output folder contains ``shards`` and a Parquet ``manifest``. Each task attempt writes unique
file names, and only shards listed in the manifest are read, so failed or retried tasks cannot
corrupt the dataset.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stampcard.llm.bit_packing import ShardReader, ShardWriter, get_bit_width
from stampcard.llm.buffers import build_binary_array, split_batches, slice_by_size
from stampcard.llm.corpus import select_texts
from stampcard.llm.tokenizing import BATCH_BYTES, broadcast_encoder

MANIFEST_SCHEMA = "shard string, first_doc_id long, last_doc_id long, n_tokens long"
IDS_PER_READ = 1 << 21


def _shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the shards folder in a form Arrow file systems accept."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/shards")
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    return re.sub(r"^s3a:", "s3:", uri.toASCIIString())


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Write each document's token ids and ``end_id`` to a new folder, and return the manifest.

    Documents are written in ascending ``doc_id`` order, and a shard is closed soon after it reaches
    ``shard_tokens`` ids. A null or empty text is encoded as just ``end_id``. See ``corpus`` for the
    handling of null and duplicate ids, extra columns and empty tables.
    """
    spark = docs.sparkSession
    bit_width = get_bit_width(
        max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1)
    )
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    uri = _shards_uri(spark, folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        remaining_batches = split_batches(batches, min(BATCH_BYTES, shard_tokens))
        for first_batch in remaining_batches:
            name = f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.bin"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{name}") as stream:
                shard = ShardWriter(stream, bit_width)
                for batch in chain([first_batch], remaining_batches):
                    ids, offsets = get_encoder().encode(batch["text"], end_id)
                    shard.add(batch["doc_id"].to_numpy(), np.diff(offsets), ids)
                    if shard.n_tokens >= shard_tokens:
                        break
                first, last = shard.finish()
            entry = dict(
                shard=name,
                first_doc_id=first,
                last_doc_id=last,
                n_tokens=shard.n_tokens,
            )
            yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(write_shards, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with ``start`` as the token count of all preceding shards."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id"))
    return shards.withColumn("start", running_total - F.col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers.
    """
    uri = _shards_uri(spark, folder)

    def read_documents(
        shard: ShardReader, shard_offset: int
    ) -> Iterator[pa.RecordBatch]:
        for doc_slice in slice_by_size(np.diff(shard.starts), IDS_PER_READ):
            starts = shard.starts[doc_slice.start : doc_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids[doc_slice],
                    "start": shard_offset + starts[:-1],
                    "n_tokens": np.diff(starts),
                    "ids": build_binary_array(
                        shard.ids(starts[0], starts[-1]), starts - starts[0]
                    ),
                }
            )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['shard']}") as stream:
                yield from read_documents(ShardReader(stream), entry["start"])

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = read_manifest(spark, folder).repartition(n_partitions)
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
