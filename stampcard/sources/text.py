"""Read raw text files as lines with source file metadata.

An inbox is a landing folder that files are moved into once fully written. A large delivery may
also arrive as a subfolder of part files, in which case its ``file_name`` is the subfolder's name.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from stampcard.functions.times import instant_to_utc
from stampcard.sources.filesystem import Location, escape_glob
from stampcard.sources.scratch import cached, measured


def _build_line_columns(spark: SparkSession, inbox: str) -> list[Column]:
    path = F.col("_metadata.file_path")
    entry_path = F.substring_index(path, "/", Location(spark, inbox).depth() + 2)
    entry_name = F.substring_index(entry_path, "/", -1)
    decoded_name = F.url_decode(F.replace(entry_name, F.lit("+"), F.lit("%2B")))
    return [
        F.when(path.contains("%"), decoded_name)
        .otherwise(entry_name)
        .alias("file_name"),
        F.col("value").alias("line"),
        instant_to_utc(F.col("_metadata.file_modification_time")).alias("delivered_at"),
        path.alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    ]


def read_lines(
    spark: SparkSession, inbox: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from the named inbox files (all by default). ``inbox`` may be a single file."""
    paths = [inbox] if names is None else [f"{inbox}/{name}" for name in names]
    raw_df = spark.read.text(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    )
    return raw_df.select(_build_line_columns(spark, inbox))


def create_inbox_reader(
    spark: SparkSession, max_bytes_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new inbox file, regardless of its age.

    Moving a file preserves its modification time, and the default ``maxFileAge`` would skip any
    file more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFileAge="1000000d",
        maxBytesPerTrigger=max_bytes_per_batch,
        recursiveFileLookup=True,
    )


def stream_lines(
    spark: SparkSession, inbox: str, max_bytes_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive in an inbox, with the schema of ``read_lines``."""
    return (
        create_inbox_reader(spark, max_bytes_per_batch)
        .text(inbox)
        .select(_build_line_columns(spark, inbox))
    )


@contextmanager
def numbered_lines(
    lines: DataFrame, file: str, split: Sequence[str]
) -> Iterator[DataFrame]:
    """Add a ``line_no`` column, valid within the block. ``lines`` must not have been shuffled.

    Numbering starts at 1 for each value of ``file``. The ``split`` columns order the input splits,
    the file ranges read by individual tasks. Lines are not shuffled or sorted: each task numbers
    its own lines, and offsets come from a cumulative sum of the line counts per split.
    """
    split_keys = [file, *split]
    cumulative_count = F.sum("lines").over(Window.partitionBy(file).orderBy(*split))
    with cached(
        lines.withColumn("position", F.monotonically_increasing_id())
    ) as indexed_df:
        offsets_df = (
            indexed_df.groupBy(split_keys)
            .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
            .select(
                *split_keys, (cumulative_count - F.col("last_position")).alias("shift")
            )
        )
        with measured(offsets_df):
            joined_df = indexed_df.join(offsets_df, split_keys)
            yield joined_df.selectExpr(*lines.columns, "position + shift AS line_no")
