"""Shared source, trigger handling and sink base classes for the streaming jobs.

An ``AppendedTable`` holds rows that are immutable once written, and uses Spark's file sink.

A ``MergedTable`` holds rows that late data can still change. Log lines can arrive days late. A
watermark would drop them, and a state store without one grows unbounded, so the output table serves
as the state: each micro-batch is aggregated, merged with the affected rows, and committed together
with its batch id. Results are exact for any lateness, and replayed batches are skipped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stampcard.sources.schemas import Table
from stampcard.sources.text import create_inbox_reader

# Approximate size limit of each micro-batch when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def stream_table(
    spark: SparkSession,
    inbox: str,
    table: Table,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``inbox`` using the table's declared schema."""
    return (
        create_inbox_reader(spark, max_bytes_per_batch).schema(table.ddl).parquet(inbox)
    )


class LiveTable(ABC):
    """A table maintained by a streaming query, stored with its checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the stream writer for this table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def follow(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        Without a ``trigger_interval`` such as ``1 minute``, process the available input and stop.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        return writer.trigger(**trigger).start()


class AppendedTable(LiveTable):
    """An append-only Parquet sink with exactly-once semantics."""

    schema: str
    partition_by: tuple[str, ...] = ()

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to append."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream).writeStream.format("parquet")
        return writer.partitionBy(*self.partition_by).option(
            "path", f"{self.root}/rows"
        )

    def stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/rows")


class MergedTable(LiveTable):
    """A ``foreachBatch`` sink that merges each micro-batch into stored tables."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch idempotently: replaying the same batch is a no-op."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.update)
