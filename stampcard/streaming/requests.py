"""Streaming ingestion and deduplication of request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import DAY
from stampcard.ingest.daily_log import NULL_TIME_PARTITION, with_null_time_partition
from stampcard.operators.duplicates import find_new_rows
from stampcard.sources.log_lines import (
    IS_LOADED,
    IS_QUARANTINED,
    CLASSIFIED_LINES_SCHEMA,
    classify_log_lines,
)
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.scratch import measured
from stampcard.sources.versioned import Layout, VersionedTable
from stampcard.streaming.live_table import AppendedTable, MergedTable


class IngestedLog(AppendedTable):
    """Ingests raw log lines into a date-partitioned table and quarantines invalid ones."""

    schema = f"{CLASSIFIED_LINES_SCHEMA}, event_date date"
    partition_by = ("outcome", "event_date")

    def transform(self, stream: DataFrame) -> DataFrame:
        return classify_log_lines(stream).withColumn(
            "event_date", F.to_date("event_time")
        )

    def read(self) -> DataFrame:
        return self.stored().filter(IS_LOADED).select(*HTTP_LOG.columns, "event_date")

    def quarantine(self) -> DataFrame:
        return (
            self.stored().filter(IS_QUARANTINED).select("file_name", "line", "reason")
        )


class DistinctRequests(MergedTable):
    """Deduplicates the request stream, regardless of how late duplicates arrive.

    Duplicates share an event time, so a batch is compared only with stored rows whose timestamps
    it contains. Collecting those timestamps takes an extra scan, but is cheaper than caching the
    batch.
    """

    def __init__(self, spark: SparkSession, root: str, partition_seconds: int = DAY):
        super().__init__(spark, root)
        layout = Layout.by_period("event_time", partition_seconds)
        self._period = layout.label
        self.requests = VersionedTable(
            spark, f"{root}/requests", HTTP_LOG.ddl, with_null_time_partition(layout)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        if not self.requests.partitions:
            self.requests.append(find_new_rows(batch, self.requests.read()), batch_id)
            return
        with measured(self._times_to_check(batch)) as event_times:
            join_condition = F.col("event_time").eqNullSafe(F.col("arrived"))
            existing = self.requests.read(self.requests.partitions_of(event_times))
            candidates = existing.join(
                event_times.toDF("arrived"), join_condition, "left_semi"
            )
            self.requests.append(find_new_rows(batch, candidates), batch_id)

    def read(self) -> DataFrame:
        return self.requests.read(self.requests.partitions - {NULL_TIME_PARTITION})

    def timeless(self) -> DataFrame:
        """Return the requests with a null event time, which are stored in a separate partition."""
        return self.requests.read([NULL_TIME_PARTITION])

    def _times_to_check(self, batch: DataFrame) -> DataFrame:
        """Return the batch's distinct event times, including null, through the latest partition."""
        may_be_stored = F.isnull("event_time")
        if partitions := self.requests.partitions - {NULL_TIME_PARTITION}:
            may_be_stored |= self._period <= max(map(int, partitions))
        return batch.select("event_time").filter(may_be_stored).distinct()
