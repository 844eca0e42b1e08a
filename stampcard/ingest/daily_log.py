"""A request log partitioned by UTC date that deduplicates redelivered requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.operators.duplicates import find_new_rows
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.versioned import Layout, VersionedTable

NULL_TIME_PARTITION = "timeless"


def with_null_time_partition(layout: Layout) -> Layout:
    """Extend a time-based layout with a partition for rows with a null timestamp."""
    return Layout(
        layout.description,
        F.coalesce(layout.label.cast("string"), F.lit(NULL_TIME_PARTITION)),
    )


class DailyLog:
    """Versioned request log. ``loaded_by`` records the table version that added each row."""

    def __init__(self, spark: SparkSession, root: str):
        date_layout = with_null_time_partition(
            Layout("UTC dates", F.to_date("event_time"))
        )
        self.table = VersionedTable(
            spark, root, f"{HTTP_LOG.ddl}, loaded_by int", date_layout
        )

    @property
    def dates(self) -> set[str]:
        return self.table.partitions - {NULL_TIME_PARTITION}

    def requests(self) -> DataFrame:
        """Read all date partitions."""
        return self.table.read(self.dates)

    def timeless(self) -> DataFrame:
        """Read the rows quarantined for having a null timestamp."""
        return self.table.read([NULL_TIME_PARTITION])

    def start_from(self, initial_df: DataFrame) -> None:
        """Run the initial load without deduplicating. No-op if the table is already initialised."""
        if not self.table.version:
            self._append(initial_df)

    def merge(self, requests: DataFrame) -> None:
        """Insert the requests that are not already in the table.

        Existing files are never rewritten, and only the batch's date partitions are compared.
        """
        self._append(
            find_new_rows(requests, self.table.read(self.table.partitions_of(requests)))
        )

    def growth_by_date(self) -> DataFrame:
        """Return per-date row counts before and after the latest update, and the number added."""
        latest_version = self.table.version
        return (
            self.requests()
            .groupBy(F.to_date("event_time").alias("event_date"))
            .agg(
                F.count_if(F.col("loaded_by") < latest_version).alias("rows_before"),
                F.count_if(F.col("loaded_by") == latest_version).alias("rows_added"),
                F.count("*").alias("rows_after"),
            )
        )

    def _append(self, requests: DataFrame) -> None:
        self.table.append(
            requests.withColumn("loaded_by", F.lit(self.table.version + 1))
        )
