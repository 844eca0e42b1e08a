"""A materialized weekly reward report, restated when transactions arrive late."""

from pyspark.sql import DataFrame, SparkSession

from stampcard.plans.weekly import (
    REWARD_WEEK_KEYS,
    sum_weekly_counts,
    count_weekly_transactions,
    with_weekly_change,
)
from stampcard.sources.versioned import BatchId, VersionedTable

REPORT_SCHEMA = (
    "reward_name string, reward_redeemed_count bigint, percentage_difference double, "
    "week_start date"
)


class WeeklyReport:
    """A report with one row per reward name and week, so its size scales with the catalog.

    Counts are additive, so an incremental update needs only the stored report and the new rows.
    """

    def __init__(self, spark: SparkSession, root: str, rewards: DataFrame):
        self.table = VersionedTable(spark, root, REPORT_SCHEMA)
        self._rewards = rewards

    def start_from(self, transactions: DataFrame) -> None:
        """Write the initial report, unless one already exists."""
        if not self.table.version:
            self.add(transactions)

    def add(self, transactions: DataFrame, batch_id: BatchId = None) -> None:
        """Add transactions to the counts. Changing a week also changes the next week's percentage."""
        new_counts = count_weekly_transactions(transactions, self._rewards)
        counts = sum_weekly_counts(
            self.table.read().select(new_counts.columns).union(new_counts)
        )
        self.table.replace(with_weekly_change(counts), batch_id=batch_id)

    def restate(self, transactions: DataFrame, batch_id: BatchId = None) -> DataFrame:
        """Add transactions and return the new or changed report rows with old and new values."""
        old_report = self._read_as("old")
        self.add(transactions, batch_id)
        return (
            self._read_as("new")
            .join(old_report, list(REWARD_WEEK_KEYS), "left")
            .filter(
                "old_count IS DISTINCT FROM new_count OR old_percentage <> new_percentage"
            )
            .select(
                *REWARD_WEEK_KEYS,
                "old_count",
                "new_count",
                "old_percentage",
                "new_percentage",
            )
        )

    def _read_as(self, prefix: str) -> DataFrame:
        return self.table.read().withColumnsRenamed(
            {
                "reward_redeemed_count": f"{prefix}_count",
                "percentage_difference": f"{prefix}_percentage",
            }
        )
