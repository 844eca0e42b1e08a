"""Streaming counts of transactions and views, and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import DAY, LOCAL_ZONE, slot_start
from stampcard.ingest.weekly_report import WeeklyReport
from stampcard.operators.ranking import top_k
from stampcard.plans.hotspots import (
    get_campaign_transactions,
    count_hourly_transactions,
)
from stampcard.plans.requests import get_campaign_views
from stampcard.sources.scratch import cached
from stampcard.sources.versioned import Layout, VersionedTable
from stampcard.streaming.live_table import MergedTable


def _add_counts(table: VersionedTable, counts: DataFrame, batch_id: int) -> None:
    """Add ``counts`` to the stored totals. The last column is the count; the others are the key."""
    *key_cols, count_col = counts.columns
    with cached(counts):
        partitions = table.partitions_of(counts)
        combined = table.read(partitions).unionByName(counts)
        table.replace(
            combined.groupBy(*key_cols).agg(F.sum(count_col).alias(count_col)),
            partitions,
            batch_id,
        )


class LiveHotspots(MergedTable):
    """Maintains streaming transaction counts per campaign, local date and hour."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rewards: DataFrame,
        campaigns: DataFrame,
        zone: str = LOCAL_ZONE,
    ):
        super().__init__(spark, root)
        schema = "campaign_id bigint, local_date date, local_hour int, no_of_transactions bigint"
        monthly_layout = Layout(f"months of {zone}", F.trunc("local_date", "month"))
        self.counts = VersionedTable(spark, f"{root}/counts", schema, monthly_layout)
        self._rewards = rewards
        self._campaigns = campaigns
        self._zone = zone

    def update(self, batch: DataFrame, batch_id: int) -> None:
        transactions = get_campaign_transactions(batch, self._rewards, self._campaigns)
        _add_counts(
            self.counts, count_hourly_transactions(transactions, self._zone), batch_id
        )

    def read(self) -> DataFrame:
        return self.counts.read()


class LiveWeeklyReport(MergedTable):
    """Maintains weekly redemptions and their percentage change from the transaction stream."""

    def __init__(self, spark: SparkSession, root: str, rewards: DataFrame):
        super().__init__(spark, root)
        self.report = WeeklyReport(spark, f"{root}/report", rewards)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.report.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self.report.table.read()


class TrendingCampaigns(MergedTable):
    """Maintains the most viewed campaigns per sliding window from the request stream.

    Counts are stored for all campaigns, because late views can move any of them into the top k.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        top: int = 5,
        window_seconds: int = 3600,
        slide_seconds: int = 900,
        partition_seconds: int = DAY,
    ):
        super().__init__(spark, root)
        if window_seconds % slide_seconds:
            raise ValueError("the window must be a whole number of slides")
        schema = "window_start timestamp_ntz, campaign_id bigint, views bigint"
        layout = Layout.by_period("window_start", partition_seconds)
        self.counts = VersionedTable(spark, f"{root}/counts", schema, layout)
        self._top = top
        self._window_seconds = window_seconds
        self._slide_seconds = slide_seconds

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide, so overlapping windows replicate counts rather than raw views.
        window = F.window(
            "slide", f"{self._window_seconds} seconds", f"{self._slide_seconds} seconds"
        )
        counts = (
            get_campaign_views(batch)
            .groupBy(
                slot_start("event_time", self._slide_seconds).alias("slide"),
                "campaign_id",
            )
            .count()
            .groupBy(window["start"].alias("window_start"), "campaign_id")
            .agg(F.sum("count").alias("views"))
        )
        _add_counts(self.counts, counts, batch_id)

    def read(self) -> DataFrame:
        order_by = [F.desc("views"), "campaign_id"]
        top_campaigns = top_k(self.counts.read(), self._top, ["window_start"], order_by)
        return top_campaigns.select("window_start", "place", "campaign_id", "views")
