"""Campaign engagement hotspots: transaction counts by local date and hour.

All transaction rows are counted, regardless of status. Each row is attributed to its reward's
campaign, provided that campaign exists.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.times import LOCAL_ZONE, local_time
from stampcard.operators.ranking import top_k

HOURS_PER_WEEK = 7 * 24


def get_campaign_transactions(
    transactions_df: DataFrame, rewards_df: DataFrame, campaigns_df: DataFrame
) -> DataFrame:
    """Return ``campaign_id`` and ``updated_at`` for each transaction with a matching campaign."""
    campaign_lookup_df = rewards_df.selectExpr(
        "id AS reward_campaign_id", "campaign_id"
    ).join(campaigns_df.selectExpr("id AS campaign_id"), "campaign_id", "left_semi")
    return transactions_df.join(campaign_lookup_df, "reward_campaign_id").select(
        "campaign_id", "updated_at"
    )


def count_hourly_transactions(
    transactions_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count the rows from ``get_campaign_transactions`` by campaign, local date and hour."""
    return (
        transactions_df.withColumn("local", local_time("updated_at", zone))
        .groupBy(
            "campaign_id",
            F.to_date("local").alias("local_date"),
            F.hour("local").alias("local_hour"),
        )
        .agg(F.count("*").alias("no_of_transactions"))
    )


def engagement_hotspots(
    transactions_df: DataFrame, campaign_id: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count one campaign's transactions by ``date`` and hour (``time``) in ``zone``, unsorted."""
    filtered_df = transactions_df.filter(F.col("campaign_id") == campaign_id)
    return count_hourly_transactions(filtered_df, zone).selectExpr(
        "no_of_transactions", "local_date AS date", "local_hour AS time"
    )


def sort_hotspots_by_count(
    hotspots_df: DataFrame, limit: int | None = None
) -> DataFrame:
    """Sort the output of ``engagement_hotspots`` by descending transaction count.

    Ties are broken by earliest date and hour. If ``limit`` is set, return at most that many rows.
    """
    sorted_df = hotspots_df.orderBy(F.desc("no_of_transactions"), "date", "time")
    return sorted_df if limit is None else sorted_df.limit(limit)


def get_top_hotspots(
    transactions_df: DataFrame, k: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each campaign's top ``k`` hours by transaction count, with their share of its total."""
    campaign_total = F.sum("no_of_transactions").over(Window.partitionBy("campaign_id"))
    hourly_counts_df = count_hourly_transactions(transactions_df, zone).withColumn(
        "share", F.col("no_of_transactions") / campaign_total
    )
    order_by = [F.desc("no_of_transactions"), "local_date", "local_hour"]
    return top_k(hourly_counts_df, k, ["campaign_id"], order_by).select(
        "campaign_id",
        "place",
        "local_date",
        "local_hour",
        "no_of_transactions",
        "share",
    )


def build_weekday_hour_heatmap(
    transactions_df: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build a zero-filled 7x24 heatmap for each campaign with transactions. Weekday 1 is Monday."""
    campaign_window = Window.partitionBy("campaign_id")
    transaction_count = F.col("transactions")
    return (
        transactions_df.withColumn("local", local_time("updated_at", zone))
        .groupBy("campaign_id", F.expr("weekday(local) * 24 + hour(local) AS cell"))
        .count()
        .groupBy("campaign_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias(
                "counts"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS cell")
        .selectExpr(
            "campaign_id",
            "int(cell DIV 24 + 1) AS weekday",
            "cell % 24 AS local_hour",
            "coalesce(counts[cell], 0L) AS transactions",
        )
        .withColumns(
            {
                "share": transaction_count
                / F.sum(transaction_count).over(campaign_window),
                "is_peak": transaction_count
                == F.max(transaction_count).over(campaign_window),
            }
        )
    )
