"""Weekly reward performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.numbers import percentage_change
from stampcard.functions.times import LOCAL_ZONE, local_time, week_start
from stampcard.operators.ranking import top_k
from stampcard.plans.transactions import get_latest_transactions

REDEEMED = "redeemed"
REWARD_WEEK_KEYS = ("reward_name", "week_start")


def sum_weekly_counts(counts: DataFrame) -> DataFrame:
    """Sum ``reward_redeemed_count`` by reward name and week."""
    return counts.groupBy(*REWARD_WEEK_KEYS).agg(
        F.sum("reward_redeemed_count").alias("reward_redeemed_count")
    )


def count_weekly_transactions(
    transactions: DataFrame,
    rewards: DataFrame,
    status: str = REDEEMED,
    zone: str = "UTC",
) -> DataFrame:
    """Count rows that exactly match ``status`` by reward name and week.

    Rewards that share a name are combined. Aggregating before the join reduces a high-volume
    reward to one row per week.
    """
    updated_at = (
        F.col("updated_at") if zone == "UTC" else local_time("updated_at", zone)
    )
    return sum_weekly_counts(
        transactions.filter(F.col("status") == status)
        .groupBy("reward_campaign_id", week_start(updated_at).alias("week_start"))
        .agg(F.count("*").alias("reward_redeemed_count"))
        .join(
            rewards.selectExpr("id AS reward_campaign_id", "reward_name"),
            "reward_campaign_id",
        )
    )


def fill_missing_weeks(counts: DataFrame) -> DataFrame:
    """Zero-fill missing weeks between each reward name's first and last week."""
    next_week = F.lead("week_start").over(
        Window.partitionBy("reward_name").orderBy("week_start")
    )
    return (
        counts.withColumn(
            "last_week", F.coalesce(F.date_sub(next_week, 7), "week_start")
        )
        .selectExpr(
            "*", "explode(sequence(week_start, last_week, INTERVAL 7 DAYS)) AS week"
        )
        .selectExpr(
            "reward_name",
            "IF(week = week_start, reward_redeemed_count, 0) AS reward_redeemed_count",
            "week AS week_start",
        )
    )


def with_weekly_change(counts: DataFrame) -> DataFrame:
    """Add the percentage change from the previous available week for each reward name."""
    current_count = F.col("reward_redeemed_count")
    previous_count = F.lag(current_count).over(
        Window.partitionBy("reward_name").orderBy("week_start")
    )
    return counts.withColumn("previous", previous_count).select(
        "reward_name",
        current_count,
        percentage_change(current_count, F.col("previous")).alias(
            "percentage_difference"
        ),
        "week_start",
    )


def build_leaderboard(
    transactions: DataFrame, rewards: DataFrame, k: int, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Rank each campaign's ``k`` most redeemed rewards per local week, with prior-week counts.

    Each transaction is counted once, and only if its latest status is redeemed.
    """
    reward_campaigns = rewards.selectExpr("id AS reward_id", "campaign_id").dropna()
    previous_week_window = (
        Window.partitionBy("campaign_id", "reward_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    counts = (
        get_latest_transactions(transactions)
        .filter(F.col("status") == REDEEMED)
        .groupBy(
            F.col("reward_campaign_id").alias("reward_id"),
            week_start(local_time("updated_at", zone)).alias("week_start"),
        )
        .agg(F.count("*").alias("redemptions"))
        .join(reward_campaigns, "reward_id")
        .withColumn(
            "previous_redemptions",
            F.zeroifnull(F.sum("redemptions").over(previous_week_window)),
        )
    )
    ranked = top_k(
        counts, k, ["campaign_id", "week_start"], [F.desc("redemptions"), "reward_id"]
    )
    return ranked.select(
        "campaign_id",
        "week_start",
        "place",
        "reward_id",
        "redemptions",
        "previous_redemptions",
    )
