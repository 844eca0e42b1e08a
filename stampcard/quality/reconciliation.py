"""Reconciliation checks between tables that should be consistent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.times import HOUR, period_number, seconds
from stampcard.plans.requests import get_reward_issues
from stampcard.plans.vouchers import deduplicate_vouchers


def reconcile_mapping_with_owners(
    mapping: DataFrame, rewards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return every campaign-reward pair found in the mapping or the rewards table.

    Each pair includes the distinct transaction count for its reward.
    """
    transaction_counts = transactions.groupBy(
        F.col("reward_campaign_id").alias("reward_id")
    ).agg(F.count_distinct("id").alias("transactions"))
    return (
        mapping.selectExpr("campaign_id", "reward_id", "false AS is_owner")
        .unionByName(
            rewards.selectExpr("campaign_id", "id AS reward_id", "true AS is_owner")
        )
        .dropna()
        .groupBy("campaign_id", "reward_id")
        .agg(
            F.expr("count_if(NOT is_owner) AS mapping_rows"),
            F.bool_or("is_owner").alias("is_owner"),
        )
        .join(transaction_counts, "reward_id", "left")
        .fillna(0, "transactions")
        .select("campaign_id", "reward_id", "mapping_rows", "is_owner", "transactions")
    )


def reconcile_issues_with_vouchers(
    log: DataFrame, vouchers: DataFrame, max_delay_seconds: int
) -> DataFrame:
    """Return issue requests with no matching voucher, and vouchers with no matching request.

    A match has the same user and reward, with the voucher following within ``max_delay_seconds``.
    Both event types are unioned and windowed by user, reward and time bucket to find the nearest
    match. Rows near a bucket boundary are replicated into the adjacent bucket.
    """
    match_keys = ["user_id", "reward_id"]
    occurred_at = F.col("occurred_at")
    max_delay = seconds(max_delay_seconds)
    issue_events = get_reward_issues(log).selectExpr(
        *match_keys, "event_time AS occurred_at", "true AS is_issue"
    )
    voucher_events = deduplicate_vouchers(
        vouchers, *match_keys, "issued_at"
    ).selectExpr(*match_keys, "issued_at AS occurred_at", "false AS is_issue")
    bucket_seconds = max(HOUR, max_delay_seconds)
    first_bucket = period_number(
        F.when(F.col("vouchers") > 0, occurred_at - max_delay).otherwise(occurred_at),
        bucket_seconds,
    )
    last_bucket = period_number(
        F.when(F.col("issues") > 0, occurred_at + max_delay).otherwise(occurred_at),
        bucket_seconds,
    )
    bucket_window = Window.partitionBy(*match_keys, "block")
    last_issue_time = F.max(F.when(F.col("issues") > 0, occurred_at)).over(
        bucket_window.orderBy(occurred_at)
    )
    next_voucher_time = F.min(F.when(F.col("vouchers") > 0, occurred_at)).over(
        bucket_window.orderBy(occurred_at.desc())
    )
    problems_expr = """
        stack(2, 'issue_without_voucher', issues, has_voucher,
                 'voucher_without_issue', vouchers, has_issue) AS (problem, records, matched)"""
    return (
        issue_events.unionByName(voucher_events)
        .dropna()
        .groupBy(*match_keys, occurred_at)
        .agg(
            F.count_if("is_issue").alias("issues"),
            F.expr("count_if(NOT is_issue) AS vouchers"),
        )
        .withColumn("block", F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumns(
            {
                "has_voucher": next_voucher_time <= occurred_at + max_delay,
                "has_issue": last_issue_time >= occurred_at - max_delay,
            }
        )
        .filter(F.col("block") == period_number(occurred_at, bucket_seconds))
        .selectExpr("*", problems_expr)
        .filter("records > 0 AND matched IS NOT TRUE")
        .select("problem", *match_keys, occurred_at, "records")
    )
