"""Voucher lifecycle metrics: redemptions, expirations and outstanding balances."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.times import (
    HOUR,
    LOCAL_ZONE,
    local_date,
    seconds_between,
    utc_literal,
)
from stampcard.operators.median import exact_median
from stampcard.operators.ranking import max_row_per_group

FILTER_DIMENSIONS = ("user_tier", "reward_category", "issue_month")


def deduplicate_vouchers(vouchers: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and deduplicate, assuming rows sharing a ``voucher_id`` are identical."""
    return vouchers.select("voucher_id", *columns).distinct()


def reward_scorecard(
    vouchers: DataFrame, rewards: DataFrame, report_time: str | datetime
) -> DataFrame:
    """Compute voucher, holder, redemption and expiry counts and median time to redeem per reward.

    A voucher has expired if it is unredeemed and ``expires_at`` is at or before ``report_time``.
    Redemptions dated before their issue time are excluded from the median.
    """
    columns = ["reward_id", "user_id", "issued_at", "expires_at", "redeemed_at"]
    # No column can be pruned from this aggregate, so its three consumers share a scan and shuffle.
    vouchers = max_row_per_group(vouchers, ["voucher_id"], columns).filter(
        "reward_id IS NOT NULL"
    )
    is_expired = F.isnull("redeemed_at") & (
        F.col("expires_at") <= utc_literal(report_time)
    )
    redemption_delays = vouchers.filter("redeemed_at >= issued_at").withColumn(
        "wait", seconds_between("issued_at", "redeemed_at")
    )
    return (
        vouchers.groupBy("reward_id")
        .agg(
            F.count("*").alias("vouchers"),
            F.count_distinct("user_id").alias("holders"),
            F.count("redeemed_at").alias("redeemed"),
            F.count_if(is_expired).alias("expired"),
        )
        .join(
            exact_median(redemption_delays, "reward_id", "wait", bin_width=HOUR),
            "reward_id",
            "left",
        )
        .join(rewards.selectExpr("id AS reward_id", "reward_name"), "reward_id", "left")
        .selectExpr(
            "reward_id",
            "reward_name",
            "vouchers",
            "holders",
            "redeemed",
            "expired",
            "redeemed / vouchers AS redemption_rate",
            "median AS median_seconds_to_redeem",
        )
    )


def build_voucher_cube(vouchers: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Build a cube of voucher totals over user tier, reward category and local issue month.

    The ``rolled_up`` bitmask distinguishes a rolled-up dimension from a null value: 4 for tier, 2
    for category and 1 for month. Vouchers are pre-aggregated per user because the cube expands
    each row into eight.
    """
    columns = [
        "user_id",
        "user_tier",
        "reward_category",
        "value_cents",
        "issued_at",
        "redeemed_at",
    ]
    return (
        deduplicate_vouchers(vouchers, *columns)
        .withColumn("issue_month", F.trunc(local_date("issued_at", zone), "month"))
        .groupBy(*FILTER_DIMENSIONS, "user_id")
        .agg(
            F.count("*").alias("vouchers"),
            F.count("redeemed_at").alias("redeemed"),
            F.expr("sum(value_cents) FILTER (WHERE redeemed_at IS NOT NULL) AS cents"),
        )
        .cube(*FILTER_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("vouchers").alias("vouchers"),
            F.count_distinct("user_id").alias("holders"),
            F.sum("redeemed").alias("redeemed"),
            F.zeroifnull(F.sum("cents")).alias("redeemed_cents"),
        )
        .select(
            "rolled_up",
            *FILTER_DIMENSIONS,
            "vouchers",
            "holders",
            "redeemed",
            "redeemed_cents"
        )
    )


def compute_daily_outstanding(vouchers: DataFrame) -> DataFrame:
    """Compute the count and value of outstanding vouchers per reward at the end of each UTC date.

    The output ends at the latest issue date. Balances are running sums of one delta when a voucher
    opens and one when it closes, so the work does not grow with how long vouchers stay open.
    """
    issued_vouchers = vouchers.filter("reward_id IS NOT NULL AND issued_at IS NOT NULL")
    max_issue_date = issued_vouchers.select(F.max("issued_at").cast("date")).scalar()
    reward_window = Window.partitionBy("reward_id").orderBy("day")
    columns = ["reward_id", "value_cents", "issued_at", "expires_at", "redeemed_at"]
    return (
        deduplicate_vouchers(issued_vouchers, *columns)
        .selectExpr(
            "reward_id",
            "coalesce(value_cents, 0) AS cents",
            "date(issued_at) AS opens",
            "date(least(redeemed_at, expires_at)) AS closes",
        )
        .filter("closes IS NULL OR closes > opens")
        .selectExpr(
            "reward_id", "cents", "stack(2, opens, 1, closes, -1) AS (day, sign)"
        )
        .filter("day IS NOT NULL")
        .groupBy("reward_id", "day")
        .agg(F.sum("sign").alias("vouchers"), F.expr("sum(sign * cents) AS cents"))
        .withColumns(
            {
                "open_vouchers": F.sum("vouchers").over(reward_window),
                "open_cents": F.sum("cents").over(reward_window),
                "next_change": F.lead("day").over(reward_window),
            }
        )
        .withColumn(
            "holds_until", F.least(F.date_sub("next_change", 1), max_issue_date)
        )
        .filter("open_vouchers > 0 AND day <= holds_until")
        .selectExpr(
            "explode(sequence(day, holds_until)) AS report_date",
            "reward_id",
            "open_vouchers",
            "open_cents",
        )
    )
