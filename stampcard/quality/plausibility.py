"""Plausibility checks for rows that match the schema but violate reporting assumptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.times import LOCAL_ZONE, local_time, seconds_between
from stampcard.operators.sessions import filter_sessionizable


def find_shared_accounts(
    log: DataFrame, min_hours: int, min_days: int, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return user ids with at least ``min_days`` long days, such as kiosks and crawlers.

    A long day has requests in at least ``min_hours`` distinct hours. Sessions on these accounts mix
    one visitor's views with another's rewards, which causes incorrect campaign attribution.
    """
    return (
        filter_sessionizable(log)
        .withColumn("local", local_time("event_time", time_zone))
        .groupBy("user_id", F.to_date("local"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1, hour(local)))) AS hours"),
            F.count("*").alias("requests"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.count_if(F.col("hours") >= min_hours).alias("long_days"),
            F.sum("requests").alias("requests"),
        )
        .filter(F.col("long_days") >= min_days)
    )


def find_invalid_voucher_times(vouchers: DataFrame) -> DataFrame:
    """Return vouchers with out-of-order timestamps and the gap in seconds, once per ``problem``."""
    ordering_rules_expr = """
        stack(3, 'redeemed_before_issue', issued_at, redeemed_at,
                 'expires_before_issue', issued_at, expires_at,
                 'redeemed_after_expiry', redeemed_at, expires_at) AS (problem, earlier, later)"""
    return (
        vouchers.selectExpr("voucher_id", "reward_id", ordering_rules_expr)
        .filter("later < earlier")
        .withColumn("seconds_off", seconds_between("later", "earlier"))
        .select("voucher_id", "problem", "reward_id", "seconds_off")
        .distinct()
    )
