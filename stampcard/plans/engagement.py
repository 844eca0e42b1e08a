"""User engagement metrics: active users, visit frequency and retention. All dates are local.

The reports take ``daily_activity_df``, which has one row per user and active date, so that multiple
reports can share a single scan of the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.requests import is_issue, is_view
from stampcard.functions.times import LOCAL_ZONE, local_date, week_start
from stampcard.operators.sessions import (
    DEFAULT_GAP,
    SessionGap,
    aggregate_activity_slots,
    assign_sessions,
    filter_sessionizable,
)
from stampcard.plans.requests import get_campaign_views
from stampcard.plans.vouchers import deduplicate_vouchers

ROLLING_DAYS = (1, 7, 28)


def count_events_per_slot(
    log_df: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Return sessionized activity slots with ``views`` and ``issues`` counts."""
    count_exprs = F.count_if(is_view()).alias("views"), F.count_if(is_issue()).alias(
        "issues"
    )
    return assign_sessions(aggregate_activity_slots(log_df, *count_exprs, gap=gap), gap)


def get_user_active_days(log_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the distinct active dates for each user.

    Use this instead of ``aggregate_daily_user_activity`` for reports that do not need sessions.
    """
    date_col = local_date("event_time", zone).alias("local_date")
    return filter_sessionizable(log_df).select("user_id", date_col).distinct()


def aggregate_daily_user_activity(
    log_df: DataFrame, zone: str = LOCAL_ZONE, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Aggregate activity by user and date. Sessions are counted on their start date."""
    return (
        count_events_per_slot(log_df, gap)
        .groupBy("user_id", local_date("first_time", zone).alias("local_date"))
        .agg(
            *[
                F.sum(col_name).alias(col_name)
                for col_name in ("requests", "views", "issues")
            ],
            F.count_if("opens_session").alias("sessions"),
            F.bool_or(F.isnull("previous_time")).alias("is_new"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def daily_engagement(daily_activity_df: DataFrame) -> DataFrame:
    """Count requests, views, issues, active users, new users and session starts per date."""
    return daily_activity_df.groupBy("local_date").agg(
        *[
            F.sum(col_name).alias(col_name)
            for col_name in ("requests", "views", "issues")
        ],
        F.count("*").alias("active_users"),
        F.count_if("is_new").alias("new_users"),
        F.sum("sessions").alias("sessions"),
    )


def count_rolling_active_users(daily_activity_df: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for every date.

    Only a user's latest visit as of each date is counted, so a sum can replace a distinct count.
    Visits are pre-aggregated by date and days until the user's next visit, and only that small
    aggregate is exploded across the following dates.
    """
    max_window_days = max(ROLLING_DAYS)
    next_visit = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    visit_counts_df = (
        daily_activity_df.selectExpr("user_id", "local_date AS day")
        .withColumn(
            "latest_for", F.least(F.datediff(next_visit, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "latest_for")
        .agg(F.count("*").alias("users"))
    )
    # Reference ``users`` here too so that both branches reuse the same shuffle of the log.
    calendar_df = (
        visit_counts_df.filter("users > 0")
        .agg(F.sequence(F.min("day"), F.max("day")).alias("dates"))
        .select(F.explode("dates").alias("local_date"))
    )
    exploded_df = visit_counts_df.selectExpr(
        "*", "explode(sequence(0, latest_for - 1)) AS age"
    ).selectExpr("date_add(day, age) AS local_date", "age", "users")
    agg_exprs = [
        F.expr(f"sum(IF(age < {days}, users, 0)) AS users_{days}d")
        for days in ROLLING_DAYS
    ]
    return (
        calendar_df.join(exploded_df, "local_date", "left")
        .groupBy("local_date")
        .agg(*agg_exprs)
        .withColumn("stickiness", F.try_divide("users_1d", f"users_{max_window_days}d"))
    )


def retention_cohorts(daily_activity_df: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    # All users in a cohort are active in its first week, so the maximum count is the cohort size.
    return (
        daily_activity_df.select("user_id", week_start("local_date").alias("week"))
        .repartition("user_id")
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def user_profiles(
    daily_activity_df: DataFrame, log_df: DataFrame, vouchers_df: DataFrame
) -> DataFrame:
    """Build one profile row per user with a session or a voucher.

    Each profile includes visit metrics, the most viewed campaign and voucher counts.
    """
    visit_stats_df = daily_activity_df.groupBy("user_id").agg(
        F.min("first_time").alias("first_seen"),
        F.max("last_time").alias("last_seen"),
        F.sum("sessions").alias("sessions"),
        F.count("*").alias("active_days"),
    )
    view_stats_df = (
        get_campaign_views(filter_sessionizable(log_df))
        .groupBy("user_id", "campaign_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("views"),
            F.expr(
                "min_by(campaign_id, struct(-count, campaign_id)) AS top_campaign_id"
            ),
        )
    )
    voucher_stats_df = (
        deduplicate_vouchers(
            vouchers_df.filter("user_id IS NOT NULL"), "user_id", "redeemed_at"
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("vouchers"),
            F.count("redeemed_at").alias("vouchers_redeemed"),
        )
    )
    return (
        visit_stats_df.join(view_stats_df.hint("merge"), "user_id", "left")
        .join(voucher_stats_df, "user_id", "full")
        .fillna(
            0, ["sessions", "active_days", "views", "vouchers", "vouchers_redeemed"]
        )
    )
