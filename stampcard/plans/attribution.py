"""Attribution of issued rewards to the campaign views that led to them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id
from stampcard.functions.requests import (
    is_issue,
    is_view,
    issued_reward_id,
    viewed_campaign_id,
)
from stampcard.functions.times import WEEK, seconds_between
from stampcard.operators.asof import BLOCK_COLUMN, latest_event_within
from stampcard.operators.median import exact_median
from stampcard.operators.sessions import (
    DEFAULT_GAP,
    SESSION_KEY,
    SessionGap,
    TimeFrame,
    filter_sessionizable,
    tag_sessions,
)
from stampcard.plans.requests import deduplicate_mapping, with_campaigns
from stampcard.plans.session_reports import (
    collect_ids_per_session,
    get_session_touchpoints,
)
from stampcard.sources.scratch import materialize


def match_issues_to_latest_views(
    log: DataFrame, mapping: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Match each distinct issue to the user's latest view of a campaign containing its reward.

    The lookback window runs from ``lookback_seconds`` before the issue up to the issue itself. Ties
    are broken by lowest campaign id. ``campaign_id`` and ``viewed_at`` are null if no view matches.
    """
    touchpoints = (
        filter_sessionizable(log)
        .filter(is_view() | is_issue())
        .withColumns(
            {"viewed_id": viewed_campaign_id(), "reward_id": issued_reward_id()}
        )
        .select("user_id", "event_time", "viewed_id", "reward_id")
        .distinct()
        .join(deduplicate_mapping(mapping), "reward_id", "left")
        .selectExpr(
            "user_id",
            "event_time",
            "reward_id",
            "coalesce(viewed_id, campaign_id) AS campaign_id",
        )
    )
    candidates = latest_event_within(
        touchpoints,
        ["user_id", "campaign_id"],
        "event_time",
        F.isnull("reward_id"),
        lookback_seconds,
        together=["user_id"],
    )
    latest_view_sql = """
        max(struct(latest_event, -campaign_id, campaign_id))
            FILTER (WHERE latest_event IS NOT NULL AND campaign_id IS NOT NULL) AS winner"""
    return (
        candidates.groupBy("user_id", BLOCK_COLUMN, "event_time", "reward_id")
        .agg(F.expr(latest_view_sql))
        .selectExpr(
            "user_id",
            "event_time AS issued_at",
            "reward_id",
            "winner.campaign_id",
            "winner.latest_event AS viewed_at",
        )
    )


def attribute_last_view(
    log: DataFrame,
    mapping: DataFrame,
    lookback_seconds: int = WEEK,
    gap: SessionGap = DEFAULT_GAP,
) -> DataFrame:
    """Run ``match_issues_to_latest_views`` and flag in-session matches with ``same_session``."""
    attributed = match_issues_to_latest_views(log, mapping, lookback_seconds)
    issues = attributed.withColumn("event_time", F.col("issued_at"))
    return tag_sessions(issues, log, gap, among=is_issue()).selectExpr(
        *attributed.columns, "viewed_at >= session_start AS same_session"
    )


def compute_time_to_claim(
    log: DataFrame, mapping: DataFrame, lookback_seconds: int = WEEK
) -> DataFrame:
    """Compute each campaign's last-view attributed claim count and median and max time to claim."""
    delays = materialize(
        match_issues_to_latest_views(log, mapping, lookback_seconds)
        .filter("campaign_id IS NOT NULL")
        .select("campaign_id", seconds_between("viewed_at", "issued_at").alias("delay"))
    )
    medians = exact_median(delays, "campaign_id", "delay", bin_width=60)
    return (
        delays.groupBy("campaign_id")
        .agg(F.count("*").alias("claims"), F.max("delay").alias("max_seconds"))
        .join(medians, "campaign_id")
        .selectExpr("campaign_id", "claims", "median AS median_seconds", "max_seconds")
    )


def attribute_linear_credit(
    log: DataFrame, mapping: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Compute linear attribution credit per campaign and reward.

    Each distinct reward in a session is worth one unit of credit, split equally among the campaigns
    that contain it and were viewed in that session.
    """
    numeric_id_cols = {
        col_name: F.array_distinct(F.array_compact(F.transform(col_name, numeric_id)))
        for col_name in ("campaigns", "rewards")
    }
    ids_per_session = collect_ids_per_session(log, gap).withColumns(numeric_id_cols)
    viewed_campaigns = ids_per_session.select(
        *SESSION_KEY, F.explode("campaigns").alias("campaign_id")
    )
    return (
        ids_per_session.select(*SESSION_KEY, F.explode("rewards").alias("reward_id"))
        .join(deduplicate_mapping(mapping), "reward_id")
        .join(
            viewed_campaigns.hint("merge"), [*SESSION_KEY, "campaign_id"], "left_semi"
        )
        .withColumn(
            "sharers", F.count("*").over(Window.partitionBy(*SESSION_KEY, "reward_id"))
        )
        .groupBy("campaign_id", "reward_id")
        .agg(
            F.count("*").alias("sessions"),
            F.expr("count_if(sharers = 1) AS sole_sessions"),
            F.expr("sum(1 / sharers) AS credit"),
        )
    )


def compute_campaign_performance(
    log: DataFrame,
    mapping: DataFrame,
    campaigns: DataFrame,
    time_frame: TimeFrame,
    gap: SessionGap = DEFAULT_GAP,
) -> DataFrame:
    """Count views, sessions, users and driven sessions per campaign for a time frame's sessions."""
    touchpoints = get_session_touchpoints(log, gap).filter(time_frame.holds_session())
    campaign_names = campaigns.selectExpr("id AS campaign_id", "name AS campaign_name")
    return (
        with_campaigns(touchpoints, mapping)
        .groupBy("campaign_id", *SESSION_KEY)
        .agg(
            F.expr("sum(IF(campaign IS NULL, 0, requests)) AS views"),
            F.expr("bool_or(reward IS NOT NULL) AS driven"),
        )
        .filter("campaign_id IS NOT NULL AND views > 0")
        .groupBy("campaign_id")
        .agg(
            F.sum("views").alias("views"),
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("driven").alias("driven_sessions"),
        )
        .join(campaign_names, "campaign_id", "left")
        .select(
            "campaign_id",
            "campaign_name",
            "views",
            "sessions",
            "users",
            "driven_sessions",
        )
        .withColumn("driven_rate", F.col("driven_sessions") / F.col("sessions"))
    )
