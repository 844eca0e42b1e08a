"""Session-level reports on campaign views, issued rewards and attribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id
from stampcard.functions.requests import is_issue, is_view
from stampcard.operators.sessions import (
    DEFAULT_GAP,
    SESSION_KEY,
    SessionGap,
    aggregate_activity_runs,
    aggregate_activity_slots,
    assign_sessions,
    tag_sessions,
)
from stampcard.operators.skew import repartition_for_fanout
from stampcard.plans.requests import deduplicate_mapping, with_campaigns, with_raw_ids

HAS_VIEW_AND_ISSUE = "size(campaigns) > 0 AND size(rewards) > 0"


def _extract_ids_with_prefix(prefix: str) -> Column:
    return F.expr(
        f"transform(filter(ids, id -> startswith(id, '{prefix}')), id -> substr(id, 2))"
    )


def collect_ids_per_run(log: DataFrame, gap: SessionGap = DEFAULT_GAP) -> DataFrame:
    """Collect each activity run's distinct raw ids into ``campaigns`` and ``rewards`` arrays."""
    # One set of prefixed ids is cheaper to shuffle and merge than two sets.
    prefixed_log = with_raw_ids(log).withColumn(
        "id", F.expr("coalesce('c' || campaign, 'r' || reward)")
    )
    return (
        aggregate_activity_runs(prefixed_log, F.collect_set("id").alias("ids"), gap=gap)
        .withColumns(
            {
                "campaigns": _extract_ids_with_prefix("c"),
                "rewards": _extract_ids_with_prefix("r"),
            }
        )
        .drop("ids")
    )


def _union_arrays(column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(column))).alias(column)


def collect_ids_per_session(log: DataFrame, gap: SessionGap = DEFAULT_GAP) -> DataFrame:
    """Collect the distinct raw ids of each session that has both a view and an issue."""
    return (
        assign_sessions(collect_ids_per_run(log, gap), gap)
        .groupBy(*SESSION_KEY, "session_id")
        .agg(
            F.max("last_time").alias("session_end"),
            _union_arrays("campaigns"),
            _union_arrays("rewards"),
        )
        .filter(HAS_VIEW_AND_ISSUE)
    )


def get_session_touchpoints(log: DataFrame, gap: SessionGap = DEFAULT_GAP) -> DataFrame:
    """Aggregate views and issues by user, slot and raw id, and tag each row with its session."""
    touchpoints = with_raw_ids(log.filter(is_view() | is_issue()))
    slots = aggregate_activity_slots(touchpoints, gap=gap, by=["campaign", "reward"])
    return tag_sessions(slots.withColumn("event_time", F.col("first_time")), log, gap)


def is_driven() -> Column:
    """Return whether a session viewed a campaign mapped to one of its issued rewards.

    ``claimed`` holds the campaigns mapped to those rewards. Checking it for overlap with the
    viewed campaigns avoids generating every campaign-reward pair.
    """
    return F.arrays_overlap(
        F.array_compact(F.transform("campaigns", numeric_id)), "claimed"
    )


def build_attributed_sessions(
    runs: DataFrame, mapping: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Merge runs in the ``collect_ids_per_run`` schema into sessions with ids and ``driven``."""
    campaigns_by_reward = mapping.groupBy("reward_id").agg(
        F.collect_set("campaign_id").alias("claimed")
    )
    # Explode rewards to join the mapping. Only a run's first row keeps its requests and campaigns.
    return (
        assign_sessions(runs, gap)
        .selectExpr("*", "posexplode_outer(rewards) AS (place, reward)")
        .selectExpr(
            *SESSION_KEY,
            "last_time",
            "reward",
            "IF(place > 0, 0, requests) AS requests",
            "IF(place > 0, NULL, campaigns) AS campaigns",
        )
        .join(
            campaigns_by_reward,
            numeric_id(F.col("reward")) == F.col("reward_id"),
            "left",
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("last_time").alias("session_end"),
            F.sum("requests").alias("requests"),
            _union_arrays("campaigns"),
            F.collect_set("reward").alias("rewards"),
            F.flatten(F.collect_set("claimed")).alias("claimed"),
        )
        .withColumn("driven", is_driven())
        .drop("claimed")
    )


def _format_id_list(column: str) -> Column:
    return F.when(F.size(column) > 0, F.array_join(F.sort_array(column), ","))


def format_report(sessions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the report columns. Ids are sorted as strings and comma-separated, or null if none."""
    return sessions.select(
        *SESSION_KEY,
        "session_end",
        *extra_columns,
        _format_id_list("campaigns").alias("campaigns"),
        _format_id_list("rewards").alias("rewards_issued"),
        F.col("driven").alias("reward_driven_by_campaign_view"),
    )


def session_report(
    log: DataFrame, mapping: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Report sessions with both a view and an issue. Attribution ignores event order."""
    sessions = build_attributed_sessions(collect_ids_per_run(log, gap), mapping, gap)
    return format_report(sessions.filter(HAS_VIEW_AND_ISSUE))


def build_all_sessions_report(
    log: DataFrame, mapping: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Build the session report for all sessions, including their request counts."""
    return format_report(
        build_attributed_sessions(collect_ids_per_run(log, gap), mapping, gap),
        "requests",
    )


def build_view_first_report(
    log: DataFrame, mapping: DataFrame, gap: SessionGap
) -> DataFrame:
    """Build the session report, attributing a reward only to a strictly earlier view."""
    session_columns = [*SESSION_KEY, "session_end"]
    distinct_ids = (
        get_session_touchpoints(log, gap)
        .groupBy(*session_columns, "campaign", "reward")
        .agg(
            F.expr("min(IF(campaign IS NULL, NULL, first_time)) AS first_view"),
            F.expr("max(IF(reward IS NULL, NULL, last_time)) AS last_issue"),
        )
        .repartition(*SESSION_KEY)
    )
    campaign_window = Window.partitionBy(*SESSION_KEY, "campaign_id")
    driven_expr = (
        "count_if(campaign_id IS NOT NULL AND first_view < last_issue) > 0 AS driven"
    )
    sessions = (
        with_campaigns(distinct_ids, mapping)
        .withColumn("first_view", F.min("first_view").over(campaign_window))
        .groupBy(session_columns)
        .agg(
            F.collect_set("campaign").alias("campaigns"),
            F.collect_set("reward").alias("rewards"),
            F.expr(driven_expr),
        )
    )
    return format_report(sessions.filter(HAS_VIEW_AND_ISSUE))


def build_campaign_reward_pairs(
    log: DataFrame, mapping: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Return every viewed campaign and issued reward pair per session, with an ``is_mapped`` flag.

    The output requires the full cross product. Ids are deduplicated first, and rows are
    repartitioned by session and campaign to spread a long session's fan-out across tasks.
    """
    session_columns = ["user_id", "session_id", "session_start", "session_end"]
    viewed_campaigns = collect_ids_per_session(log, gap).select(
        *session_columns, F.explode("campaigns").alias("campaign_id"), "rewards"
    )
    mapped_pairs = deduplicate_mapping(mapping).toDF("mapped_campaign", "mapped_reward")
    join_condition = [
        numeric_id(F.col("campaign_id")) == F.col("mapped_campaign"),
        numeric_id(F.col("reward_id")) == F.col("mapped_reward"),
    ]
    return (
        repartition_for_fanout(viewed_campaigns, "user_id", "session_id", "campaign_id")
        .select(
            *session_columns, "campaign_id", F.explode("rewards").alias("reward_id")
        )
        .join(mapped_pairs, join_condition, "left")
        .selectExpr(
            *session_columns,
            "campaign_id",
            "reward_id",
            "mapped_reward IS NOT NULL AS is_mapped",
        )
    )
