"""Reports on campaign conversion, audience overlap and campaign families."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.requests import issued_reward_id, viewed_campaign_id
from stampcard.operators.components import connected_components
from stampcard.operators.cooccurrence import count_shared_users
from stampcard.operators.markov import compute_success_probability
from stampcard.operators.sessions import (
    DEFAULT_GAP,
    SESSION_KEY,
    SLOT_KEY,
    SessionGap,
    aggregate_activity_slots,
    assign_sessions,
    filter_sessionizable,
    with_slot,
)
from stampcard.plans.requests import (
    get_campaign_views,
    deduplicate_mapping,
    get_reward_issues,
)
from stampcard.sources.scratch import materialize


def build_conversion_funnel(
    campaigns: DataFrame, log: DataFrame, mapping: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Count the users who viewed each campaign, then claimed one of its rewards, then redeemed it.

    Consecutive steps may share a timestamp. Each step is aggregated to one timestamp per user and
    campaign before the steps are compared, which avoids a row-level join of views and issues.
    """
    log = filter_sessionizable(log)
    join_keys = ["user_id", "reward_id"]
    redemptions = (
        vouchers.select(*join_keys, "redeemed_at")
        .dropna()
        .groupBy(*join_keys)
        .agg(F.max("redeemed_at").alias("last_redeemed"))
    )
    claims = (
        get_reward_issues(log)
        .join(materialize(redemptions), join_keys, "left")
        .join(deduplicate_mapping(mapping), "reward_id")
        .selectExpr(
            "user_id",
            "campaign_id",
            "event_time AS claim",
            "IF(event_time <= last_redeemed, event_time, NULL) AS redeemed_claim",
        )
    )
    funnel_counts = (
        get_campaign_views(log)
        .unionByName(claims, allowMissingColumns=True)
        .groupBy("campaign_id", "user_id")
        .agg(
            F.min("event_time").alias("first_view"),
            F.max("claim").alias("last_claim"),
            F.max("redeemed_claim").alias("last_redeemed_claim"),
        )
        .groupBy("campaign_id")
        .agg(
            F.count("first_view").alias("viewers"),
            F.expr("count_if(last_claim >= first_view) AS claimers"),
            F.expr("count_if(last_redeemed_claim >= first_view) AS redeemers"),
        )
    )
    return (
        campaigns.selectExpr("id AS campaign_id")
        .join(funnel_counts, "campaign_id", "left")
        .fillna(0)
    )


def compute_audience_overlap(log: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute audience sizes and Jaccard index for each pair of known campaigns sharing a viewer."""
    audiences = (
        get_campaign_views(log.filter("user_id IS NOT NULL"))
        .selectExpr("user_id", "campaign_id AS item")
        .join(campaigns.selectExpr("id AS item"), "item", "left_semi")
        .distinct()
    )
    # A campaign's largest overlap is with itself, so the maximum equals its audience size.
    audience_size = F.max("shared_users")
    return (
        count_shared_users(audiences)
        .withColumn("users_a", audience_size.over(Window.partitionBy("item_a")))
        .withColumn("users_b", audience_size.over(Window.partitionBy("item_b")))
        .filter("item_a < item_b")
        .selectExpr(
            "item_a AS campaign_a",
            "item_b AS campaign_b",
            "users_a",
            "users_b",
            "shared_users",
            "shared_users / (users_a + users_b - shared_users) AS jaccard",
        )
    )


def find_campaign_families(mapping: DataFrame, log: DataFrame) -> DataFrame:
    """Assign each mapped campaign to a family: its connected component through shared rewards."""
    pairs = deduplicate_mapping(mapping)
    # Linking a reward's campaigns to the lowest id gives the same components as linking all pairs.
    anchors = pairs.groupBy("reward_id").agg(F.min("campaign_id").alias("anchor"))
    edges = pairs.join(anchors, "reward_id").select("campaign_id", "anchor")
    components = materialize(
        connected_components(edges).toDF("campaign_id", "family_id")
    )
    family_sizes = components.groupBy("family_id").agg(
        F.count("*").alias("family_campaigns")
    )
    reward_counts = (
        anchors.join(components.toDF("anchor", "family_id"), "anchor")
        .join(get_reward_issues(log).groupBy("reward_id").count(), "reward_id", "left")
        .groupBy("family_id")
        .agg(
            F.count("*").alias("family_rewards"),
            F.zeroifnull(F.sum("count")).alias("family_issues"),
        )
    )
    return components.join(
        family_sizes.join(reward_counts, "family_id"), "family_id"
    ).select(
        "campaign_id",
        "family_id",
        "family_campaigns",
        "family_rewards",
        "family_issues",
    )


def _count_campaign_transitions(log: DataFrame, gap: SessionGap) -> DataFrame:
    """Count transitions from each campaign to another campaign, an issue or a drop-off.

    A session's path is its views ordered by time, then id, up to its first issue. Views are sorted
    only within their slot; a slot's last view links to the first view in the session's later slots.
    """
    events = log.withColumns(
        {"campaign_id": viewed_campaign_id(), "reward_id": issued_reward_id()}
    )
    slots = aggregate_activity_slots(
        events,
        F.expr("min(IF(reward_id IS NULL, NULL, event_time)) AS first_issue"),
        F.expr(
            "min(IF(campaign_id IS NULL, NULL, struct(event_time, campaign_id))) AS first_view"
        ),
        gap=gap,
    )
    descending_window = Window.partitionBy(*SESSION_KEY).orderBy(F.desc("slot"))
    full_session_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_slots_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    slot_lookahead = assign_sessions(slots, gap).select(
        *SLOT_KEY,
        F.min("first_issue").over(full_session_window).alias("first_issue"),
        F.min("first_view").over(later_slots_window).alias("view_after_slot"),
    )
    slot_window = Window.partitionBy(*SLOT_KEY).orderBy("event_time", "campaign_id")
    next_in_slot = F.lead(F.struct("event_time", "campaign_id")).over(slot_window)
    return (
        with_slot(get_campaign_views(log).distinct(), gap)
        .join(slot_lookahead.hint("merge"), list(SLOT_KEY))
        .filter("first_issue IS NULL OR event_time <= first_issue")
        .withColumn("next", F.coalesce(next_in_slot, "view_after_slot"))
        .selectExpr(
            "campaign_id AS state",
            "IF(next.event_time > first_issue, NULL, next.campaign_id) AS next_state",
            "first_issue",
        )
        .filter("next_state IS DISTINCT FROM state")
        .withColumn("success", F.isnull("next_state") & F.isnotnull("first_issue"))
        .groupBy("state", "next_state", "success")
        .agg(F.count("*").alias("moves"))
    )


def compute_conversion_probability(
    log: DataFrame, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Compute the probability that a visit to each campaign leads to an issue, even indirectly."""
    transitions = materialize(_count_campaign_transitions(log, gap))
    return (
        transitions.groupBy("state")
        .agg(
            F.sum("moves").alias("visits"),
            F.expr("sum(IF(success, moves, 0)) AS direct_successes"),
        )
        .join(compute_success_probability(transitions), "state")
        .withColumnRenamed("state", "campaign_id")
    )
