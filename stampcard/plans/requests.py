"""Extract campaign views and reward issues from the request log and map them to campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id
from stampcard.functions.requests import (
    raw_campaign_id,
    is_issue,
    is_view,
    issued_reward_id,
    raw_reward_id,
    viewed_campaign_id,
)


def with_raw_ids(log: DataFrame) -> DataFrame:
    """Add the raw id string of the viewed ``campaign`` or issued ``reward`` to each request."""
    return log.withColumns({"campaign": raw_campaign_id(), "reward": raw_reward_id()})


def get_campaign_views(log: DataFrame) -> DataFrame:
    """Return ``user_id``, ``event_time`` and ``campaign_id`` for views with a numeric id."""
    return (
        log.filter(is_view())
        .select("user_id", "event_time", viewed_campaign_id().alias("campaign_id"))
        .filter("campaign_id IS NOT NULL")
    )


def get_reward_issues(log: DataFrame) -> DataFrame:
    """Return ``user_id``, ``event_time`` and ``reward_id`` for reward issues with a numeric id."""
    return (
        log.filter(is_issue())
        .select("user_id", "event_time", issued_reward_id().alias("reward_id"))
        .filter("reward_id IS NOT NULL")
    )


def deduplicate_mapping(mapping: DataFrame) -> DataFrame:
    """Return distinct, non-null campaign-reward pairs so joins produce no duplicate matches."""
    return mapping.select("campaign_id", "reward_id").dropna().distinct()


def with_campaigns(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Resolve raw ids to ``campaign_id``, returning one row per input row and matching campaign.

    A view matches the viewed campaign, and an issue matches every campaign mapped to its reward.
    Unmatched rows appear once with a null ``campaign_id``.
    """
    return (
        df.withColumn("reward_id", numeric_id(F.col("reward")))
        .join(deduplicate_mapping(mapping), "reward_id", "left")
        .withColumn(
            "campaign_id", F.coalesce("campaign_id", numeric_id(F.col("campaign")))
        )
    )
