"""Derive current state, status history and a fact table from versioned transaction records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.times import (
    HOUR,
    LOCAL_ZONE,
    local_time,
    seconds_between,
    slot_start,
    week_start,
)
from stampcard.operators.ranking import max_row_per_group
from stampcard.operators.skew import HEAVY_KEY_ROWS, find_hot_keys

# For each id, the row that sorts last by these columns is the latest version.
VERSION_ORDER = ("updated_at", "status", "reward_campaign_id")


def get_latest_transactions(transactions: DataFrame, *aggs: Column) -> DataFrame:
    """Return the latest version of each transaction, with optional aggregates over all its rows."""
    return max_row_per_group(transactions, ["id"], VERSION_ORDER, *aggs)


def _filter_status_changes(df: DataFrame, *keys: str) -> DataFrame:
    """Keep each group's first row and any row whose status differs from the previous row."""
    window = Window.partitionBy(*keys).orderBy("updated_at", "status")
    return df.withColumn("previous_status", F.lag("status").over(window)).filter(
        "previous_status IS DISTINCT FROM status"
    )


def _assign_version_numbers(changes: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("updated_at", "status")
    next_change = F.lead(F.struct("updated_at", "status")).over(window)
    return changes.withColumns(
        {"version": F.row_number().over(window), "next": next_change}
    )


def _build_versions_for_skewed_ids(df: DataFrame) -> DataFrame:
    """Version ids too large for one task by partitioning by hour, then linking across hours."""
    bucket_keys = ["id", "hour"]
    hour_window = Window.partitionBy("id").orderBy("hour")
    df = df.distinct().withColumn("hour", slot_start("updated_at", HOUR))
    previous_bucket_status = max_row_per_group(
        df, bucket_keys, ["updated_at", "status"]
    ).select(*bucket_keys, F.lag("status").over(hour_window).alias("inherited_status"))
    changes = (
        _filter_status_changes(df, *bucket_keys)
        .join(previous_bucket_status, bucket_keys)
        .filter("coalesce(previous_status, inherited_status) IS DISTINCT FROM status")
    )
    bucket_boundaries = (
        changes.groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("changes"),
            F.expr("min(struct(updated_at, status)) AS first"),
        )
        .select(
            *bucket_keys,
            (F.sum("changes").over(hour_window) - F.col("changes"))
            .cast("int")
            .alias("versions_before"),
            F.lead("first").over(hour_window).alias("after_hour"),
        )
    )
    return (
        _assign_version_numbers(changes, *bucket_keys)
        .join(bucket_boundaries, bucket_keys)
        .withColumn("version", F.col("version") + F.col("versions_before"))
        .withColumn("next", F.coalesce("next", "after_hour"))
    )


def build_status_history(
    transactions: DataFrame, heavy_rows: int = HEAVY_KEY_ROWS
) -> DataFrame:
    """Build an SCD Type 2 status history per id, with validity intervals and ``next_status``.

    Rows are ordered by time, then status, and consecutive equal statuses form one version. Ids
    with about ``heavy_rows`` rows or more use a costlier path that splits them by hour to
    handle the skew.
    """
    updates = transactions.select("id", "status", "updated_at")
    skewed_ids = [key.id for key in find_hot_keys(updates, ["id"], heavy_rows)]
    is_skewed = F.col("id").isin(skewed_ids)
    versions = _assign_version_numbers(
        _filter_status_changes(updates.filter(~is_skewed), "id"), "id"
    )
    if skewed_ids:
        versions = versions.union(
            _build_versions_for_skewed_ids(updates.filter(is_skewed)).select(
                versions.columns
            )
        )
    return versions.selectExpr(
        "id",
        "version",
        "status",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "next IS NULL AS is_current",
        "next.status AS next_status",
    )


def aggregate_status_transitions(history: DataFrame) -> DataFrame:
    """Compute the count and duration of each transition in ``build_status_history`` output."""
    duration_seconds = seconds_between("valid_from", "valid_to")
    return (
        history.filter("NOT is_current")
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )


def enrich_transactions(
    transactions: DataFrame, rewards: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add ``reward_id``, ``reward_name``, ``campaign_id`` and ``campaign_name`` to every row.

    They are null where the reward or its campaign is missing or unknown.
    """
    reward_dim = rewards.selectExpr(
        "id AS reward_id", "reward_name", "campaign_id AS owner_id"
    )
    campaign_dim = campaigns.selectExpr("id AS campaign_id", "name AS campaign_name")
    return (
        transactions.join(reward_dim, F.expr("reward_campaign_id = reward_id"), "left")
        .join(campaign_dim, F.expr("owner_id = campaign_id"), "left")
        .drop("owner_id")
    )


def build_transaction_facts(enriched: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return ``enrich_transactions`` rows that have a campaign, adding local time and UTC week."""
    return (
        enriched.filter("campaign_id IS NOT NULL")
        .withColumn("local", local_time("updated_at", zone))
        .select(
            F.col("id").alias("transaction_id"),
            "status",
            "updated_at",
            "reward_id",
            "reward_name",
            "campaign_id",
            "campaign_name",
            F.to_date("local").alias("local_date"),
            F.hour("local").alias("local_hour"),
            week_start("updated_at").alias("week_start"),
        )
    )


def find_orphan_transactions(enriched: DataFrame) -> DataFrame:
    """Return the enriched rows excluded by ``build_transaction_facts``, with the reason."""
    return enriched.filter("campaign_id IS NULL").selectExpr(
        "id",
        "status",
        "updated_at",
        "reward_campaign_id",
        "IF(reward_id IS NULL, 'no_reward', 'no_campaign') AS reason",
    )
