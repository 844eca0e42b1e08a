"""Data quality checks for primary key, foreign key and not-null constraints."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id
from stampcard.functions.requests import (
    raw_campaign_id,
    is_issue,
    is_view,
    raw_reward_id,
)
from stampcard.sources.csv_records import split_records
from stampcard.sources.schemas import ForeignKey, Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the given DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def find_duplicate_keys(
    table: Table, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the ids that would be duplicated if ``incoming`` were appended to ``stored``.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting versions.
    """
    return (
        stored.withColumn("is_stored", F.lit(True))
        .unionByName(incoming.withColumn("is_stored", F.lit(False)))
        .groupBy(*table.columns)
        .agg(
            F.count("*").alias("copies"), F.count_if("is_stored").alias("stored_copies")
        )
        .groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("stored_copies").alias("stored_rows"),
            F.count("*").alias("distinct_rows"),
        )
        .filter("row_count > 1")
        .select(F.lit(table.name).alias("table_name"), "*")
    )


def count_missing_values(table: Table, df: DataFrame) -> DataFrame:
    """Return the total row count and null count for each required column."""
    column_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.isnull(name)).alias("rows_missing"),
        )
        for name in table.required
    ]
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def count_missing_fields(table: Table, records: DataFrame) -> DataFrame:
    """Run ``count_missing_values`` on CSV records with the expected field count, valid or not."""
    fields = split_records(records, table).filter(
        F.col("field_count") == len(table.columns)
    )
    return count_missing_values(table, fields)


def find_foreign_key_violations(
    key: ForeignKey, child: DataFrame, parent: DataFrame
) -> DataFrame:
    """Return non-null foreign key values missing from the parent table, with their row counts."""
    return (
        child.groupBy(F.col(key.column).alias("missing_id"))
        .agg(F.count(key.column).alias("row_count"))
        .join(parent.select("id"), F.expr("missing_id = id"), "left")
        .filter("missing_id IS NOT NULL AND id IS NULL")
        .select(
            F.lit(key.table).alias("table_name"),
            F.lit(key.column).alias("column_name"),
            "missing_id",
            "row_count",
        )
    )


def find_unknown_log_ids(
    log: DataFrame, campaigns: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Return raw ids in view and issue requests that match no known campaign or reward."""
    known_ids = campaigns.selectExpr("'campaign' AS kind", "id").unionByName(
        rewards.selectExpr("'reward' AS kind", "id")
    )
    return (
        log.filter(is_view() | is_issue())
        .withColumn("kind", F.when(is_view(), "campaign").otherwise("reward"))
        .withColumn("id_text", F.coalesce(raw_campaign_id(), raw_reward_id()))
        .withColumn("id", numeric_id(F.col("id_text")))
        .join(known_ids, ["kind", "id"], "left_anti")
        .groupBy(
            "kind",
            "id_text",
            F.expr("IF(id IS NULL, 'not_numeric', 'unknown') AS problem"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
