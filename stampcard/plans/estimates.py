"""Approximate log metrics computed from sketches and samples, with known error bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.times import LOCAL_ZONE, local_date, seconds_between
from stampcard.operators.sessions import (
    DEFAULT_GAP,
    SessionGap,
    filter_sessionizable,
    sessions,
)
from stampcard.operators.skew import get_shuffle_partitions
from stampcard.plans.requests import get_campaign_views
from stampcard.sources.scratch import materialize

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_PRECISION = 14

# Limits the relative rank error of approximate quantiles to 0.1%.
QUANTILE_ACCURACY = 1_000
PERCENTILES = (50, 90, 99)

# These sizes keep a frequent-items sketch's count error below 0.05% of its input row count.
MAX_TRACKED_PATHS = 10_000
MAX_REPORTED_PATHS = 4_000
PATH_COUNT_ERROR = 0.0005


def build_daily_reach_sketches(log_df: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return exact view counts and a mergeable HLL viewer sketch per campaign and local date."""
    # Hash user IDs first: the sketch ignores the empty string, which is a valid user ID.
    return (
        get_campaign_views(filter_sessionizable(log_df))
        .groupBy("campaign_id", local_date("event_time", zone).alias("local_date"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg(F.xxhash64("user_id"), REACH_PRECISION).alias("sketch"),
        )
    )


def estimate_reach_by_period(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches to views and estimated viewers per campaign by day, week and month."""
    periods_expr = """
        stack(3, 'day', local_date,
                 'week', trunc(local_date, 'week'),
                 'month', trunc(local_date, 'month')) AS (period, period_start)"""
    return (
        sketches_df.selectExpr("campaign_id", periods_expr, "views", "sketch")
        .groupBy("campaign_id", "period", "period_start")
        .agg(
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"),
        )
    )


def estimate_session_length_quantiles(
    log_df: DataFrame, gap: SessionGap = DEFAULT_GAP, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count sessions and estimate their duration percentiles in seconds, by local start date."""
    duration_seconds = seconds_between("session_start", "session_end")
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        sessions(log_df, gap)
        .groupBy(local_date("session_start", zone).alias("local_date"))
        .agg(
            F.count("*").alias("sessions"),
            F.percentile_approx(
                duration_seconds, probabilities, QUANTILE_ACCURACY
            ).alias("lengths"),
        )
        .selectExpr(
            "local_date",
            "sessions",
            *[
                f"lengths[{i}] AS p{percentile}_seconds"
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def find_frequent_paths(log_df: DataFrame, min_share: float) -> DataFrame:
    """Return estimated counts for all method/path pairs with at least ``min_share`` of requests.

    Results may include false positives up to ``2 * PATH_COUNT_ERROR`` below the threshold. Only
    sketches are shuffled, regardless of path cardinality. They are merged in shards so that no
    single task has to merge every sketch.
    """
    if min_share <= PATH_COUNT_ERROR:
        raise ValueError(
            f"min_share must exceed the sketch's error of {PATH_COUNT_ERROR}"
        )
    shard_counts_df = materialize(
        log_df.filter("http_method IS NOT NULL AND http_path IS NOT NULL")
        .select(
            F.pmod(F.spark_partition_id(), F.lit(get_shuffle_partitions(log_df))).alias(
                "shard"
            ),
            F.to_json(F.struct("http_method", "http_path")).alias("route"),
        )
        .groupBy("shard")
        .agg(
            F.count("*").alias("requests"),
            F.expr(
                f"approx_top_k(route, {MAX_REPORTED_PATHS}, {MAX_TRACKED_PATHS}) AS frequent"
            ),
        )
    )
    return (
        shard_counts_df.select(F.inline("frequent"))
        .groupBy("item")
        .agg(F.sum("count").alias("requests"))
        .withColumn(
            "total_requests", shard_counts_df.select(F.sum("requests")).scalar()
        )
        .filter(
            F.col("requests")
            >= F.col("total_requests") * (min_share - PATH_COUNT_ERROR)
        )
        .withColumn(
            "route", F.from_json("item", "http_method string, http_path string")
        )
        .select("route.*", "requests", "total_requests")
    )


def sample_users(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the users.

    Sampling is deterministic and depends only on ``user_id`` and ``seed``.
    """
    normalized_hash = F.xxhash64("user_id", F.lit(seed)) / 2.0**64 + 0.5
    return df.filter(normalized_hash <= fraction)
