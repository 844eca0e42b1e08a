"""Batch evaluation of engagement report calls, each with a campaign and a UTC time range.

To avoid joining calls to individual transactions, each range is assembled from partial aggregates
computed once for the whole batch: full days, the full hours on either side of them, and the two
boundary hours. Hours are indexed in UTC from the Unix epoch and align with ``LOCAL_ZONE`` hours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.concurrency import run_concurrently
from stampcard.functions.times import (
    HOUR,
    next_microsecond,
    local_time,
    period_number,
    period_start,
)
from stampcard.operators.skew import repartition_for_fanout
from stampcard.sources.scratch import materialize

# Each day has one aggregate cell per hour (0-23), plus one for the full-day rollup.
CELL_KEYS = ("campaign_id", "day", "cell")
FULL_DAY_CELL = 24


def _to_partial_aggregates(hourly_counts_df: DataFrame, *keys: str) -> DataFrame:
    """Convert positive hourly counts (``n``) to partial aggregates.

    ``min(peak)`` selects the hour with the highest count, breaking ties by earliest hour.
    """
    return hourly_counts_df.filter("n > 0").selectExpr(
        *keys, "n AS total", "1L AS slots", "struct(-n AS rank, hour, n) AS peak"
    )


def _merge_partial_aggregates(partials_df: DataFrame, *keys: str) -> DataFrame:
    return partials_df.groupBy(*keys).agg(
        F.sum("total").alias("total"),
        F.sum("slots").alias("slots"),
        F.min("peak").alias("peak"),
    )


def _aggregate_cells(transactions_df: DataFrame) -> DataFrame:
    hourly_counts_df = transactions_df.groupBy("campaign_id", "hour").agg(
        F.count("*").alias("n")
    )
    cell_expr = f"explode(array(pmod(hour, 24), {FULL_DAY_CELL})) AS cell"
    return _merge_partial_aggregates(
        _to_partial_aggregates(
            hourly_counts_df, "campaign_id", "floor(hour / 24) AS day", cell_expr
        ),
        *CELL_KEYS,
    )


def _get_interior_aggregates(ranges_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Return the partial aggregates strictly between each range's boundary hours.

    Ranges are first clamped to the campaign's active dates, so open-ended ranges add no extra cost.
    """
    campaign_bounds_df = cells_df.groupBy("campaign_id").agg(
        F.expr("24 * min(day) AS active_from"),
        F.expr("24 * max(day) + 23 AS active_to"),
    )
    hours_of_day_expr = (
        "sequence(greatest(first - 24 * day, 0), least(last - 24 * day, 23))"
    )
    return (
        repartition_for_fanout(ranges_df, "call_id")
        .join(campaign_bounds_df, "campaign_id")
        .withColumn("first", F.expr("greatest(start_hour + 1, active_from)"))
        .withColumn("last", F.expr("least(stop_hour - 1, active_to)"))
        .filter("first <= last")
        .withColumn(
            "day", F.expr("explode(sequence(floor(first / 24), floor(last / 24)))")
        )
        .withColumn("hours", F.expr(hours_of_day_expr))
        .withColumn(
            "cell",
            F.expr(f"explode(IF(size(hours) = 24, array({FULL_DAY_CELL}), hours))"),
        )
        .join(cells_df, list(CELL_KEYS))
        .select("call_id", "total", "slots", "peak")
    )


def _get_boundary_aggregates(
    ranges_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return partial aggregates for each range's overlap with its start and stop hours.

    Each count is the difference between the hour's running counts at the end and start of the
    overlap. Hours that contain no range boundary are filtered out before sorting.
    """
    end_of_first_hour = F.least(
        "stop_time", period_start(F.col("start_hour") + 1, HOUR)
    )
    signed_boundaries_expr = """
        stack(3, start_hour, start_time, -1,
                 start_hour, first_stop, 1,
                 stop_hour, stop_time, int(stop_hour > start_hour)) AS (hour, time, sign)"""
    boundaries_df = ranges_df.withColumn("first_stop", end_of_first_hour).selectExpr(
        "call_id", "campaign_id", signed_boundaries_expr
    )
    join_keys = ["campaign_id", "hour", "time"]
    preceding_window = (
        Window.partitionBy("campaign_id", "hour")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_counts_df = (
        transactions_df.join(boundaries_df, ["campaign_id", "hour"], "left_semi")
        .selectExpr("campaign_id", "hour", "updated_at AS time", "false AS is_mark")
        .union(boundaries_df.selectExpr(*join_keys, "true"))
        .groupBy(join_keys)
        .agg(
            F.expr("count_if(NOT is_mark) AS rows"),
            F.bool_or("is_mark").alias("is_mark"),
        )
        .withColumn("earlier", F.sum("rows").over(preceding_window))
        .filter("is_mark AND earlier > 0")
    )
    hourly_counts_df = (
        boundaries_df.join(materialize(running_counts_df), join_keys)
        .groupBy("call_id", "hour")
        .agg(F.expr("sum(sign * earlier) AS n"))
    )
    return _to_partial_aggregates(hourly_counts_df, "call_id")


def evaluate_hotspot_calls(
    calls_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return the transaction count, number of active hours and peak hour for each call.

    ``transactions_df`` is the output of ``get_campaign_transactions``. Range bounds are inclusive.
    Calls with a null argument or a reversed range match no transactions.
    """
    transactions_df = transactions_df.withColumn(
        "hour", period_number("updated_at", HOUR)
    )
    ranges_df = (
        calls_df.filter("start_time <= end_time")
        .withColumn("stop_time", next_microsecond("end_time"))
        .withColumn("start_hour", period_number("start_time", HOUR))
        .withColumn("stop_hour", period_number("stop_time", HOUR))
    )
    steps = {
        "whole pieces": lambda: _get_interior_aggregates(
            ranges_df, materialize(_aggregate_cells(transactions_df))
        ),
        "cut pieces": lambda: _get_boundary_aggregates(ranges_df, transactions_df),
    }
    interior_df, boundary_df = run_concurrently(calls_df.sparkSession, steps).values()
    call_stats_df = _merge_partial_aggregates(
        interior_df.unionByName(boundary_df), "call_id"
    )
    return (
        calls_df.join(call_stats_df, "call_id", "left")
        .withColumn("peak_time", local_time(period_start(F.col("peak.hour"), HOUR)))
        .selectExpr(
            "call_id",
            "coalesce(total, 0) AS total_transactions",
            "coalesce(slots, 0) AS active_slots",
            "date(peak_time) AS peak_date",
            "hour(peak_time) AS peak_hour",
            "coalesce(peak.n, 0) AS peak_transactions",
        )
    )
