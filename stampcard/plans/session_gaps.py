"""Sensitivity of the session report to the inactivity gap that ends a session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.requests import is_issue, is_view
from stampcard.functions.times import seconds_between
from stampcard.operators.sessions import (
    SLOT_KEY,
    SessionGap,
    aggregate_activity_slots,
    user_timeline_window,
)
from stampcard.plans.requests import with_campaigns, with_raw_ids


def _slots_with_lookback(
    log: DataFrame, mapping: DataFrame, gap: SessionGap
) -> DataFrame:
    """Return activity slots with the session start cutoffs for reporting and attribution.

    ``reported_from`` is the latest a session can start and still include a view and an issue by
    the end of the slot. ``driven_from`` also requires both to belong to the same campaign. Neither
    depends on session boundaries.
    """

    def max_event_time_if(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("event_time")))

    def least_or_null(left: Column, right: Column) -> Column:
        return F.when(left <= right, left).when(right < left, right)

    campaign_window = Window.partitionBy("user_id", "campaign_id").orderBy("slot")
    user_window = user_timeline_window()
    requests = with_campaigns(with_raw_ids(log), mapping)
    time_aggs = max_event_time_if(is_view()).alias("view"), max_event_time_if(
        is_issue()
    ).alias("issue")
    return (
        aggregate_activity_slots(requests, *time_aggs, gap=gap, by=["campaign_id"])
        .withColumn(
            "match",
            least_or_null(
                F.max("view").over(campaign_window),
                F.max("issue").over(campaign_window),
            ),
        )
        .groupBy(*SLOT_KEY)
        .agg(
            F.min("first_time").alias("first_time"),
            *[F.max(name).alias(name) for name in ("last_time", "view", "issue")],
            F.expr("max(match) FILTER (WHERE campaign_id IS NOT NULL) AS match"),
        )
        .withColumns(
            {
                "previous_time": F.lag("last_time").over(user_window),
                "next_time": F.lead("first_time").over(user_window),
                "view": F.max("view").over(user_window),
                "issue": F.max("issue").over(user_window),
                "driven_from": F.max("match").over(user_window),
            }
        )
        .withColumn("reported_from", least_or_null(F.col("view"), F.col("issue")))
    )


def compute_gap_sensitivity(
    log: DataFrame, mapping: DataFrame, gap_seconds: Sequence[int]
) -> DataFrame:
    """Compute total, reported and attributed session counts and mean session length per gap.

    All gaps are evaluated in a single pass over the log. Each session is counted at its last slot.
    """
    gaps = [SessionGap(seconds) for seconds in sorted(set(gap_seconds))]
    first_time = F.col("first_time")
    last_time = F.col("last_time")

    def session_start_if_last_slot(gap: SessionGap) -> Column:
        start_marker = F.when(
            gap.separates(F.col("previous_time"), first_time), first_time
        )
        is_last_slot = gap.separates(last_time, F.col("next_time"))
        return F.when(is_last_slot, F.max(start_marker).over(user_timeline_window()))

    def build_gap_metrics(gap: SessionGap) -> Column:
        session_start = F.col(f"start_{gap.seconds}")
        return F.struct(
            F.lit(gap.seconds).alias("gap_seconds"),
            F.count(session_start).alias("sessions"),
            F.count_if(F.col("reported_from") >= session_start).alias(
                "reported_sessions"
            ),
            F.count_if(F.col("driven_from") >= session_start).alias("driven_sessions"),
            F.avg(seconds_between(session_start, last_time)).alias("mean_seconds"),
        )

    return (
        _slots_with_lookback(log, mapping, gaps[0])
        .withColumns(
            {f"start_{gap.seconds}": session_start_if_last_slot(gap) for gap in gaps}
        )
        .agg(F.array(*map(build_gap_metrics, gaps)).alias("figures"))
        .select(F.inline("figures"))
    )
