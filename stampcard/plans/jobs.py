"""Report jobs that run against the warehouse in ``data_dir``.

Jobs that write tables use ``output_dir``, or a temporary directory if none is given.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stampcard.concurrency import run_concurrently
from stampcard.functions.times import LOCAL_ZONE, WEEK, utc_literal
from stampcard.operators import sessions
from stampcard.operators.sessions import SessionGap, TimeFrame
from stampcard.plans import (
    attribution,
    campaigns,
    dashboard,
    engagement,
    estimates,
    hotspot_calls,
    hotspots,
    requests,
    session_gaps,
    session_reports,
    transactions,
    vouchers,
    weekly,
)
from stampcard.sources.warehouse import Warehouse, read_tables

GAP_SECONDS = sessions.DEFAULT_GAP.seconds
REPORT_TIME = "2019-09-11 06:00:00"


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("http_log")


def _mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("campaign_reward_mapping")


def _read_log_and_mapping(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "http_log", "campaign_reward_mapping")


def _read_transactions_and_rewards(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reward_transaction", "reward_campaign")


def _read_log_for_time_frame(
    spark: SparkSession, data_dir: str, frame: TimeFrame, gap: SessionGap
) -> DataFrame:
    return frame.requests_needed(
        partial(Warehouse(spark, data_dir).read_range, "http_log"), gap
    )


def _read_activity_between(
    spark: SparkSession, data_dir: str, start: str, end: str, zone: str = "UTC"
) -> DataFrame:
    bounds = utc_literal(start, zone), utc_literal(end, zone)
    transactions_in_range = Warehouse(spark, data_dir).read_range(
        "reward_transaction", *bounds
    )
    dimension_tables = read_tables(spark, data_dir, "reward_campaign", "campaign")
    return hotspots.get_campaign_transactions(transactions_in_range, *dimension_tables)


def _read_campaign_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "reward_transaction", "reward_campaign", "campaign"
    )
    return hotspots.get_campaign_transactions(*tables)


def engagement_hotspots(
    spark: SparkSession,
    data_dir: str,
    campaign_id: int = 1,
    start: str = "2019-08-01 00:00:00",
    end: str = "2019-08-31 23:59:59",
    top: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Find a campaign's busiest local dates and hours within an inclusive UTC range.

    Each call overwrites the ``engagement_hotspots`` table.
    """
    activity = _read_activity_between(spark, data_dir, start, end)
    hourly_counts = hotspots.engagement_hotspots(activity, campaign_id)
    stored_hotspots = Warehouse.for_output(spark, output_dir).replace(
        "engagement_hotspots", hourly_counts
    )
    return hotspots.sort_hotspots_by_count(stored_hotspots, top)


def engagement_hotspots_local_range(
    spark: SparkSession,
    data_dir: str,
    campaign_id: int = 1,
    start: str = "2019-08-01 00:00:00",
    end: str = "2019-08-31 23:59:59",
    zone: str = LOCAL_ZONE,
    top: int | None = None,
) -> DataFrame:
    """Find a campaign's busiest dates and hours within a range given in local time."""
    activity = _read_activity_between(spark, data_dir, start, end, zone)
    return hotspots.sort_hotspots_by_count(
        hotspots.engagement_hotspots(activity, campaign_id, zone), top
    )


def top_hotspots_per_campaign(
    spark: SparkSession, data_dir: str, top: int = 10, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Find the busiest local dates and hours for every campaign in a single run."""
    return hotspots.get_top_hotspots(
        _read_campaign_activity(spark, data_dir), top, zone
    )


def hotspot_calls_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all ``hotspot_call`` rows in one batch, each with its own campaign and range."""
    calls = Warehouse(spark, data_dir).read("hotspot_call")
    return hotspot_calls.evaluate_hotspot_calls(
        calls, _read_campaign_activity(spark, data_dir)
    )


def weekday_hour_heatmap(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build a heatmap of each campaign's activity by local weekday and hour."""
    return hotspots.build_weekday_hour_heatmap(
        _read_campaign_activity(spark, data_dir), zone
    )


def weekly_reward_performance(
    spark: SparkSession, data_dir: str, status: str = weekly.REDEEMED, zone: str = "UTC"
) -> DataFrame:
    """Count weekly redemptions per reward, with the change from its previous non-empty week."""
    counts = weekly.count_weekly_transactions(
        *_read_transactions_and_rewards(spark, data_dir), status, zone
    )
    return weekly.with_weekly_change(counts).orderBy(*weekly.REWARD_WEEK_KEYS)


def weekly_reward_performance_filled(
    spark: SparkSession, data_dir: str, status: str = weekly.REDEEMED, zone: str = "UTC"
) -> DataFrame:
    """Compute the week-over-week change in redemptions per reward, zero-filling missing weeks."""
    counts = weekly.count_weekly_transactions(
        *_read_transactions_and_rewards(spark, data_dir), status, zone
    )
    return weekly.with_weekly_change(weekly.fill_missing_weeks(counts))


def weekly_reward_leaderboard(
    spark: SparkSession, data_dir: str, top: int = 3, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Rank each campaign's most redeemed rewards per local week, by current transaction state."""
    return weekly.build_leaderboard(
        *_read_transactions_and_rewards(spark, data_dir), top, zone
    )


def transaction_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction's status history with validity intervals (SCD Type 2)."""
    history = transactions.build_status_history(
        Warehouse(spark, data_dir).read("reward_transaction")
    )
    output = Warehouse.for_output(spark, output_dir)
    return output.replace("transaction_history", history.drop("next_status"))


def transaction_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of transitions between each pair of statuses."""
    history = transactions.build_status_history(
        Warehouse(spark, data_dir).read("reward_transaction")
    )
    return transactions.aggregate_status_transitions(history)


def transaction_fact_table(
    spark: SparkSession,
    data_dir: str,
    zone: str = LOCAL_ZONE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write transactions enriched with reward, campaign and local time, partitioned by week.

    Rows with a missing reward or campaign are written to ``transaction_orphans``.
    """
    tables = read_tables(
        spark, data_dir, "reward_transaction", "reward_campaign", "campaign"
    )
    enriched = transactions.enrich_transactions(*tables)
    facts = transactions.build_transaction_facts(enriched, zone).hint(
        "rebalance", "week_start"
    )
    orphans = transactions.find_orphan_transactions(enriched)
    output = Warehouse.for_output(spark, output_dir)
    write_tasks = {
        "facts": lambda: output.replace(
            "transaction_facts", facts, partition_by=["week_start"]
        ),
        "orphans": lambda: output.replace("transaction_orphans", orphans),
    }
    return run_concurrently(spark, write_tasks)["facts"]


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the viewed campaign or the issued reward from each request."""
    classified = requests.with_raw_ids(_read_log(spark, data_dir))
    return classified.withColumnsRenamed(
        {"campaign": "campaign_id", "reward": "reward_id"}
    )


def sessionize_requests(
    spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Tag each request with its session number and bounds, and the user's previous request time."""
    return sessions.sessionize(_read_log(spark, data_dir), SessionGap(gap_seconds))


def user_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """List all sessions with their bounds and size, reading only user ids and timestamps."""
    return sessions.sessions(_read_log(spark, data_dir), SessionGap(gap_seconds))


def session_report(
    spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Report sessions with the campaigns viewed, the rewards issued, and whether they match."""
    return session_reports.session_report(
        *_read_log_and_mapping(spark, data_dir), SessionGap(gap_seconds)
    )


def session_report_time_frame(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-08-01",
    end: str = "2019-09-01",
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Report sessions that start in ``[start, end)`` (UTC), without truncating them."""
    frame = TimeFrame(start, end)
    gap = SessionGap(gap_seconds)
    log = _read_log_for_time_frame(spark, data_dir, frame, gap)
    mapping = _mapping(spark, data_dir)
    return session_reports.session_report(log, mapping, gap).filter(
        frame.holds_session()
    )


def session_report_all_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Report every session, including those with no campaign view or no issued reward."""
    return session_reports.build_all_sessions_report(
        *_read_log_and_mapping(spark, data_dir), SessionGap(gap_seconds)
    )


def session_report_view_first(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Report sessions, attributing a reward only to a strictly earlier campaign view.

    Inactivity of ``gap_seconds`` or more ends a session. If ``start`` and ``end`` (UTC) are given,
    only sessions that start in that time frame are reported, without truncating them.
    """
    gap = SessionGap(gap_seconds, inclusive=True)
    if start is None and end is None:
        return session_reports.build_view_first_report(
            *_read_log_and_mapping(spark, data_dir), gap
        )
    if start is None or end is None:
        raise ValueError("a time frame needs both its start and its end")
    frame = TimeFrame(start, end)
    log = _read_log_for_time_frame(spark, data_dir, frame, gap)
    mapping = _mapping(spark, data_dir)
    return session_reports.build_view_first_report(log, mapping, gap).filter(
        frame.holds_session()
    )


def session_campaign_reward_pairs(
    spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Pair each session's campaigns with its rewards, and flag the pairs in the mapping."""
    tables = _read_log_and_mapping(spark, data_dir)
    return session_reports.build_campaign_reward_pairs(*tables, SessionGap(gap_seconds))


def session_gap_sensitivity(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: Sequence[int] = (60, 300, 900, 1800, 3600, 21600),
) -> DataFrame:
    """Measure how session counts and attribution depend on the inactivity gap."""
    return session_gaps.compute_gap_sensitivity(
        *_read_log_and_mapping(spark, data_dir), gap_seconds
    )


def campaign_session_performance(
    spark: SparkSession,
    data_dir: str,
    start: str = "2019-08-01",
    end: str = "2019-09-01",
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Compute campaign performance metrics for sessions that start in ``[start, end)`` (UTC)."""
    frame = TimeFrame(start, end)
    gap = SessionGap(gap_seconds)
    log = _read_log_for_time_frame(spark, data_dir, frame, gap)
    lookup_tables = read_tables(spark, data_dir, "campaign_reward_mapping", "campaign")
    return attribution.compute_campaign_performance(log, *lookup_tables, frame, gap)


def last_view_attribution(
    spark: SparkSession, data_dir: str, lookback_seconds: int = WEEK
) -> DataFrame:
    """Attribute each reward to the user's last view of a mapped campaign in the lookback window."""
    return attribution.attribute_last_view(
        *_read_log_and_mapping(spark, data_dir), lookback_seconds
    )


def campaign_time_to_claim(
    spark: SparkSession, data_dir: str, lookback_seconds: int = WEEK
) -> DataFrame:
    """Compute the time from campaign view to reward claim for each campaign."""
    return attribution.compute_time_to_claim(
        *_read_log_and_mapping(spark, data_dir), lookback_seconds
    )


def shared_credit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the credit for each reward among the mapped campaigns viewed in the same session."""
    return attribution.attribute_linear_credit(*_read_log_and_mapping(spark, data_dir))


def daily_engagement(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count users, sessions, campaign views and issued rewards per local date."""
    return engagement.daily_engagement(
        engagement.aggregate_daily_user_activity(_read_log(spark, data_dir), zone)
    )


def rolling_active_users(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active user counts."""
    return engagement.count_rolling_active_users(
        engagement.get_user_active_days(_read_log(spark, data_dir), zone)
    )


def weekly_retention_cohorts(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    return engagement.retention_cohorts(
        engagement.get_user_active_days(_read_log(spark, data_dir), zone)
    )


def user_engagement_profile(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build one profile per user from their sessions, campaign views and vouchers."""
    log, issued_vouchers = read_tables(spark, data_dir, "http_log", "voucher")
    return engagement.user_profiles(
        engagement.aggregate_daily_user_activity(log, zone), log, issued_vouchers
    )


def reward_scorecard(
    spark: SparkSession, data_dir: str, report_time: str = REPORT_TIME
) -> DataFrame:
    """Report issued, redeemed and expired voucher counts and median time to redeem per reward."""
    tables = read_tables(spark, data_dir, "voucher", "reward_campaign")
    return vouchers.reward_scorecard(*tables, report_time)


def voucher_dashboard_totals(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate voucher totals for every combination of user tier, reward category and month."""
    return vouchers.build_voucher_cube(Warehouse(spark, data_dir).read("voucher"), zone)


def outstanding_vouchers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day count and value of outstanding vouchers per reward."""
    return vouchers.compute_daily_outstanding(
        Warehouse(spark, data_dir).read("voucher")
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each campaign's conversion funnel from view to reward claim to redemption."""
    return campaigns.build_conversion_funnel(
        *read_tables(
            spark,
            data_dir,
            "campaign",
            "http_log",
            "campaign_reward_mapping",
            "voucher",
        )
    )


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap between campaigns."""
    return campaigns.compute_audience_overlap(
        *read_tables(spark, data_dir, "http_log", "campaign")
    )


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns that are connected through shared rewards and compete for attribution."""
    return campaigns.find_campaign_families(
        *read_tables(spark, data_dir, "campaign_reward_mapping", "http_log")
    )


def campaign_conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visit ends in a reward from transitions between campaigns."""
    return campaigns.compute_conversion_probability(_read_log(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    report_time: str = REPORT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild all dashboard tables, publish them together, and return their sizes."""
    tables = dashboard.build_dashboard_tables(Warehouse(spark, data_dir), report_time)
    dashboard_dir = Warehouse.for_output(spark, output_dir).folder("dashboard")
    return dashboard.publish_dashboard(spark, tables, dashboard_dir)


def approx_campaign_reach(
    spark: SparkSession,
    data_dir: str,
    zone: str = LOCAL_ZONE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one sketch per campaign and day, and estimate daily, weekly and monthly reach."""
    sketches = estimates.build_daily_reach_sketches(_read_log(spark, data_dir), zone)
    stored_sketches = Warehouse.for_output(spark, output_dir).replace(
        "daily_reach_sketches", sketches
    )
    return estimates.estimate_reach_by_period(stored_sketches)


def approx_session_length_quantiles(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the median and upper quantiles of session length for each local date."""
    return estimates.estimate_session_length_quantiles(
        _read_log(spark, data_dir), zone=zone
    )


def approx_heavy_paths(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent request paths (heavy hitters), with approximate counts."""
    return estimates.find_frequent_paths(_read_log(spark, data_dir), min_share)


def sampled_user_sessions(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all sessions for a deterministic sample of users."""
    return sessions.sessions(
        estimates.sample_users(_read_log(spark, data_dir), fraction, seed)
    )
