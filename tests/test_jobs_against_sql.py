"""Tests that every job with an exact result matches its DuckDB reference query."""

import pytest

from stampcard.ingest import duckdb_sql as ingest_sql
from stampcard.ingest import jobs as ingest
from stampcard.plans import duckdb_sql as report_sql
from stampcard.plans import jobs as reports
from stampcard.quality import duckdb_sql as quality_sql
from stampcard.quality import jobs as quality
from stampcard.recommend import duckdb_sql as recommend_sql
from stampcard.recommend import jobs as recommend
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    reports.engagement_hotspots: report_sql.ENGAGEMENT_HOTSPOTS,
    reports.engagement_hotspots_local_range: report_sql.ENGAGEMENT_HOTSPOTS_LOCAL_RANGE,
    reports.top_hotspots_per_campaign: report_sql.TOP_HOTSPOTS_PER_CAMPAIGN,
    reports.hotspot_calls_batch: report_sql.HOTSPOT_CALLS_BATCH,
    reports.weekday_hour_heatmap: report_sql.WEEKDAY_HOUR_HEATMAP,
    reports.weekly_reward_performance: report_sql.WEEKLY_REWARD_PERFORMANCE,
    reports.weekly_reward_performance_filled: report_sql.WEEKLY_REWARD_PERFORMANCE_FILLED,
    reports.weekly_reward_leaderboard: report_sql.WEEKLY_REWARD_LEADERBOARD,
    reports.transaction_status_history: report_sql.TRANSACTION_STATUS_HISTORY,
    reports.transaction_status_transitions: report_sql.TRANSACTION_STATUS_TRANSITIONS,
    reports.transaction_fact_table: report_sql.TRANSACTION_FACT_TABLE,
    reports.classify_requests: report_sql.CLASSIFY_REQUESTS,
    reports.sessionize_requests: report_sql.SESSIONIZE_REQUESTS,
    reports.user_sessions: report_sql.USER_SESSIONS,
    reports.session_report: report_sql.SESSION_REPORT,
    reports.session_report_time_frame: report_sql.SESSION_REPORT_TIME_FRAME,
    reports.session_report_all_sessions: report_sql.SESSION_REPORT_ALL_SESSIONS,
    reports.session_report_view_first: report_sql.SESSION_REPORT_VIEW_FIRST,
    reports.session_campaign_reward_pairs: report_sql.SESSION_CAMPAIGN_REWARD_PAIRS,
    reports.session_gap_sensitivity: report_sql.SESSION_GAP_SENSITIVITY,
    reports.campaign_session_performance: report_sql.CAMPAIGN_SESSION_PERFORMANCE,
    reports.last_view_attribution: report_sql.LAST_VIEW_ATTRIBUTION,
    reports.campaign_time_to_claim: report_sql.CAMPAIGN_TIME_TO_CLAIM,
    reports.shared_credit_attribution: report_sql.SHARED_CREDIT_ATTRIBUTION,
    reports.daily_engagement: report_sql.DAILY_ENGAGEMENT,
    reports.rolling_active_users: report_sql.ROLLING_ACTIVE_USERS,
    reports.weekly_retention_cohorts: report_sql.WEEKLY_RETENTION_COHORTS,
    reports.user_engagement_profile: report_sql.USER_ENGAGEMENT_PROFILE,
    reports.reward_scorecard: report_sql.REWARD_SCORECARD,
    reports.voucher_dashboard_totals: report_sql.VOUCHER_DASHBOARD_TOTALS,
    reports.outstanding_vouchers_daily: report_sql.OUTSTANDING_VOUCHERS_DAILY,
    reports.campaign_funnel: report_sql.CAMPAIGN_FUNNEL,
    reports.campaign_audience_overlap: report_sql.CAMPAIGN_AUDIENCE_OVERLAP,
    reports.campaign_families: report_sql.CAMPAIGN_FAMILIES,
    quality.check_primary_keys: quality_sql.CHECK_PRIMARY_KEYS,
    quality.check_required_fields: quality_sql.CHECK_REQUIRED_FIELDS,
    quality.check_foreign_keys: quality_sql.CHECK_FOREIGN_KEYS,
    quality.check_log_ids: quality_sql.CHECK_LOG_IDS,
    quality.check_voucher_times: quality_sql.CHECK_VOUCHER_TIMES,
    quality.check_shared_accounts: quality_sql.CHECK_SHARED_ACCOUNTS,
    quality.mapping_reconciliation: quality_sql.MAPPING_RECONCILIATION,
    quality.voucher_log_reconciliation: quality_sql.VOUCHER_LOG_RECONCILIATION,
    quality.http_log_quarantine: quality_sql.HTTP_LOG_QUARANTINE,
    quality.csv_schema_inference: quality_sql.CSV_SCHEMA_INFERENCE,
    quality.log_delivery_lateness: quality_sql.LOG_DELIVERY_LATENESS,
    ingest.transaction_upsert: ingest_sql.TRANSACTION_UPSERT,
    ingest.reward_catalog_refresh: ingest_sql.REWARD_CATALOG_REFRESH,
    ingest.http_log_daily_merge: ingest_sql.HTTP_LOG_DAILY_MERGE,
    ingest.session_table_incremental: ingest_sql.SESSION_TABLE_INCREMENTAL,
    ingest.weekly_report_restatement: ingest_sql.WEEKLY_REPORT_RESTATEMENT,
    ingest.csv_stage_round_trip: ingest_sql.CSV_STAGE_ROUND_TRIP,
    recommend.reward_similarity_topk: recommend_sql.REWARD_SIMILARITY_TOPK,
    recommend.item_based_recommendations: recommend_sql.ITEM_BASED_RECOMMENDATIONS,
    recommend.related_rewards_walk: recommend_sql.RELATED_REWARDS_WALK,
    recommend.reward_bundle_rules: recommend_sql.REWARD_BUNDLE_RULES,
    recommend.popular_rewards_backtest: recommend_sql.POPULAR_REWARDS_BACKTEST,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, REFERENCE_SQL_BY_JOB[job])
