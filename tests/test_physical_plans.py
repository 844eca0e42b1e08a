"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest

from stampcard.functions.times import WEEK
from stampcard.plans import jobs as reports
from stampcard.plans.attribution import match_issues_to_latest_views
from stampcard.quality import jobs as quality
from stampcard.recommend import jobs as recommend
from stampcard.session import temporary_settings
from stampcard.sources.csv_records import parsed_exports
from stampcard.sources.log_lines import parse_valid_requests
from stampcard.sources.schemas import LOADED_TABLES, MAPPING
from stampcard.sources.text import read_lines
from stampcard.sources.warehouse import Warehouse, read_tables
from tests.support import write_lines

DISABLE_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        reports.session_report,
        reports.session_report_view_first,
        reports.session_campaign_reward_pairs,
        reports.sessionize_requests,
        reports.last_view_attribution,
        reports.campaign_session_performance,
        reports.campaign_funnel,
        reports.campaign_audience_overlap,
        reports.hotspot_calls_batch,
        reports.weekly_reward_performance,
        reports.reward_scorecard,
        quality.voucher_log_reconciliation,
        recommend.reward_similarity_topk,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_unscalable_operators(spark, awkward, plan_of, job):
    with temporary_settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        plan = plan_of(job(spark, awkward))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (
            reports.engagement_hotspots_local_range,
            "LessThanOrEqual(updated_at,2019-08-31T15:59:59",
        ),
        (reports.engagement_hotspots_local_range, "EqualTo(campaign_id,1)"),
        (reports.weekly_reward_performance, "EqualTo(status,redeemed)"),
        (
            reports.session_report_time_frame,
            "GreaterThanOrEqual(event_time,2019-07-31T23:55)",
        ),
        (
            reports.session_report_time_frame,
            "LessThanOrEqual(event_time,2019-09-01T00:00)",
        ),
        (reports.campaign_audience_overlap, "StringStartsWith(http_path,/campaigns/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward, plan_of, job, pushed):
    filters = re.findall(r"PushedFilters: \[(.*?)\]", plan_of(job(spark, awkward)))
    assert pushed in ", ".join(filters)


def test_date_ranges_prune_partitions(spark, awkward, plan_of, tmp_path):
    partitioned_warehouse = Warehouse(spark, str(tmp_path))
    for table in LOADED_TABLES:
        partitioned_warehouse.append(
            table.name, Warehouse(spark, awkward).read(table.name)
        )
    for job, table in (
        (reports.engagement_hotspots_local_range, "reward_transaction"),
        (reports.session_report_time_frame, "http_log"),
        (reports.campaign_session_performance, "http_log"),
    ):
        scan_pattern = rf"{table}.parquet\], PartitionFilters: \[(.*?)\]"
        filters = re.findall(scan_pattern, plan_of(job(spark, str(tmp_path))))
        assert filters and all(
            " >= 2019-0" in expr and " <= 2019-0" in expr for expr in filters
        )


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (reports.reward_scorecard, "voucher", 1),
        (reports.shared_credit_attribution, "http_log", 1),
        (reports.last_view_attribution, "http_log", 2),
    ],
)
def test_plan_branches_reuse_scans(spark, awkward, plan_of, job, table, scans):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert plan_of(job(spark, awkward)).count(f"{table}.parquet") == scans


def test_short_lookback_uses_single_scan_and_window(spark, awkward, plan_of):
    log_df, mapping_df = read_tables(spark, awkward, "http_log", MAPPING.name)
    plan = plan_of(
        match_issues_to_latest_views(log_df, mapping_df, lookback_seconds=300)
    )
    assert (plan.count("http_log.parquet"), plan.count("Window ")) == (1, 1)
    # The downstream streaming aggregation must not share task memory with the window's sort.
    assert "Window" not in plan.split("Exchange")[0]


def test_candidate_matching_and_ranking_share_one_shuffle(spark, awkward, plan_of):
    log_df, mapping_df = read_tables(spark, awkward, "http_log", MAPPING.name)
    with temporary_settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        last_stage, *_ = plan_of(
            match_issues_to_latest_views(log_df, mapping_df, WEEK)
        ).split("Exchange")
    assert "Window" in last_stage and "Join" not in last_stage


def test_user_sessions_prunes_unused_columns(spark, awkward, plan_of):
    schemas = re.findall(
        "ReadSchema: (.*)", plan_of(reports.user_sessions(spark, awkward))
    )
    assert schemas == ["struct<event_time:timestamp_ntz,user_id:string>"]


def test_session_report_scans_log_once_and_aggregates_before_shuffle(
    spark, awkward, plan_of
):
    plan_above_scan, _ = plan_of(reports.session_report(spark, awkward)).split(
        "http_log.parquet"
    )
    assert "partial_min(event_time" in plan_above_scan.split("Exchange")[-1]


def test_log_lines_are_split_once_and_never_shuffled(spark, plan_of, tmp_path):
    plan = plan_of(
        parse_valid_requests(read_lines(spark, write_lines(tmp_path / "a.log", "line")))
    )
    assert plan.count("split(") == 1
    assert "Exchange" not in plan


def test_csv_headers_are_dropped_without_shuffling_records(spark, plan_of, tmp_path):
    lines_df = read_lines(spark, write_lines(tmp_path / "a.csv", "header", "1,2"))
    with parsed_exports(lines_df, MAPPING) as parsed_df:
        plan_above_scan, *_ = plan_of(parsed_df).split("FileScan text")
    assert "BroadcastHashJoin" in plan_above_scan
    assert "Exchange" not in plan_above_scan
