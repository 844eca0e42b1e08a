"""Tests for the main reports on small datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from stampcard.concurrency import StepsFailedError
from stampcard.plans import dashboard, duckdb_sql, jobs
from stampcard.quality.jobs import check_shared_accounts, voucher_log_reconciliation
from stampcard.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    inject_failure,
    make_issue_request,
    make_other_request,
    fetch_sql_rows,
    view,
    write_warehouse,
)

SESSION_CASES = [
    *(view("driven", 0, 2), make_issue_request("driven", 120, 51)),
    *(view("other campaign", 0, 14), make_issue_request("other campaign", 60, 51)),
    *(view("exact gap", 0, 2), make_issue_request("exact gap", 300, 51)),
    *(view("over the gap", 0, 2), make_issue_request("over the gap", 300.001, 51)),
    *(make_issue_request("reward first", 0, 51), view("reward first", 60, 2)),
    *(
        make_other_request("tie", -3600),
        view("tie", 0, 2),
        make_issue_request("tie", 0, 51),
    ),
    *(
        view("list", 0, 2),
        view("list", 1, 14),
        view("list", 2, 2),
        make_issue_request("list", 3, "051"),
    ),
    *(view("empty id", 0, ""), make_issue_request("empty id", 1, 51)),
    *(
        view("bridged", 0, "2/details"),
        make_other_request("bridged", 240),
        make_issue_request("bridged", 480, 51),
    ),
    *(view(None, 0, 2), make_issue_request(None, 1, 51), view("view only", 0, 2)),
]


@pytest.fixture(scope="module")
def session_cases(tmp_path_factory):
    mapping = [(2, 51), (2, 51), (14, 49), (None, 51)]
    data_dir = tmp_path_factory.mktemp("sessions")
    return write_warehouse(
        data_dir, http_log=SESSION_CASES, campaign_reward_mapping=mapping
    )


@pytest.fixture(scope="module")
def tea_shop(tmp_path_factory):
    """Create a warehouse where two rewards named Tea total 7, 0 and 3 weekly redemptions.

    It also includes a few transactions with other statuses or missing references.
    """
    times = [datetime(2019, 8, 5, 11, 4)] * 4 + [datetime(2019, 8, 11, 16)] * 3
    times += [datetime(2019, 8, 19, 0, 0, second) for second in range(3)]
    redemptions = [
        (txn_id, "redeemed", time, 1 + txn_id % 2) for txn_id, time in enumerate(times)
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("tea"),
        campaign=[(1, "Summer", "active")],
        reward_campaign=[
            (1, "Tea", at(0), 1),
            (2, "Tea", at(0), 1),
            (3, "Cake", at(0), 9),
        ],
        reward_transaction=[
            *redemptions,
            (20, "Redeemed", datetime(2019, 8, 31, 23, 59, 59), 1),
            (21, "issued", datetime(2019, 7, 31, 16), 1),
            (22, "redeemed", datetime(2019, 8, 5), None),
            (23, "issued", datetime(2019, 8, 5), 3),
        ],
    )


def test_session_report(spark, session_cases):
    expected = [
        ("driven", at(0), at(120), "2", "51", True),
        ("other campaign", at(0), at(60), "14", "51", False),
        ("exact gap", at(0), at(300), "2", "51", True),
        ("reward first", at(0), at(60), "2", "51", True),
        ("tie", at(0), at(0), "2", "51", True),
        ("list", at(0), at(3), "14,2", "051", True),
        ("empty id", at(0), at(1), "", "51", False),
        ("bridged", at(0), at(480), "2", "51", True),
    ]
    assert_rows_equal(jobs.session_report(spark, session_cases), expected)


def test_view_first_report_requires_prior_view_and_gap_below_timeout(
    spark, session_cases
):
    report_df = jobs.session_report_view_first(spark, session_cases)
    expected = [(user, True) for user in ("driven", "list", "bridged")]
    expected += [
        (user, False) for user in ("other campaign", "reward first", "tie", "empty id")
    ]
    assert_rows_equal(
        report_df.select("user_id", "reward_driven_by_campaign_view"), expected
    )


def test_time_range_does_not_truncate_sessions(spark, tmp_path):
    log = [
        *(
            make_other_request("began before", -500),
            make_other_request("began before", -250),
        ),
        *(view("began before", 0, 1), make_issue_request("began before", 1, 1)),
        *(view("ends after", 59, 1), make_issue_request("ends after", 300, 1)),
        *(view("too late", 60, 1), make_issue_request("too late", 61, 1)),
    ]
    data_dir = write_warehouse(tmp_path, http_log=log)
    report_df = jobs.session_report_time_frame(spark, data_dir, str(at(0)), str(at(60)))
    assert_rows_equal(report_df, [("ends after", at(59), at(300), "1", "1", False)])


def test_multi_day_session_is_not_truncated(spark, tmp_path):
    end_offset = 299 * 2000
    log = [
        view("bot", 0, 1),
        *(make_other_request("bot", 299 * n) for n in range(2000)),
        make_issue_request("bot", end_offset, 7),
    ]
    log += [
        make_issue_request("bot", end_offset + 300, 8),
        view("late", 60, 1),
        make_issue_request("late", 61, 7),
    ]
    data_dir = write_warehouse(tmp_path, http_log=log, campaign_reward_mapping=[(1, 7)])
    report_df = jobs.session_report_view_first(spark, data_dir, str(at(0)), str(at(60)))
    assert_rows_equal(report_df, [("bot", at(0), at(end_offset), "1", "7", True)])


def voucher(
    voucher_id, user_id, reward_id, issued, expires=None, redeemed=None, cents=100
):
    timestamps = (
        None if offset is None else at(offset) for offset in (issued, expires, redeemed)
    )
    return voucher_id, user_id, "gold", reward_id, "food", cents, *timestamps


def test_funnel_steps_must_come_in_order(spark, tmp_path):
    log = [
        view(user, 100, 1) for user in ("looks", "early", "claims", "claims", "redeems")
    ]
    log += [
        make_issue_request("early", 99, 7),
        make_issue_request("claims", 100, 7),
        make_issue_request("redeems", 9000, "07"),
    ]
    data_dir = write_warehouse(
        tmp_path,
        campaign=[(1, "Viewed", None), (2, "Unviewed", None)],
        campaign_reward_mapping=[(1, 7), (2, 7)],
        http_log=[*log, make_issue_request("looks", 200, 8)],
        voucher=[
            voucher(1, "claims", 7, 0, redeemed=99),
            voucher(2, "redeems", 7, 0, redeemed=9000),
            voucher(3, "early", 7, 0, redeemed=500),
        ],
    )
    assert_rows_equal(
        jobs.campaign_funnel(spark, data_dir), [(1, 4, 2, 1), (2, 0, 0, 0)]
    )


def test_batched_hotspot_calls_handle_partial_hours(spark, tmp_path):
    ranges = [(0, 7200), (1, 7200), (1800, 3599), (7200, 0)]
    data_dir = write_warehouse(
        tmp_path,
        campaign=[(1, "Summer", None)],
        reward_campaign=[(5, "Tea", at(0), 1)],
        reward_transaction=[
            (1, "issued", at(offset), 5) for offset in (0, 1800, 3600, 3600, 7200)
        ],
        hotspot_call=[
            *((n, 1, at(start), at(end)) for n, (start, end) in enumerate(ranges)),
            (4, None, at(0), at(7200)),
        ],
    )
    day = date(2019, 8, 5)
    empty_metrics = (0, 0, None, None, 0)
    expected = [(0, 5, 3, day, 18, 2), (1, 4, 3, day, 19, 2), (2, 1, 1, day, 18, 1)]
    expected += [(3, *empty_metrics), (4, *empty_metrics)]
    assert_rows_equal(jobs.hotspot_calls_batch(spark, data_dir), expected)


def test_credit_is_split_among_viewed_campaigns_containing_reward(spark, tmp_path):
    log = [
        view("ann", 0, 1),
        view("ann", 1, "01"),
        make_issue_request("ann", 2, 7),
        make_issue_request("ann", 3, 7),
    ]
    log += [
        view("ann", 4, 2),
        view("ann", 5, 9),
        view("bob", 0, 1),
        make_issue_request("bob", 1, 7),
    ]
    data_dir = write_warehouse(
        tmp_path, http_log=log, campaign_reward_mapping=[(1, 7), (1, 7), (2, 7), (3, 7)]
    )
    attribution_df = jobs.shared_credit_attribution(spark, data_dir)
    assert_rows_equal(attribution_df, [(1, 7, 2, 1, 1.5), (2, 7, 1, 0, 0.5)])


def test_last_view_attribution_handles_nulls_duplicates_and_malformed_ids(
    spark, tmp_path
):
    week = 7 * 86_400
    # Synthetic duplicate, incomplete and malformed requests.
    log = [
        *[view("edge", 0, 3), view("edge", 0, 2), make_issue_request("edge", week, 51)]
        * 2,
        make_issue_request("edge", week + 0.001, 51),
        *(
            view("", -100, 3),
            (at(150), None, None, ""),
            make_issue_request("", 400, "051"),
            view("", 401, 2),
        ),
        *(
            view("odd", -7200, "featured"),
            make_issue_request("odd", 0, 9),
            make_issue_request("odd", 1, "gift"),
        ),
        *(
            view(None, 0, 2),
            make_issue_request(None, 1, 51),
            (None, "POST", "/rewards/51", "edge"),
        ),
    ]
    mapping = [(2, 51), (2, 51), (3, 51), (None, 9), (2, None)]
    data_dir = write_warehouse(tmp_path, http_log=log, campaign_reward_mapping=mapping)
    expected = [
        ("edge", at(week), 51, 2, at(0), False),
        ("edge", at(week + 0.001), 51, None, None, None),
        ("", at(400), 51, 3, at(-100), True),
        ("odd", at(0), 9, None, None, None),
    ]
    assert_rows_equal(jobs.last_view_attribution(spark, data_dir), expected)


def test_larger_gap_thresholds_merge_sessions_and_link_views_to_issues(spark, tmp_path):
    log = [view("ann", 0, 9), make_issue_request("ann", 300, 7), view("ann", 1200, 1)]
    data_dir = write_warehouse(tmp_path, http_log=log, campaign_reward_mapping=[(1, 7)])
    expected = [(60, 3, 0, 0, 0.0), (300, 2, 1, 0, 150.0), (900, 1, 1, 1, 1200.0)]
    assert_rows_equal(
        jobs.session_gap_sensitivity(spark, data_dir, (60, 300, 900)), expected
    )


def test_voucher_is_outstanding_until_its_close_date(spark, tmp_path):
    day = 86_400
    vouchers = [
        *[voucher(1, "ann", 7, 0, expires=9 * day, redeemed=2 * day)] * 2,
        voucher(2, "ann", 7, day, cents=None),
        voucher(3, "ann", 8, 3 * day, redeemed=3 * day + 1),
    ]
    result_df = jobs.outstanding_vouchers_daily(
        spark, write_warehouse(tmp_path, voucher=vouchers)
    )
    expected = {5: (1, 100), 6: (2, 100), 7: (1, 0), 8: (1, 0)}
    assert_rows_equal(
        result_df, [(date(2019, 8, n), 7, *metrics) for n, metrics in expected.items()]
    )


def test_reconciliation_matches_vouchers_to_issues_in_preceding_minute(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path,
        http_log=[
            make_issue_request("ann", offset, 7) for offset in (-1, -1, 0, 60, 61)
        ],
        voucher=[voucher(1, "ann", 7, 60), *[voucher(2, "ann", 8, 60)] * 2],
    )
    expected = [
        ("issue_without_voucher", "ann", 7, at(-1), 2),
        ("issue_without_voucher", "ann", 7, at(61), 1),
        ("voucher_without_issue", "ann", 8, at(60), 1),
    ]
    assert_rows_equal(voucher_log_reconciliation(spark, data_dir), expected)


def test_hotspots_use_local_time_and_sort_by_count_descending(spark, tea_shop):
    assert jobs.engagement_hotspots(spark, tea_shop).collect() == [
        (4, date(2019, 8, 5), 19),
        (3, date(2019, 8, 12), 0),
        (3, date(2019, 8, 19), 8),
        (1, date(2019, 9, 1), 7),
    ]


def test_local_range_begins_and_ends_at_local_midnight(spark, tea_shop):
    lowest_ranked = jobs.engagement_hotspots_local_range(spark, tea_shop).collect()[3:]
    assert lowest_ranked == [(1, date(2019, 8, 1), 0)]


def test_rerun_overwrites_stored_hotspots(spark, tea_shop, tmp_path):
    top_hotspot_df = jobs.engagement_hotspots(
        spark, tea_shop, top=1, output_dir=str(tmp_path)
    )
    assert_rows_equal(top_hotspot_df, [(4, date(2019, 8, 5), 19)])
    jobs.engagement_hotspots(
        spark, tea_shop, start="2019-08-20", output_dir=str(tmp_path)
    )
    stored_df = Warehouse(spark, str(tmp_path)).read("engagement_hotspots")
    assert_rows_equal(stored_df, [(1, date(2019, 9, 1), 7)])


def test_weekly_change_skips_empty_weeks_unless_they_are_filled(spark, tea_shop):
    assert jobs.weekly_reward_performance(spark, tea_shop).collect() == [
        ("Tea", 7, 0.0, date(2019, 8, 5)),
        ("Tea", 3, -57.14, date(2019, 8, 19)),
    ]
    expected_filled = [
        ("Tea", 7, 0.0, date(2019, 8, 5)),
        ("Tea", 0, -100.0, date(2019, 8, 12)),
        ("Tea", 3, 100.0, date(2019, 8, 19)),
    ]
    assert_rows_equal(
        jobs.weekly_reward_performance_filled(spark, tea_shop), expected_filled
    )


def test_shared_account_check_requires_multiple_high_activity_days(spark, tmp_path):
    def make_requests(user, day, hours):
        return [
            make_other_request(user, 86_400 * day - 3600 * hour)
            for hour in range(hours)
        ]

    log = [
        *make_requests("ann", 0, 12),
        *make_requests("ann", 1, 7),
        *make_requests("ann", 2, 7),
        *make_requests("kiosk", 3, 1),
    ]
    log += [request for day in range(3) for request in make_requests("kiosk", day, 8)]
    flagged_df = check_shared_accounts(spark, write_warehouse(tmp_path, http_log=log))
    assert_rows_equal(flagged_df, [("kiosk", 4, 3, 25)])


def test_conversion_probability_matches_campaign_transitions(spark, data_dir):
    transitions = brute_force.count_campaign_transitions(
        fetch_sql_rows(data_dir, "FROM http_log")
    )
    visits = brute_force.count_outgoing_transitions(transitions)
    expected = [
        (
            campaign,
            visits[campaign],
            transitions[campaign, brute_force.SUCCESS],
            probability,
        )
        for campaign, probability in brute_force.compute_success_probabilities(
            transitions
        ).items()
    ]
    assert_rows_equal(jobs.campaign_conversion_chance(spark, data_dir), expected)


def test_dashboard_tables_are_published_atomically(spark, awkward, tmp_path):
    sql_by_table = {
        "campaign_funnel": duckdb_sql.CAMPAIGN_FUNNEL,
        "user_profiles": duckdb_sql.USER_ENGAGEMENT_PROFILE,
        "daily_engagement": duckdb_sql.DAILY_ENGAGEMENT,
        "active_users": duckdb_sql.ROLLING_ACTIVE_USERS,
        "retention_cohorts": duckdb_sql.WEEKLY_RETENTION_COHORTS,
        "reward_scorecard": duckdb_sql.REWARD_SCORECARD,
        "voucher_totals": duckdb_sql.VOUCHER_DASHBOARD_TOTALS,
        "outstanding_vouchers": duckdb_sql.OUTSTANDING_VOUCHERS_DAILY,
    }
    summary_df = jobs.dashboard_refresh(spark, awkward, output_dir=str(tmp_path))
    expected = [
        (name, 1, len(fetch_sql_rows(awkward, sql)))
        for name, sql in sql_by_table.items()
    ]
    assert_rows_equal(summary_df, expected)

    root = str(tmp_path / "dashboard")
    tables_with_failure = {
        "campaign_funnel": spark.range(1),
        "active_users": inject_failure(spark.range(1)),
    }
    with pytest.raises(StepsFailedError, match="active_users failed"):
        dashboard.publish_dashboard(spark, tables_with_failure, root)
    for name, sql in sql_by_table.items():
        assert_matches_sql(
            dashboard.open_dashboard(spark, root).read(name), awkward, sql
        )


def test_empty_warehouse_produces_empty_dashboard(spark, empty):
    assert_rows_equal(
        jobs.dashboard_refresh(spark, empty).select("row_count"), [(0,)] * 8
    )
