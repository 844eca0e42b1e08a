"""Tests that sketches and samples stay within their documented error bounds."""

import math

import pytest

from stampcard.plans import jobs
from stampcard.plans.duckdb_sql import USER_SESSIONS, build_requests_sql
from stampcard.plans.estimates import find_frequent_paths, sample_users
from tests.support import assert_rows_equal, collect_sorted_rows, fetch_sql_rows

EXACT_REACH_SQL = f"""
WITH {build_requests_sql()}
SELECT campaign_id, period, date_trunc(period, local_date)::DATE, count(*), count(DISTINCT user_id)
FROM identified, unnest(['day', 'week', 'month']) periods (period)
WHERE campaign_id IS NOT NULL GROUP BY ALL
"""

SESSION_LENGTHS_SQL = f"""
SELECT (session_start + INTERVAL 8 HOUR)::DATE, list(epoch(session_end - session_start))
FROM ({USER_SESSIONS}) GROUP BY ALL
"""

EXACT_PATH_COUNTS_SQL = """
SELECT http_method, http_path, count(*) FROM http_log
WHERE http_method IS NOT NULL AND http_path IS NOT NULL GROUP BY ALL
"""


def test_reach_has_exact_views_and_viewers_within_tolerance(spark, data_dir):
    estimates = collect_sorted_rows(jobs.approx_campaign_reach(spark, data_dir))
    for estimate, exact in zip(
        estimates, fetch_sql_rows(data_dir, EXACT_REACH_SQL), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4] == pytest.approx(exact[4], rel=0.02)


def test_session_length_quantiles_are_observed_values_within_rank_error(
    spark, data_dir
):
    lengths_by_date = dict(fetch_sql_rows(data_dir, SESSION_LENGTHS_SQL))
    estimates = collect_sorted_rows(
        jobs.approx_session_length_quantiles(spark, data_dir)
    )
    assert [row[0] for row in estimates] == list(lengths_by_date)
    for local_date, session_count, *quantiles in estimates:
        lengths = lengths_by_date[local_date]
        assert session_count == len(lengths)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in lengths
            assert (
                sum(length < value for length in lengths)
                <= (probability + 0.01) * session_count
            )
            assert (
                sum(length <= value for length in lengths)
                >= (probability - 0.01) * session_count
            )


def test_heavy_paths_include_frequent_routes_and_exclude_rare_ones(spark, data_dir):
    exact_counts = {
        (method, path): n
        for method, path, n in fetch_sql_rows(data_dir, EXACT_PATH_COUNTS_SQL)
    }
    total = sum(exact_counts.values())
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_heavy_paths(spark, data_dir))
    }
    assert estimates.keys() >= {
        route for route, n in exact_counts.items() if n >= 0.005 * total
    }
    for route, counts in estimates.items():
        assert exact_counts[route] >= 0.004 * total
        assert counts == (pytest.approx(exact_counts[route], abs=0.001 * total), total)


def test_finds_frequent_path_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "'GET' AS http_method", "IF(id % 200 = 0, '/', '/' || id) AS http_path"
    )
    frequent_paths = find_frequent_paths(log_df, 0.005).collect()
    assert frequent_paths == [("GET", "/", pytest.approx(1000, abs=100), 200_000)]
    with pytest.raises(ValueError, match="min_share"):
        find_frequent_paths(log_df, 0.0001)


def test_sampled_users_keep_all_their_sessions(spark, data_dir):
    sessions = fetch_sql_rows(data_dir, USER_SESSIONS)
    sampled_ids = {
        row[0]
        for row in collect_sorted_rows(jobs.sampled_user_sessions(spark, data_dir))
    }
    user_count = len({row[0] for row in sessions})
    assert abs(len(sampled_ids) - user_count / 10) <= 1.5 * math.sqrt(user_count) + 1
    rerun_df = jobs.sampled_user_sessions(spark, data_dir)
    assert_rows_equal(rerun_df, [row for row in sessions if row[0] in sampled_ids])


def test_user_sampling_depends_only_on_id_and_seed(spark):
    def sample_ids(user_count, seed=0):
        users_df = spark.range(user_count).selectExpr("string(id) AS user_id")
        return {int(row.user_id) for row in sample_users(users_df, 0.1, seed).collect()}

    assert sample_ids(500) == {user_id for user_id in sample_ids(2000) if user_id < 500}
    assert sample_ids(500) != sample_ids(500, seed=1)
