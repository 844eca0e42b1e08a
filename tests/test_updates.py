"""Tests for incremental table updates across multiple runs. The input lines are synthetic."""

from datetime import date

import pytest

from stampcard.ingest import jobs
from stampcard.ingest.compaction import compact_log
from stampcard.ingest.daily_log import DailyLog
from stampcard.ingest.session_table import SessionTable
from stampcard.ingest.upserts import CurrentTransactions
from stampcard.plans.duckdb_sql import USER_SESSIONS
from stampcard.sources.releases import Releases
from stampcard.sources.schemas import HTTP_LOG, TRANSACTION
from stampcard.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    inject_failure,
    create_df,
    make_other_request,
    fetch_sql_rows,
    list_visible_files,
    write_lines,
    write_warehouse,
)

SECONDS_PER_DAY = 86_400


def test_transaction_upsert_is_idempotent(spark, tmp_path):
    existing_rows = [
        (1, "issued", at(-30 * SECONDS_PER_DAY), 5),
        (2, "redeemed", at(60), 5),
        (3, "issued", at(0), 5),
    ]
    inbox = write_lines(
        tmp_path / "inbox" / "monday.csv",
        "id,status,updated_at,reward",
        *(
            f"{txn_id},issued,2019-08-05 10:00:00.5 UTC,5"
            for txn_id in (1, 2, 3, 4, "five")
        ),
    )
    data_dir = write_warehouse(tmp_path / "in", reward_transaction=existing_rows)
    output_dir = str(tmp_path / "out")
    merged_rows = [(1, "issued", at(0), 5), *existing_rows[1:], (4, "issued", at(0), 5)]
    for outcomes in (
        ["updated", "unchanged", "unchanged", "inserted"],
        ["unchanged"] * 4,
    ):
        expected = [
            (*row, outcome) for row, outcome in zip(merged_rows, outcomes, strict=True)
        ]
        assert_rows_equal(
            jobs.transaction_upsert(spark, data_dir, output_dir, inbox), expected
        )
    quarantine_df = Warehouse(spark, output_dir).read("reward_transaction_quarantine")
    assert_rows_equal(quarantine_df.drop("line"), [("monday.csv", 6, "bad_value")])


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = CurrentTransactions(spark, str(tmp_path))
    table.start_from(create_df(spark, [(1, "issued", at(0), None)], TRANSACTION))
    with pytest.raises(Exception, match="stopped for the test"):
        table.merge(inject_failure(table.read().drop("outcome")))
    reopened_table = CurrentTransactions(spark, str(tmp_path))
    assert_rows_equal(reopened_table.read(), [(1, "issued", at(0), None, "inserted")])


def test_reward_catalog_refresh_is_idempotent(spark, awkward, tmp_path):
    first_df, second_df = (
        jobs.reward_catalog_refresh(spark, awkward, str(tmp_path)) for _ in range(2)
    )
    assert_rows_equal(second_df.drop("outcome"), first_df.drop("outcome").collect())
    assert_rows_equal(
        second_df.select("outcome").distinct(), [("unchanged",), ("missing",)]
    )


def test_daily_merge_inserts_each_request_once_and_skips_unchanged_partitions(
    spark, tmp_path
):
    log_rows = [
        make_other_request("ann", -SECONDS_PER_DAY),
        make_other_request("ann", 0),
        make_other_request("ann", 0),
        (None, "GET", "/", "ann"),
    ]
    inbox = write_lines(
        tmp_path / "inbox" / "late.log",
        "2019-08-04T10:00:00Z GET /wallet ann",
        "2019-08-05T10:00:00Z GET /wallet bob",
        "2019-08-05T18:00:00.5+08:00 GET /wallet bob",
    )
    job_args = write_warehouse(tmp_path / "in", http_log=log_rows), str(tmp_path), inbox
    sunday = date(2019, 8, 4)
    monday = date(2019, 8, 5)
    for monday_counts in ((2, 1, 3), (3, 0, 3)):
        expected = [(sunday, 1, 0, 1), (monday, *monday_counts)]
        assert_rows_equal(jobs.http_log_daily_merge(spark, *job_args), expected)
    daily_log = DailyLog(spark, str(tmp_path / "daily_log"))
    assert [len(daily_log.table.folders[str(day)]) for day in (sunday, monday)] == [
        1,
        2,
    ]
    assert daily_log.timeless().count() == 1


def test_sessions_from_out_of_order_batches_match_full_recompute(
    spark, awkward, tmp_path
):
    requests = fetch_sql_rows(awkward, "FROM http_log")
    for batch_id in (2, 1, 1, 0, 2):
        session_table = SessionTable(
            spark, str(tmp_path), partition_seconds=SECONDS_PER_DAY
        )
        session_table.add(create_df(spark, requests[batch_id::3], HTTP_LOG), batch_id)
    assert_matches_sql(
        session_table.read().drop("new_requests", "old_sessions"),
        awkward,
        USER_SESSIONS,
    )


def test_late_request_merges_two_existing_sessions(spark, tmp_path):
    log_rows = [
        make_other_request("ann", 0),
        make_other_request("ann", 600),
        make_other_request("ann", 30 * SECONDS_PER_DAY),
    ]
    session_table = SessionTable(spark, str(tmp_path))
    session_table.start_from(create_df(spark, log_rows, HTTP_LOG))
    session_table.add(create_df(spark, [make_other_request("ann", 300)], HTTP_LOG))
    expected = [
        ("ann", at(0), at(600), 3, 1, 2),
        ("ann", at(30 * SECONDS_PER_DAY), at(30 * SECONDS_PER_DAY), 1, 0, 1),
    ]
    assert_rows_equal(session_table.read(), expected)
    assert sorted(map(len, session_table.table.folders.values())) == [1, 2]


def test_retried_batch_without_explicit_id_is_applied_once(spark, tmp_path):
    data_dir = write_warehouse(tmp_path / "in")
    line = "2019-08-05T10:00:00Z GET /wallet ann"
    inbox_a, inbox_b = (
        write_lines(tmp_path / name / f"{name}.log", line) for name in "ab"
    )
    for inbox, expected_count in (
        (inbox_b, 1),
        (inbox_a, 2),
        (inbox_a, 2),
        (inbox_b, 2),
    ):
        sessions_df = jobs.session_table_incremental(
            spark, data_dir, str(tmp_path / "out"), inbox
        )
        assert_rows_equal(sessions_df.select("requests"), [(expected_count,)])


def test_late_record_restates_its_week_and_following_week_once(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path / "in",
        reward_campaign=[(5, "Tea", at(0), None)],
        reward_transaction=[
            (week, "redeemed", at(7 * SECONDS_PER_DAY * week), 5) for week in range(3)
        ],
        transaction_csv=[("late.csv", 2, "9,redeemed,2019-08-06 00:00:00 UTC,5")],
    )
    restated_rows = [
        ("Tea", date(2019, 8, 5), 1, 2, 0.0, 0.0),
        ("Tea", date(2019, 8, 12), 1, 1, 0.0, -50.0),
    ]
    for expected in (restated_rows, []):
        changes_df = jobs.weekly_report_restatement(
            spark, data_dir, str(tmp_path), delivery=1
        )
        assert_rows_equal(changes_df, expected)
    out_of_order_df = jobs.weekly_report_restatement(
        spark, data_dir, str(tmp_path), delivery=0
    )
    assert_rows_equal(
        out_of_order_df.select("old_count", "new_count"), [(2, 3), (1, 1)]
    )


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, tmp_path
):
    daily_log = DailyLog(spark, str(tmp_path / "daily_log"))
    sunday_rows = [make_other_request(None, -SECONDS_PER_DAY)] * 2
    daily_log.start_from(create_df(spark, sunday_rows, HTTP_LOG))
    monday_rows = [
        make_other_request(f"user {n * 7919 % 6007}", n) for n in range(6000)
    ]
    fragmented_df = (
        create_df(spark, monday_rows, HTTP_LOG)
        .selectExpr("*", "2 AS loaded_by")
        .repartition(30)
    )
    daily_log.table.replace(fragmented_df, partitions=(), rebalance=False)
    sunday_dirs_before = daily_log.table.folders["2019-08-04"]

    sunday, monday = sorted(compact_log(daily_log, 8000, 24_000).collect())
    assert (sunday.row_count, sunday.users, sunday.files_after) == (2, 0, 1)
    assert not sunday.rewritten
    assert (monday.row_count, monday.files_before, monday.rewritten) == (6000, 30, True)
    assert 1 < monday.files_after <= monday.bytes_after / 8000
    assert daily_log.table.folders["2019-08-04"] == sunday_dirs_before
    assert_rows_equal(daily_log.requests().drop("loaded_by"), sunday_rows + monday_rows)
    file_sizes = [
        file.stat().st_size
        for file in list_visible_files(tmp_path / "daily_log" / "data")
    ]
    assert len(file_sizes) == 1 + monday.files_after and max(file_sizes) <= 24_000
    rerun_report_df = jobs.log_table_compaction(spark, str(tmp_path), 8000, 24_000)
    assert_rows_equal(rerun_report_df.select("rewritten"), [(False,), (False,)])


def test_failed_compaction_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    requests = [make_other_request("ann", 0), make_other_request("bob", 1)]
    for request in requests:
        DailyLog(spark, str(tmp_path / "daily_log")).merge(
            create_df(spark, [request], HTTP_LOG)
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Releases, "publish", lambda *_, **__: 1 / 0)
        jobs.log_table_compaction(spark, str(tmp_path))
    report_df = jobs.log_table_compaction(spark, str(tmp_path))
    assert_rows_equal(
        report_df.select("row_count", "files_before", "files_after"), [(2, 2, 1)]
    )
    assert len(DailyLog(spark, str(tmp_path / "daily_log")).table.unused_folders()) == 3
