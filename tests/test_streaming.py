"""Streaming results match batch results across out-of-order data, restarts and replays."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stampcard.plans import duckdb_sql as report_sql
from stampcard.sources.schemas import HTTP_LOG, MAPPING, TRANSACTION
from stampcard.sources.warehouse import Warehouse
from stampcard.streaming import duckdb_sql, jobs
from stampcard.streaming.closed_sessions import ClosedSessions
from stampcard.streaming.live_table import MergedTable, stream_table
from stampcard.streaming.requests import DistinctRequests, IngestedLog
from stampcard.streaming.sessions import LiveAttribution
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    make_issue_request,
    make_other_request,
    fetch_sql_rows,
    view,
    write_lines,
    write_warehouse,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, inbox, tmp_path):
    """Return a runner that starts or restarts a job and processes all available input files."""
    return lambda job, **options: job(
        spark, str(inbox), str(tmp_path / "table"), **options
    )


@pytest.fixture
def run_and_stop(run, monkeypatch):
    """Return a runner that fails a job after a micro-batch is written, before Spark commits it."""

    def failing_writer(table, stream_df):
        def update_and_fail(batch_df, batch_id):
            table.update(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        return stream_df.writeStream.foreachBatch(update_and_fail)

    def run_with_failure(job):
        with monkeypatch.context() as patch:
            patch.setattr(MergedTable, "writer", failing_writer)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run(job)

    return run_with_failure


def backdate(path, years):
    """Move a file's mtime back by `years` to simulate a moved file that keeps its old mtime."""
    mtime = path.stat().st_mtime - years * 365 * 86_400
    os.utime(path, (mtime, mtime))


def write_input_files(inbox, rows, table=HTTP_LOG):
    file_index = len(list(inbox.iterdir()))
    pq.write_table(create_arrow_table(rows, table), inbox / f"{file_index}.parquet")
    backdate(inbox / f"{file_index}.parquet", years=file_index)


def read_lines_by_file(data_dir, table_name):
    """Return the ordered lines of each source file in a raw lines table."""
    sql = f"SELECT file_name, list(line ORDER BY line_no) FROM {table_name} GROUP BY file_name"
    return [lines for _, lines in fetch_sql_rows(data_dir, sql)]


@pytest.mark.parametrize(
    ("job", "needs_warehouse", "table", "sql"),
    [
        (jobs.stream_log_dedup, False, HTTP_LOG, duckdb_sql.DISTINCT_REQUESTS),
        (
            jobs.stream_trending_campaigns,
            False,
            HTTP_LOG,
            duckdb_sql.TRENDING_CAMPAIGNS,
        ),
        (jobs.stream_session_report, True, HTTP_LOG, report_sql.SESSION_REPORT),
        (
            jobs.stream_reward_attribution,
            True,
            HTTP_LOG,
            duckdb_sql.RECENT_VIEW_ATTRIBUTION,
        ),
        (
            jobs.stream_engagement_hotspots,
            True,
            TRANSACTION,
            duckdb_sql.HOURLY_TRANSACTIONS,
        ),
        (
            jobs.stream_weekly_reward_performance,
            True,
            TRANSACTION,
            report_sql.WEEKLY_REWARD_PERFORMANCE,
        ),
    ],
    ids=["dedup", "trending", "sessions", "attribution", "hotspots", "weekly"],
)
def test_stream_matches_batch_result_after_late_data_and_replay(
    awkward, inbox, run, run_and_stop, job, needs_warehouse, table, sql
):
    job = partial(job, data_dir=awkward) if needs_warehouse else job
    rows = fetch_sql_rows(awkward, f"FROM {table.name}")
    write_input_files(inbox, rows[::2], table)
    run_and_stop(job)
    write_input_files(inbox, rows[1::2], table)
    assert_matches_sql(run(job), awkward, sql)


def test_transaction_upsert_counts_each_record_once_after_replay(
    awkward, inbox, run, run_and_stop
):
    for file_index, lines in enumerate(read_lines_by_file(awkward, "transaction_csv")):
        write_lines(inbox / f"{file_index}.csv", *lines)
        backdate(inbox / f"{file_index}.csv", years=file_index)
        if file_index == 1:
            run_and_stop(jobs.stream_transaction_upsert)
    assert_matches_sql(
        run(jobs.stream_transaction_upsert), awkward, duckdb_sql.TRANSACTION_STATES
    )


def test_log_ingest_stores_or_quarantines_every_line(
    spark, awkward, inbox, run, tmp_path
):
    for file_index, lines in enumerate(read_lines_by_file(awkward, "http_log_lines")):
        write_lines(inbox / f"{file_index}.log", *lines)
        backdate(inbox / f"{file_index}.log", years=file_index)
        if file_index == 2:
            run(jobs.stream_log_ingest)
    stored_df = run(jobs.stream_log_ingest)
    assert_matches_sql(stored_df, awkward, duckdb_sql.INGESTED_LOG)
    quarantined_count = IngestedLog(spark, str(tmp_path / "table")).quarantine().count()
    assert (
        stored_df.count() + quarantined_count
        == Warehouse(spark, awkward).read("http_log_lines").count()
    )


def test_late_view_updates_attribution_of_issue_in_next_partition(inbox, run, tmp_path):
    data_dir = write_warehouse(
        tmp_path / "warehouse", campaign_reward_mapping=[(2, 51)]
    )
    job = partial(
        jobs.stream_reward_attribution, data_dir=data_dir, partition_seconds=3600
    )
    write_input_files(inbox, [make_other_request("ann", 0)])
    assert_rows_equal(run(job), [])
    write_input_files(inbox, [make_issue_request("ann", 100, 51)])
    assert_rows_equal(run(job), [("ann", at(100), 51, None, None)])
    write_input_files(inbox, [view("ann", -200, 2)])
    assert_rows_equal(run(job), [("ann", at(100), 51, 2, at(-200))])


def ingest_and_count_input_rows(inbox, table) -> int:
    """Ingest the available files and return Spark's input row count, which includes rescans."""
    query = table.follow(stream_table(table.spark, str(inbox), HTTP_LOG))
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_dedup_scans_input_once_when_table_is_empty(spark, inbox, tmp_path):
    table = DistinctRequests(spark, str(tmp_path / "table"))
    write_input_files(
        inbox,
        [
            make_other_request("ann", 0),
            make_other_request("ann", 0),
            make_other_request("bob", 0),
        ],
    )
    assert ingest_and_count_input_rows(inbox, table) == 3
    assert_rows_equal(
        table.read(), [make_other_request("ann", 0), make_other_request("bob", 0)]
    )


def test_dedup_skips_lookup_for_timestamps_after_latest_partition(spark, tmp_path):
    table = DistinctRequests(spark, str(tmp_path / "table"), partition_seconds=3600)
    table.update(create_df(spark, [make_other_request("ann", 0)], HTTP_LOG), 0)
    batch_df = create_df(
        spark,
        [make_other_request("ann", seconds) for seconds in (-1, 3599.5, 3600, 9000)],
        HTTP_LOG,
    )
    assert_rows_equal(table._times_to_check(batch_df), [(at(-1),), (at(3599.5),)])


def test_dedup_handles_null_timestamps_and_partition_boundaries(spark, tmp_path):
    # Synthetic requests with missing fields.
    undated_rows = [(None, None, None, None), (None, "", "", "")]
    dated_rows = [
        make_other_request(None, -0.000001),
        make_other_request("", -0.000001),
    ]
    late_row = make_other_request("ann", -7200)
    new_row = make_other_request(None, 0)
    batches = [
        [],
        undated_rows * 2,
        undated_rows + dated_rows,
        [],
        [*undated_rows, *dated_rows, late_row, new_row, new_row],
    ]
    table = DistinctRequests(spark, str(tmp_path / "table"), partition_seconds=3600)
    for batch_id, rows in enumerate(batches):
        table.update(create_df(spark, rows, HTTP_LOG), batch_id)
    assert_rows_equal(table.read(), [*dated_rows, late_row, new_row])
    assert_rows_equal(table.timeless(), undated_rows)


@pytest.fixture
def open_attribution(spark, tmp_path):
    mapping_df = create_df(
        spark, [(2, 51), (2, 51), (3, 51), (None, 51), (2, None)], MAPPING
    )
    return partial(
        LiveAttribution,
        spark,
        str(tmp_path / "table"),
        mapping_df,
        partition_seconds=3600,
    )


def test_attribution_scans_each_input_file_once(inbox, open_attribution):
    for rows in (
        [view("ann", 0, 2), view("bob", 0, 3)],
        [make_issue_request("ann", 9, 51)],
    ):
        write_input_files(inbox, rows)
        assert ingest_and_count_input_rows(inbox, open_attribution()) == len(rows)
    assert_rows_equal(open_attribution().read(), [("ann", at(9), 51, 2, at(0))])


def test_issue_in_new_partition_is_attributed_to_last_stored_view(
    spark, open_attribution
):
    table = open_attribution()
    table.update(create_df(spark, [view("ann", -0.5, 2)], HTTP_LOG), 0)
    table.update(
        create_df(
            spark,
            [make_issue_request("ann", 299.5, 51), make_issue_request("ann", 300, 51)],
            HTTP_LOG,
        ),
        1,
    )
    expected = [("ann", at(299.5), 51, 2, at(-0.5)), ("ann", at(300), 51, None, None)]
    assert_rows_equal(table.read(), expected)


def test_attribution_is_unchanged_by_request_in_next_time_bucket(
    spark, open_attribution
):
    table = open_attribution()
    table.update(
        create_df(
            spark, [view("ann", 0, 2), make_issue_request("ann", 300, 51)], HTTP_LOG
        ),
        0,
    )
    table.update(create_df(spark, [view("ann", 601, 3)], HTTP_LOG), 1)
    assert_rows_equal(table.read(), [("ann", at(300), 51, 2, at(0))])


def test_attribution_handles_nulls_duplicates_and_empty_batches(
    spark, open_attribution
):
    # Synthetic requests with missing or malformed fields.
    invalid_rows = [
        make_issue_request(None, 5, 51),
        (None, "POST", "/rewards/51", ""),
        (at(5), None, None, ""),
    ]
    invalid_rows += [
        make_issue_request("", 5, "gift"),
        view("", 4, ""),
        (None, None, None, None),
    ]
    issues = [
        make_issue_request("", 5, 51),
        make_issue_request("", 5, "051"),
        make_issue_request("", 5, 9),
    ]
    table = open_attribution()
    for batch_id, rows in enumerate(
        [[], invalid_rows + issues, [], [view("", 1, 2), *invalid_rows, *issues] * 2]
    ):
        table.update(create_df(spark, rows, HTTP_LOG), batch_id)
    assert_rows_equal(
        table.read(), [("", at(5), 51, 2, at(1)), ("", at(5), 9, None, None)]
    )


@pytest.mark.parametrize("unwritten", ["requests", "issues"])
def test_attribution_recovers_from_failed_write_to_either_table(
    spark, open_attribution, unwritten
):
    def failing_append(*_):
        raise InterruptedError("stopped for the test")

    open_attribution().update(
        create_df(spark, [make_issue_request("ann", 9, 51)], HTTP_LOG), 0
    )
    batch_df = create_df(spark, [view("ann", 0, 2)], HTTP_LOG)
    failing_table = open_attribution()
    getattr(failing_table, unwritten).append = failing_append
    with pytest.raises(InterruptedError):
        failing_table.update(batch_df, 1)
    table = open_attribution()
    table.update(batch_df, 1)
    table.update(create_df(spark, [make_issue_request("ann", 20, 51)], HTTP_LOG), 2)
    assert_rows_equal(
        table.read(), [("ann", at(seconds), 51, 2, at(0)) for seconds in (9, 20)]
    )


def test_session_is_emitted_once_after_allowed_lateness(spark, inbox, run, tmp_path):
    data_dir = write_warehouse(
        tmp_path / "warehouse", campaign_reward_mapping=[(2, 51)] * 2
    )
    job = partial(jobs.stream_closed_sessions, data_dir=data_dir, lateness_seconds=1000)
    write_input_files(
        inbox,
        [
            view("ann", 0.5, 2),
            make_issue_request("ann", 600.5, 51),
            make_other_request("bob", 1200),
        ],
    )
    assert_rows_equal(run(job), [])
    write_input_files(
        inbox,
        [
            make_other_request("ann", 300.5),
            view("bob", 2000, 2),
            make_issue_request("bob", 2001, 51),
        ],
    )
    assert_rows_equal(run(job), [("ann", at(0.5), at(600.5), "2", "51", True)])
    too_late_row = make_issue_request("ann", 1000.5, 51)
    accepted_row = view("cy", 1001, 2)
    write_input_files(
        inbox,
        [
            too_late_row,
            accepted_row,
            make_issue_request("cy", 1002, 9),
            make_other_request("cy", 2400),
        ],
    )
    assert_rows_equal(
        run(job).select("user_id", "session_end"),
        [("ann", at(600.5)), ("cy", at(1002))],
    )
    table = ClosedSessions(spark, str(tmp_path / "table"), mapping=None)
    assert_rows_equal(table.quarantine.read(), [too_late_row])


def count_stored_rows(directory) -> int:
    """Count the rows in all Parquet files under a directory, including unreferenced files."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_session_report, jobs.stream_reward_attribution]
)
def test_single_request_writes_only_changed_rows(inbox, run, tmp_path, job):
    data_dir = write_warehouse(
        tmp_path / "warehouse", campaign_reward_mapping=[(2, 51)]
    )
    write_input_files(
        inbox, [make_issue_request(f"user {n}", n, 51) for n in range(20_000)]
    )
    run(job, data_dir=data_dir)
    count_before = count_stored_rows(tmp_path / "table")
    write_input_files(inbox, [view("user 7", 0, 2)])
    assert "2" in map(
        str, run(job, data_dir=data_dir).filter("user_id = 'user 7'").first()
    )
    assert count_stored_rows(tmp_path / "table") - count_before <= 3


def test_single_record_upsert_writes_only_affected_transaction(inbox, run, tmp_path):
    records = [f"{n * n},issued,2019-08-05 10:00:00 UTC,5" for n in range(20_000)]
    write_lines(inbox / "first.csv", "header", *records)
    run(jobs.stream_transaction_upsert)
    write_lines(inbox / "second.csv", "header", "49,redeemed,2019-08-05 10:00:09 UTC,5")
    states_df = run(jobs.stream_transaction_upsert)
    assert_rows_equal(
        states_df.filter("id = 49"), [(49, "redeemed", at(9), 5, at(0), 2)]
    )
    assert (states_df.count(), count_stored_rows(tmp_path / "table")) == (
        20_000,
        20_002,
    )
