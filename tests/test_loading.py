"""Tests for file ingestion. All lines and records, valid or malformed, are synthetic."""

from contextlib import nullcontext
from datetime import date
from pathlib import Path

import pytest

from stampcard.concurrency import StepsFailedError
from stampcard.ingest import remote_copy, resumable
from stampcard.ingest.end_to_end import analyse_csv_exports, analyse_raw_log
from stampcard.ingest.jobs import remote_warehouse_copy
from stampcard.ingest.log_conversion import convert_log_to_avro
from stampcard.ingest.resumable import ResumableLog, load_new_log_files
from stampcard.ingest.staged_load import Load, load_table, staged_load
from stampcard.ingest.staging import StagingArea
from stampcard.sources.schemas import HTTP_LOG, LOADED_TABLES, TRANSACTION
from stampcard.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    at,
    make_issue_request,
    fetch_sql_rows,
    view,
    list_visible_files,
    write_lines,
)

VIEW_LINE = "2019-08-05T18:00:00.829+08:00 GET /campaigns/2 ann"
ISSUE_LINE = "2019-08-05T10:02:00Z POST /rewards/51 ann"


@pytest.fixture
def log_dir(tmp_path):
    write_lines(tmp_path / "logs" / "a.log", VIEW_LINE, "garbage", VIEW_LINE)
    write_lines(tmp_path / "logs" / "b [2].log", ISSUE_LINE)
    return write_lines(tmp_path / "logs" / "c.log")


@pytest.fixture
def transaction_dir(tmp_path):
    return write_lines(
        tmp_path / "transactions" / "monday.csv",
        "Id,Status,Updated_at,Reward",
        "1,redeemed,2019-08-05 10:00:00.9 UTC,51",
        '2,"redeemed",2019-08-05 10:00:07 UTC,',
        "3,redeemed,2019-02-30 10:00:00 UTC,51",
    )


def test_avro_conversion_writes_valid_lines_and_quarantines_invalid_ones(
    spark, log_dir, tmp_path
):
    converted_df = convert_log_to_avro(spark, log_dir, str(tmp_path / "avro"))
    view_row = ("2019-08-05 10:00:00", "GET", "/campaigns/2", "ann")
    assert_rows_equal(
        converted_df,
        [view_row, view_row, ("2019-08-05 10:02:00", "POST", "/rewards/51", "ann")],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "avro_quarantine"))
    assert_rows_equal(
        quarantine_df.drop("line_no"), [("a.log", "garbage", "missing_field")]
    )
    assert {file.suffix for file in list_visible_files(tmp_path / "avro")} == {".avro"}
    with pytest.raises(FileExistsError):
        convert_log_to_avro(spark, log_dir, str(tmp_path / "avro"))


def test_log_without_valid_lines_produces_empty_avro_output(spark, tmp_path):
    log_dir = write_lines(tmp_path / "logs" / "a.log", "garbage")
    assert_rows_equal(
        convert_log_to_avro(spark, log_dir, str(tmp_path / "new" / "avro")), []
    )
    assert spark.read.parquet(str(tmp_path / "new" / "avro_quarantine")).count() == 1


def test_staged_load_appends_and_reports_on_each_table(
    spark, log_dir, transaction_dir, tmp_path
):
    avro_dir = str(tmp_path / "avro")
    data_dir = str(tmp_path / "warehouse")
    convert_log_to_avro(spark, log_dir, avro_dir)
    csv_load = Load(transaction_dir, "reward_transaction", "csv")
    first_report_df = staged_load(
        spark, [csv_load, Load(log_dir, "http_log", "text")], data_dir
    )
    second_report_df = staged_load(
        spark, [csv_load, Load(avro_dir, "http_log", "avro")], data_dir
    )
    assert_rows_equal(
        first_report_df,
        [(TRANSACTION.name, 0, 3, 1, 2, at(7)), ("http_log", 0, 4, 1, 3, at(120))],
    )
    assert_rows_equal(
        second_report_df,
        [(TRANSACTION.name, 2, 3, 1, 4, at(7)), ("http_log", 3, 3, 0, 6, at(120))],
    )
    expected = [(1, "redeemed", at(0), 51), (2, "redeemed", at(7), None)]
    assert_rows_equal(Warehouse(spark, data_dir).read(TRANSACTION.name), expected * 2)
    assert_rows_equal(
        StagingArea(spark, f"{data_dir}/staging").read(TRANSACTION), expected
    )
    assert {file.suffix for file in list_visible_files(f"{data_dir}/staging")} == {
        ".avro",
        ".csv",
    }


def test_input_without_valid_records_is_counted_and_quarantined(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in" / "a.csv", "header", "broken")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert load_table(warehouse, Load(input_dir, TRANSACTION.name, "csv")) == (1, 1)
    assert warehouse.read(TRANSACTION.name).isEmpty()


def test_staged_load_reports_failed_table_and_loads_other_tables(
    spark, log_dir, tmp_path
):
    loads = [
        Load(str(tmp_path / "absent"), "campaign", "csv"),
        Load(log_dir, "http_log", "text"),
    ]
    with pytest.raises(StepsFailedError, match="campaign failed") as exc_info:
        staged_load(spark, loads, str(tmp_path / "warehouse"))
    assert list(exc_info.value.results) == ["http_log"]


@pytest.mark.parametrize(
    "load", ["campaign:avro:in", "http_log:json:in", "voucher:csv:in"]
)
def test_rejects_unsupported_formats_and_tables(load):
    with pytest.raises(ValueError, match="load"):
        Load.parse(load)


def test_analyse_raw_log_writes_session_report(spark, log_dir, tmp_path):
    mapping_dir = write_lines(
        tmp_path / "mapping" / "pairs.csv", "campaign_id,reward_id", "2,51", "x"
    )
    args = log_dir, f"{mapping_dir}/pairs.csv", str(tmp_path / "out")
    assert_rows_equal(
        analyse_raw_log(spark, *args), [("ann", at(0), at(120), "2", "51", True)]
    )
    with pytest.raises(FileExistsError):
        analyse_raw_log(spark, *args)


def test_analyse_csv_exports_writes_weekly_report(spark, transaction_dir, tmp_path):
    campaign_dir = write_lines(tmp_path / "campaigns" / "all.csv", "Id,name,status")
    reward_line = '51,"Tea, ""hot""",2019-08-01 00:00:00 UTC,2'
    reward_dir = write_lines(
        tmp_path / "rewards" / "all.csv", "id,name,time,campaign", reward_line
    )
    report_df = analyse_csv_exports(
        spark, campaign_dir, reward_dir, transaction_dir, str(tmp_path / "out")
    )
    assert_rows_equal(report_df, [('Tea, "hot"', 1, 0.0, date(2019, 8, 5))])


@pytest.mark.parametrize("files_per_load", [1, 10])
def test_interrupted_load_resumes_without_duplicates(
    spark, log_dir, tmp_path, files_per_load
):
    table_dir = str(tmp_path / "log")
    interrupted_log = ResumableLog(spark, table_dir)
    interrupted_log.write_rows(log_dir, ["a.log", "b [2].log"])
    assert interrupted_log.requests().isEmpty()

    ledger_df = load_new_log_files(spark, log_dir, table_dir, files_per_load)
    expected_entries = [
        ("a.log", 3, 2, 1, at(0), at(0)),
        ("b [2].log", 1, 1, 0, at(120), at(120)),
        ("c.log", 0, 0, 0, None, None),
    ]
    assert_rows_equal(ledger_df, expected_entries)
    assert_rows_equal(load_new_log_files(spark, log_dir, table_dir), expected_entries)
    log = ResumableLog(spark, table_dir)
    assert_rows_equal(
        log.requests().drop("file_name"),
        [view("ann", 0, 2)] * 2 + [make_issue_request("ann", 120, 51)],
    )
    assert_rows_equal(log.quarantine(), [("a.log", "garbage", "missing_field")])


def test_pending_files_are_looked_up_in_batches(spark, log_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(resumable, "NAMES_PER_LOOKUP", 2)
    table_dir = str(tmp_path / "log")
    load_new_log_files(spark, log_dir, table_dir)
    for name in ("0.log", "d.log"):
        write_lines(Path(log_dir) / name, VIEW_LINE)
    assert sorted(ResumableLog(spark, table_dir).pending_files(log_dir)) == [
        "0.log",
        "d.log",
    ]
    ledger_df = load_new_log_files(spark, log_dir, table_dir, files_per_load=1)
    assert_rows_equal(ledger_df.selectExpr("count(*)", "sum(rows_loaded)"), [(5, 5)])


def test_remote_copy_stages_and_loads_full_tables(
    spark, awkward, tmp_path, monkeypatch
):
    statements = []
    monkeypatch.setattr(
        remote_copy, "remote_transaction", lambda: nullcontext(statements.append)
    )
    report_df = remote_warehouse_copy(spark, awkward, str(tmp_path), submit=True)
    staging = StagingArea(spark, str(tmp_path / "staging"))
    expected_report = []
    for table in LOADED_TABLES:
        columns = [
            f"date_trunc('second', {name})" if name in table.time_columns else name
            for name in table.columns
        ]
        rows = fetch_sql_rows(awkward, f"SELECT {', '.join(columns)} FROM {table.name}")
        assert_rows_equal(staging.read(table), rows)
        assert not (Path(staging.folder(table)) / "_SUCCESS").exists()
        expected_report.append((table.name, len(rows), "loaded"))
    assert_rows_equal(report_df.drop("file_format"), expected_report)
    assert [statement.split()[0] for statement in statements] == ["CREATE", "COPY"] * 5


def test_remote_statements_declare_keys_and_quote_their_arguments():
    assert remote_copy.build_create_statement(TRANSACTION) == (
        'CREATE TABLE IF NOT EXISTS reward_transaction ("id" BIGINT NOT NULL, '
        '"status" VARCHAR(MAX) NOT NULL, "updated_at" TIMESTAMP NOT NULL, '
        '"reward_campaign_id" BIGINT, PRIMARY KEY (id), '
        "FOREIGN KEY (reward_campaign_id) REFERENCES reward_campaign (id))"
    )
    # The S3 bucket and IAM role are placeholders.
    assert remote_copy.build_copy_statement(
        HTTP_LOG, "s3a://example/it's", "loader"
    ) == (
        "COPY http_log FROM 's3://example/it''s/' IAM_ROLE 'loader' FORMAT AS AVRO 'auto'"
    )


def test_remote_copy_error_includes_table_name(spark):
    def fail_on_reward_copy(statement):
        if statement.startswith("COPY reward_campaign "):
            raise OSError("connection lost")

    with pytest.raises(
        StepsFailedError, match="reward_campaign failed: connection lost"
    ):
        remote_copy.copy_tables(StagingArea(spark, "staging"), fail_on_reward_copy)


def test_log_analysis_stages_conversion_under_output_dir(spark, log_dir, tmp_path):
    mapping_dir = write_lines(
        tmp_path / "mapping" / "pairs.csv", "campaign_id,reward_id", "2,51"
    )
    analyse_raw_log(spark, log_dir, mapping_dir, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/staging/converting-*"))) == 1


def test_staged_load_converts_within_its_staging_area(spark, log_dir, tmp_path):
    report_df = staged_load(
        spark, [Load(log_dir, "http_log", "text")], f"file://{tmp_path}/out"
    )
    assert_rows_equal(report_df, [("http_log", 0, 4, 1, 3, at(120))])
    assert len(list(tmp_path.glob("out/staging/converting-*"))) == 1
