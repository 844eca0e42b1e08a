"""Tests for raw logs, CSV exports, staged files and Avro. The malformed lines are synthetic."""

import gzip

import pytest

from stampcard.ingest.landing import land_files
from stampcard.session import temporary_settings
from stampcard.sources import avro
from stampcard.sources.csv_files import (
    read_inferred_csv,
    read_staged_csv,
    write_staged_csv,
)
from stampcard.sources.csv_records import parse_records, parsed_exports
from stampcard.sources.log_lines import parse_log_lines
from stampcard.sources.parsed import get_accepted_rows, get_rejected_lines
from stampcard.sources.schemas import CAMPAIGN, HTTP_LOG, MAPPING
from stampcard.sources.text import read_lines
from tests.awkward import NAMES
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    list_visible_files,
    write_lines,
)

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "700"}


def create_lines_df(spark, lines):
    return create_df(
        spark, [("a", line) for line in lines], "file_name string, line string"
    )


def test_each_log_line_is_accepted_or_rejected_with_a_reason(spark):
    valid_lines = [
        "2019-08-05T18:00:00.9+08:00 GET / ann",
        "2019-08-05T10:00:01Z put\t x - 200 OK",
    ]
    invalid_lines = {
        "": "missing_field",
        "2019-08-05T10:00:00Z GET /": "missing_field",
        "2019-08-05T10:00:00Z  GET / ann": "missing_field",
        "2019-08-05T10:00:00Z\tGET\t/\tann": "missing_field",
        "yesterday GET / ": "missing_field",
        "yesterday GET / ann": "bad_time",
    }
    parsed_df = parse_log_lines(create_lines_df(spark, [*valid_lines, *invalid_lines]))
    expected = [(at(0), "GET", "/", "ann"), (at(1), "put\t", "x", "-")]
    assert_rows_equal(get_accepted_rows(parsed_df, HTTP_LOG), expected)
    assert_rows_equal(
        get_rejected_lines(parsed_df).select("line", "reason"), invalid_lines.items()
    )


def test_each_csv_record_is_accepted_or_rejected_with_a_reason(spark):
    valid_lines = {
        '"1","a,""b""", active': (1, 'a,"b"', " active"),
        '02,"",': (2, None, None),
        "3,back\\,NULL": (3, "back\\", "NULL"),
    }
    invalid_lines = {
        "": "wrong_field_count",
        "4,a,b,": "wrong_field_count",
        '"",a,b': "missing_value",
        "-5,a,b": "bad_value",
        "n/a,a,b": "bad_value",
        '7"8",a,b': "bad_value",
    }
    parsed_df = parse_records(
        create_lines_df(spark, [*valid_lines, *invalid_lines]), CAMPAIGN
    )
    assert_rows_equal(get_accepted_rows(parsed_df, CAMPAIGN), valid_lines.values())
    assert_rows_equal(
        get_rejected_lines(parsed_df).select("line", "reason"), invalid_lines.items()
    )


def test_only_the_first_line_of_each_file_is_a_header(spark, tmp_path):
    pairs = [(i, i + 1) for i in range(400)]
    records = [f"{campaign_id},{reward_id}" for campaign_id, reward_id in pairs]
    write_lines(tmp_path / "long.csv", "7,7", *records[:390], "campaign_id,reward_id")
    write_lines(tmp_path / "blank header.csv", "", *records[390:395], "")
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\r\n".join(["campaign_id,reward_id", *records[395:]]).encode())
    )
    with (
        temporary_settings(spark, SMALL_SPLITS_CONF),
        parsed_exports(read_lines(spark, str(tmp_path)), MAPPING) as parsed_df,
    ):
        assert_rows_equal(get_accepted_rows(parsed_df, MAPPING), pairs)
        rejected_df = get_rejected_lines(parsed_df).select("file_name", "line_no")
        assert_rows_equal(rejected_df, [("long.csv", 392), ("blank header.csv", 7)])


def test_land_files_numbers_lines_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(1, 301)]
    input_dir = write_lines(tmp_path / "inbox" / "a+b [1]%.log", *lines)
    write_lines(tmp_path / "inbox" / "parts" / "0.log", *lines[:200])
    write_lines(tmp_path / "inbox" / "parts" / "1.log", *lines[200:])
    with temporary_settings(spark, SMALL_SPLITS_CONF):
        landed_df = land_files(
            spark, input_dir, "http_log_lines", str(tmp_path / "warehouse")
        )
    expected = [
        (name, *line)
        for name in ("a+b [1]%.log", "parts")
        for line in enumerate(lines, 1)
    ]
    assert_rows_equal(landed_df.drop("delivered_at"), expected)


def test_staged_csv_round_trips_strings_and_overwrites_output(spark, tmp_path):
    schema = "id bigint, name string, seen timestamp_ntz"
    staging_dir = str(tmp_path / "staged")
    names = [*NAMES, None, "id"]
    write_staged_csv(create_df(spark, [(0, "old", None)], schema), staging_dir)
    df = create_df(spark, [(i, name, at(0.9)) for i, name in enumerate(names)], schema)
    write_staged_csv(df.repartition(3), staging_dir)
    expected = [(i, name, at(0)) for i, name in enumerate(names)]
    assert_rows_equal(read_staged_csv(spark, staging_dir, schema), expected)
    assert [file.read_text()[:13] for file in list_visible_files(staging_dir)] == [
        "id,name,seen\n"
    ] * 3


def test_read_inferred_csv_infers_types_and_normalizes_timestamps(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "export.csv",
        "Id,name,seen",
        '1,"a,b",2019-03-10 02:30:10.941 UTC',
        "2,,",
    )
    df = read_inferred_csv(spark, input_dir, time_columns=["seen"])
    assert df.dtypes == [("Id", "bigint"), ("name", "string"), ("seen", "string")]
    assert_rows_equal(df, [(1, "a,b", "2019-03-10 02:30:10"), (2, None, None)])
    with pytest.raises(ValueError, match="not a column of times"):
        read_inferred_csv(spark, input_dir, time_columns=["name"])


def test_avro_files_embed_declared_record_schema(spark, tmp_path):
    avro_dir = str(tmp_path / "avro")
    requests = [(at(0), "GET", "/é", ""), (None, None, None, None)]
    avro.write_log_avro(create_df(spark, requests, HTTP_LOG).coalesce(1), avro_dir)
    (file,) = list_visible_files(avro_dir)
    assert file.read_bytes().startswith(b"Obj\x01")
    assert b'"name":"Request"' in file.read_bytes()
    assert_rows_equal(avro.read_log_avro(spark, avro_dir), requests)


def test_avro_fields_are_matched_by_name(spark, tmp_path):
    avro_dir = str(tmp_path / "avro")
    records = [("ann", "web", "/", "2019-08-05 10:00:00"), ("bob", "web", "/", "soon")]
    schema = "user_id string, channel string, http_path string, timestamp string"
    create_df(spark, records, schema).write.format(avro.AVRO_FORMAT).save(avro_dir)
    parsed_df = avro.parse_log_avro(spark, avro_dir)
    assert_rows_equal(
        get_accepted_rows(parsed_df, HTTP_LOG), [(at(0), None, "/", "ann")]
    )
    assert_rows_equal(
        get_rejected_lines(parsed_df).select("line", "reason"),
        [("soon / bob", "bad_time")],
    )


def test_avro_timestamps_are_normalized_to_utc_seconds_or_rejected(spark, tmp_path):
    valid_timestamps = ["2019-08-05T18:00:00+08:00", "2019-08-05 10:00:00.9"]
    invalid_timestamps = ["2019", "2019-08-05", "2019-08-05T10:00:00"]
    invalid_timestamps += ["2019-02-30 10:00:00", " 2019-08-05 10:00:00"]
    df = create_df(
        spark,
        [(ts,) for ts in valid_timestamps + invalid_timestamps],
        "timestamp string",
    )
    df.write.format(avro.AVRO_FORMAT).save(str(tmp_path / "avro"))
    parsed_df = avro.parse_log_avro(spark, str(tmp_path / "avro"))
    assert_rows_equal(
        get_accepted_rows(parsed_df, HTTP_LOG).select("event_time"),
        [(at(0),), (at(0),)],
    )
    assert_rows_equal(
        get_rejected_lines(parsed_df).select("line"),
        [(ts,) for ts in invalid_timestamps],
    )
