"""Tests for ID, percentage and timestamp column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stampcard.functions import times
from stampcard.functions.numbers import numeric_id, percentage_change
from stampcard.functions.requests import raw_campaign_id, raw_reward_id
from tests.support import assert_rows_equal, create_df


def assert_expression_results(spark, sql_type, expression, cases):
    """Assert that ``expression`` maps each key of ``cases`` to its expected value."""
    input_df = create_df(spark, [(value,) for value in cases], f"value {sql_type}")
    assert_rows_equal(
        input_df.withColumn("result", expression(F.col("value"))), cases.items()
    )


def test_numeric_id_accepts_only_up_to_eighteen_ascii_digits(spark):
    invalid_ids = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "-1",
        "1.0",
        "1e3",
        "１",
        "0" * 19,
        "12?ref=push",
        None,
    ]
    cases = {
        "12": 12,
        "0012": 12,
        "0": 0,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(invalid_ids),
    }
    assert_expression_results(spark, "string", numeric_id, cases)


def test_percentage_change_rounds_half_away_from_zero(spark):
    cases = [
        (3, 7, -57.14),
        (33, 32, 3.13),
        (31, 32, -3.13),
        (20201, 20000, 1.01),
        (5, None, 0.0),
        (0, 0, 100.0),
        (0, 4, -100.0),
        (3 * 10**12, 10**12, 200.0),
    ]
    counts_df = create_df(
        spark, [case[:2] for case in cases], "now bigint, before bigint"
    )
    assert_rows_equal(
        counts_df.select("*", percentage_change(F.col("now"), F.col("before"))), cases
    )


def test_raw_id_extraction_requires_exact_method_and_path_prefix(spark):
    cases = [
        ("GET", "/campaigns/12/details", "12", None),
        ("GET", "/campaigns/", "", None),
        ("GET", "/campaigns/é?x=1", "é?x=1", None),
        ("POST", "/rewards/007", None, "007"),
        ("POST", "/campaigns/12", None, None),
        ("get", "/campaigns/12", None, None),
        ("GET", "/campaigns", None, None),
        (None, "/campaigns/12", None, None),
        ("GET", None, None, None),
    ]
    requests_df = create_df(
        spark, [case[:2] for case in cases], "http_method string, http_path string"
    )
    assert_rows_equal(
        requests_df.select("*", raw_campaign_id(), raw_reward_id()), cases
    )


def test_parse_log_time_converts_to_utc_and_truncates_to_seconds(spark):
    cases = {
        "2019-06-01T18:00:00.829+08:00": datetime(2019, 6, 1, 10),
        "2019-12-31T22:00:00.999999-03:30": datetime(2020, 1, 1, 1, 30),
        "2019-03-10T02:30:00Z": datetime(2019, 3, 10, 2, 30),
        "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59),
        "2019-02-29T10:00:00Z": None,
        "2019-06-01T24:00:00Z": None,
        "2019-06-01T10:00:00": None,
        "2019-06-01T10:00:00+0800": None,
        "2019-06-01 10:00:00Z": None,
    }
    assert_expression_results(spark, "string", times.parse_log_time, cases)


def test_parse_export_time_requires_utc_suffix(spark):
    cases = {
        "2019-08-18 11:04:10.941 UTC": datetime(2019, 8, 18, 11, 4, 10),
        "2019-03-10 02:30:00 UTC": datetime(2019, 3, 10, 2, 30),
        "2019-08-18 11:04:10": None,
        "2019-08-32 11:04:10 UTC": None,
        " 2019-08-18 11:04:10 UTC": None,
    }
    assert_expression_results(spark, "string", times.parse_export_time, cases)


def test_weeks_start_on_monday(spark):
    cases = {
        datetime(2019, 8, 18, 23, 59, 59, 999999): date(2019, 8, 12),
        datetime(2019, 8, 19): date(2019, 8, 19),
        datetime(2020, 1, 1): date(2019, 12, 30),
    }
    assert_expression_results(spark, "timestamp_ntz", times.week_start, cases)


def test_utc_literal_uses_explicit_offset_or_falls_back_to_time_zone(spark):
    timestamps = ["2019-08-01", "2019-08-01 00:00:00", "2019-07-31T18:00:00+02:00"]
    literals_df = spark.range(1).select(
        [times.utc_literal(ts, "Asia/Singapore") for ts in timestamps]
    )
    assert_rows_equal(
        literals_df.toDF("a", "b", "c"), [[datetime(2019, 7, 31, 16)] * 3]
    )
    with pytest.raises(ValueError, match="first of May"):
        times.utc_literal("first of May")


@pytest.mark.parametrize("zone", ["Asia/Singapore", "Asia/Kathmandu", "Europe/Berlin"])
def test_local_time_matches_convert_timezone_all_year(spark, zone):
    timestamps_df = spark.range(365 * 48).selectExpr(
        "TIMESTAMP_NTZ '2019-01-01 00:29:59.5' + id * INTERVAL 30 MINUTES AS time"
    )
    expected = F.convert_timezone(F.lit("UTC"), F.lit(zone), "time")
    assert timestamps_df.filter(times.local_time("time", zone) != expected).isEmpty()
