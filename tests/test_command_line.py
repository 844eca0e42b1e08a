"""Tests for running jobs from the command line."""

import re
from pathlib import Path

import pytest

from stampcard import cli
from stampcard.ingest.staged_load import Load
from stampcard.plans.duckdb_sql import WEEKLY_REWARD_PERFORMANCE
from tests.support import assert_matches_sql


def parse_options(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_options_use_job_parameter_types_and_defaults():
    hotspot_args = parse_options("engagement_hotspots --data-dir tables --top 3")
    assert (
        hotspot_args["top"],
        hotspot_args["campaign_id"],
        hotspot_args["output_dir"],
    ) == (3, 1, None)
    gap_args = parse_options(
        "session_gap_sensitivity --data-dir tables --gap-seconds 30 90"
    )
    assert gap_args["gap_seconds"] == [30, 90]
    load_args = parse_options(
        "staged_load --data-dir tables --loads campaign:csv:hdfs:///in"
    )
    assert load_args["loads"] == [Load("hdfs:///in", "campaign", "csv")]
    assert parse_options("remote_warehouse_copy --data-dir tables --submit")["submit"]


@pytest.mark.parametrize(
    "command",
    [
        "session_report",
        "no_such_job",
        "staged_load --data-dir t --loads campaign:xml:in",
    ],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        parse_options(command)


def test_save_writes_result_as_parquet(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "report")
    cli.main(["weekly_reward_performance", "--data-dir", awkward, "--save", output_dir])
    assert_matches_sql(
        spark.read.parquet(output_dir), awkward, WEEKLY_REWARD_PERFORMANCE
    )


def test_expect_empty_fails_when_check_returns_rows(spark, awkward, empty):
    cli.main(["check_voucher_times", "--data-dir", empty, "--expect-empty"])
    with pytest.raises(SystemExit, match="check_voucher_times found rows"):
        cli.main(["check_voucher_times", "--data-dir", awkward, "--expect-empty"])


def test_sql_command_binds_values_as_parameters(spark, awkward, capsys):
    query = "SELECT :note AS note FROM campaign WHERE id = :id"
    cli.main(
        [
            "sql",
            "--data-dir",
            awkward,
            "--query",
            query,
            "--values",
            "id=2",
            "note=it's a=b",
        ]
    )
    assert capsys.readouterr().out.count("|it's a=b|") == 1


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert cli.discover_jobs().keys() <= set(re.findall(r"`(\w+)`", readme))
