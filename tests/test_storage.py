"""Tests for warehouses, versioned tables and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stampcard.concurrency import StepsFailedError, run_concurrently
from stampcard.session import temporary_settings
from stampcard.sources.filesystem import Location
from stampcard.sources.releases import Release, Releases
from stampcard.sources.schemas import CAMPAIGN, HTTP_LOG
from stampcard.sources.scratch import materialize
from stampcard.sources.versioned import (
    MAX_FOLDERS,
    Layout,
    MergeOnReadTable,
    VersionedTable,
)
from stampcard.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    inject_failure,
    create_df,
    make_other_request,
)

SCHEMA = "id bigint, day bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a table seeded with one row in each of two day partitions."""

    def load_table() -> VersionedTable:
        return VersionedTable(
            spark, str(tmp_path), SCHEMA, Layout("days", F.col("day"))
        )

    load_table().append(create_df(spark, [(1, 1), (2, 2)], SCHEMA), batch_id=0)
    return load_table


def test_reads_have_snapshot_isolation(spark, open_table):
    table = open_table()
    snapshot_df = table.read()
    table.replace(create_df(spark, [(3, 2)], SCHEMA), partitions=["2"])
    assert_rows_equal(snapshot_df, [(1, 1), (2, 2)])
    assert_rows_equal(open_table().read(), [(1, 1), (3, 2)])
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=2"]


def test_failed_update_leaves_table_unchanged(spark, open_table):
    with pytest.raises(Exception, match="stopped for the test"):
        open_table().replace(inject_failure(open_table().read()))
    assert_rows_equal(open_table().read(), [(1, 1), (2, 2)])


def test_replayed_batch_is_skipped(spark, open_table):
    for _ in range(2):
        open_table().append(create_df(spark, [(3, 3)], SCHEMA), batch_id=1)
    assert_rows_equal(open_table().read(), [(1, 1), (2, 2), (3, 3)])


def test_commit_from_stale_writer_is_rejected(spark, open_table):
    writer, stale_writer = open_table(), open_table()
    writer.append(create_df(spark, [(3, 3)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.append(create_df(spark, [(4, 4)], SCHEMA))


def test_latest_release_is_found_despite_expired_releases(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    for previous_version in (0, 1, 29):
        latest = releases.publish(
            {"before": previous_version}, after=Release(previous_version)
        )
    assert releases.current() == latest


def test_table_rejects_mismatched_partition_layout(spark, open_table):
    with pytest.raises(ValueError, match="stored in days, not in weeks"):
        VersionedTable(
            spark, open_table().root, SCHEMA, Layout("weeks", F.expr("day DIV 7"))
        )


def test_upsert_rewrites_only_partitions_with_changed_keys(spark, open_table):
    table = open_table()
    day_1_folders = table.folders["1"]
    updates_df = create_df(spark, [(2, 3), (2, 3)], SCHEMA)
    table.upsert(
        updates_df, ["id"], lambda df: df.groupBy("id").agg(F.max("day").alias("day"))
    )
    assert_rows_equal(table.read(), [(1, 1), (2, 3)])
    assert table.partitions == {"1", "3"}
    assert table.folders["1"] == day_1_folders


def test_compaction_bounds_folder_count_without_rewriting_base_folder(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, Layout("signs", F.expr("id >= 0"))
    )
    table.revise(table.current(), spark.range(20_000).selectExpr("id", "0L AS day"))
    (base_folder,) = table.folders["true"]
    for day in range(1, 2 * MAX_FOLDERS + 2):
        old_df = table.pick(["true"], lambda df: df.filter("id = 3"))
        table.revise(old_df, create_df(spark, [(3, day)], SCHEMA), batch_id=day)
        assert (
            len(table.folders["true"]) <= MAX_FOLDERS
            and base_folder in table.folders["true"]
        )
    table.expire(kept_releases=1)
    assert table.unused_folders() == []
    assert len(list((tmp_path / "releases").glob("*.json"))) == 1
    assert_rows_equal(table.current().filter("id BETWEEN 2 AND 3"), [(2, 0), (3, day)])


def test_expire_deletes_only_folders_created_by_same_writer(spark, open_table):
    table = open_table()
    for day in (3, 4):
        table.replace(create_df(spark, [(day, day)], SCHEMA))
    table.expire(kept_releases=1)
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "part=1",
        "part=2",
    ]


@pytest.mark.parametrize("is_divided", [True, False])
def test_append_preserves_existing_log_partitioning(spark, tmp_path, is_divided):
    warehouse = Warehouse(spark, str(tmp_path))
    requests = [make_other_request("ann", 0), (None,) * 4]
    log_df = create_df(spark, requests, HTTP_LOG)
    if is_divided:
        warehouse.append("http_log", log_df)
    else:
        log_df.write.parquet(warehouse.path("http_log"))
    warehouse.append("http_log", log_df)
    assert_rows_equal(warehouse.read("http_log"), requests * 2)
    assert (
        tmp_path / "http_log.parquet" / "utc_date=2019-08-05"
    ).exists() == is_divided


def test_create_table_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create(CAMPAIGN)
    assert (
        dict(spark.read.parquet(warehouse.path("campaign")).dtypes) == CAMPAIGN.columns
    )
    warehouse.append("campaign", create_df(spark, [(1, "Tea", None)], CAMPAIGN))
    warehouse.create(CAMPAIGN)
    assert_rows_equal(warehouse.read("campaign"), [(1, "Tea", None)])


def test_replace_table_removes_old_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        warehouse.replace(
            "days", create_df(spark, [(1, 1)], SCHEMA), partition_by=["day"]
        )
        stored_df = warehouse.replace(
            "days", create_df(spark, [(2, 2)], SCHEMA), partition_by=["day"]
        )
    assert_rows_equal(stored_df, [(2, 2)])


def test_materialize_writes_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


@pytest.mark.parametrize("scheme", ["", "file://"])
@pytest.mark.parametrize("ending", ["", "/", "/avro/..", "/avro//..", "/."])
def test_temporary_folder_is_created_under_normalized_parent(
    spark, tmp_path, scheme, ending
):
    folder = Location(spark, f"{scheme}{tmp_path}{ending}").new_temporary_folder("work")
    assert list(tmp_path.iterdir()) == [Path(folder.removeprefix("file:"))]


def test_concurrent_steps_all_finish_and_report_failures_by_name(spark):
    with pytest.raises(StepsFailedError, match="second failed") as exc_info:
        run_concurrently(
            spark, {"first": lambda: 1, "second": lambda: 1 / 0, "third": lambda: 3}
        )
    assert exc_info.value.results == {"first": 1, "third": 3}
    assert isinstance(exc_info.value.errors["second"], ZeroDivisionError)
