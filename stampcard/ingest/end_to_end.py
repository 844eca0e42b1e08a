"""End-to-end pipelines that load raw files and write a report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stampcard.concurrency import run_concurrently
from stampcard.ingest.staged_load import Load, load_table
from stampcard.ingest.staging import StagingArea
from stampcard.plans import session_reports, weekly
from stampcard.sources.warehouse import Warehouse


def _load_new_tables(warehouse: Warehouse, *loads: Load) -> None:
    """Load files through staging into new typed tables. Fail if any table already exists."""
    for load in loads:
        if warehouse.exists(load.table):
            raise FileExistsError(f"{warehouse.path(load.table)} exists already")
    staging = StagingArea(warehouse.spark, warehouse.folder("staging"))
    steps = {
        load.table: partial(load_table, warehouse, load, staging) for load in loads
    }
    run_concurrently(warehouse.spark, steps)


def analyse_raw_log(
    spark: SparkSession, log_dir: str, mapping_csv: str, output_dir: str
) -> DataFrame:
    """Convert raw log files to Avro, load them and the mapping, and write the session report."""
    warehouse = Warehouse(spark, output_dir)
    _load_new_tables(
        warehouse,
        Load(log_dir, "http_log", "text"),
        Load(mapping_csv, "campaign_reward_mapping", "csv"),
    )
    report = session_reports.session_report(
        warehouse.read("http_log"), warehouse.read("campaign_reward_mapping")
    )
    return warehouse.replace("session_report", report)


def analyse_csv_exports(
    spark: SparkSession,
    campaign_csv: str,
    reward_csv: str,
    transaction_csv: str,
    output_dir: str,
) -> DataFrame:
    """Load the three CSV exports into new tables and write the weekly reward report."""
    warehouse = Warehouse(spark, output_dir)
    _load_new_tables(
        warehouse,
        Load(campaign_csv, "campaign", "csv"),
        Load(reward_csv, "reward_campaign", "csv"),
        Load(transaction_csv, "reward_transaction", "csv"),
    )
    weekly_counts = weekly.count_weekly_transactions(
        warehouse.read("reward_transaction"), warehouse.read("reward_campaign")
    )
    return warehouse.replace(
        "weekly_reward_performance", weekly.with_weekly_change(weekly_counts)
    )
