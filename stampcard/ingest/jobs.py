"""Jobs that incrementally update tables with a new batch.

The batch is read from ``inbox`` if given, otherwise from the raw lines landed in the warehouse at
``data_dir``. Target tables are stored under ``output_dir``, which defaults to a scratch directory.
The first run initialises each target from the source warehouse table, and later runs update the
existing target.
"""

from pyspark.sql import DataFrame, SparkSession

from stampcard.ingest.admission import admitted_rows, resolve_batch_name
from stampcard.ingest.compaction import MAX_FILE_BYTES, SMALL_FILE_BYTES, compact_log
from stampcard.ingest.daily_log import DailyLog
from stampcard.ingest.remote_copy import copy_to_remote
from stampcard.ingest.session_table import SessionTable
from stampcard.ingest.staging import StagingArea
from stampcard.ingest.upserts import CurrentTransactions, RewardCatalog
from stampcard.ingest.weekly_report import WeeklyReport
from stampcard.plans.transactions import enrich_transactions
from stampcard.sources.schemas import HTTP_LOG, REWARD, TRANSACTION, Table
from stampcard.sources.warehouse import Warehouse, read_tables

NAMED_TRANSACTION = Table(
    "named_transaction",
    {
        "id": "bigint",
        "status": "string",
        "updated_at": "timestamp_ntz",
        "reward_name": "string",
        "campaign_name": "string",
    },
)


def transaction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert CSV exports into the current-state transactions table.

    The upsert is idempotent: reapplying the same exports has no effect.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    target = CurrentTransactions(spark, output.folder("current_transactions"))
    target.start_from(source.read(TRANSACTION.name))
    with admitted_rows(source, output, TRANSACTION, inbox) as transactions:
        target.merge(transactions)
    return target.read()


def reward_catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Refresh the rewards table from a full snapshot and report the changes."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    catalog = RewardCatalog(spark, output.folder("reward_catalog"))
    with admitted_rows(source, output, REWARD, inbox, "line_no") as snapshot:
        catalog.refresh(snapshot, initial=source.read(REWARD.name))
    return catalog.read()


def http_log_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Merge log lines into the date-partitioned log, skipping duplicate requests."""
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    log = DailyLog(spark, output.folder("daily_log"))
    log.start_from(source.read(HTTP_LOG.name))
    with admitted_rows(source, output, HTTP_LOG, inbox) as requests:
        log.merge(requests)
    return log.growth_by_date()


def log_table_compaction(
    spark: SparkSession,
    output_dir: str,
    small_bytes: int = SMALL_FILE_BYTES,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Compact the small files that ``http_log_daily_merge`` runs have written to ``output_dir``."""
    log = DailyLog(spark, Warehouse(spark, output_dir).folder("daily_log"))
    return compact_log(log, small_bytes, max_bytes)


def session_table_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Update the session table with new log lines, which may extend or merge existing sessions.

    Batches may arrive in any order, and each is applied exactly once. A batch is identified by its
    ``delivery`` name, or by a content hash if none is given.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    sessions = SessionTable(spark, output.folder("sessions"))
    sessions.start_from(source.read(HTTP_LOG.name))
    with admitted_rows(source, output, HTTP_LOG, inbox, "file_name") as requests:
        sessions.add(requests, resolve_batch_name(requests, inbox, delivery))
    return sessions.read()


def weekly_report_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Update the weekly report with late-arriving exports and return the restated rows.

    Batches may arrive in any order, and each is applied exactly once. A batch is identified by its
    ``delivery`` name, or by a content hash if none is given.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse.for_output(spark, output_dir)
    report = WeeklyReport(
        spark, output.folder("weekly_report"), source.read(REWARD.name)
    )
    report.start_from(source.read(TRANSACTION.name))
    with admitted_rows(source, output, TRANSACTION, inbox, "file_name") as transactions:
        return report.restate(
            transactions, resolve_batch_name(transactions, inbox, delivery)
        )


def csv_stage_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage transactions enriched with reward and campaign names as CSV, then read them back.

    Each call overwrites the previously staged data.
    """
    source_dfs = read_tables(
        spark, data_dir, "reward_transaction", "reward_campaign", "campaign"
    )
    staging = StagingArea(
        spark, Warehouse.for_output(spark, output_dir).folder("staging")
    )
    staging.write(NAMED_TRANSACTION, enrich_transactions(*source_dfs))
    return staging.read(NAMED_TRANSACTION)


def remote_warehouse_copy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    submit: bool = False,
    role: str | None = None,
) -> DataFrame:
    """Stage the five tables in object storage and, with ``submit``, bulk-load the remote warehouse.

    Connection settings and credentials are read from environment variables.
    """
    if submit and not output_dir:
        raise ValueError("the remote warehouse needs an output_dir that it can read")
    staging = StagingArea(
        spark, Warehouse.for_output(spark, output_dir).folder("staging")
    )
    return copy_to_remote(Warehouse(spark, data_dir), staging, submit, role)
