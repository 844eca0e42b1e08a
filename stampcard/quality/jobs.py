"""Data quality jobs that run against the warehouse in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.quality import constraints, deliveries, plausibility, reconciliation
from stampcard.quality.constraints import union_all
from stampcard.sources.csv_records import parse_valid_rows, read_landed_records
from stampcard.sources.log_lines import parse_log_lines
from stampcard.sources.parsed import get_quarantine_table_name, get_rejected_lines
from stampcard.sources.schemas import FOREIGN_KEYS, HTTP_LOG, KEYED_TABLES, LOG_LINES
from stampcard.sources.warehouse import Warehouse, read_tables


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated after appending the landed exports."""
    source = Warehouse(spark, data_dir)
    return union_all(
        constraints.find_duplicate_keys(
            table,
            source.read(table.name),
            parse_valid_rows(read_landed_records(source, table), table),
        )
        for table in KEYED_TABLES
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the required fields of the landed exports and the stored log."""
    source = Warehouse(spark, data_dir)
    export_null_counts = [
        constraints.count_missing_fields(table, read_landed_records(source, table))
        for table in KEYED_TABLES
    ]
    return union_all(
        [
            *export_null_counts,
            constraints.count_missing_values(HTTP_LOG, source.read(HTTP_LOG.name)),
        ]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign key values that reference a missing campaign or reward."""
    source = Warehouse(spark, data_dir)
    return union_all(
        constraints.find_foreign_key_violations(
            key, source.read(key.table), source.read(key.parent)
        )
        for key in FOREIGN_KEYS
    )


def check_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ids in request paths that match no known campaign or reward."""
    return constraints.find_unknown_log_ids(
        *read_tables(spark, data_dir, "http_log", "campaign", "reward_campaign")
    )


def check_voucher_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vouchers that were redeemed or expired before being issued, or redeemed after expiry."""
    return plausibility.find_invalid_voucher_times(
        Warehouse(spark, data_dir).read("voucher")
    )


def check_shared_accounts(
    spark: SparkSession, data_dir: str, min_hours: int = 8, min_days: int = 3
) -> DataFrame:
    """List user ids whose daily active hours suggest a shared account."""
    log = Warehouse(spark, data_dir).read("http_log")
    return plausibility.find_shared_accounts(log, min_hours, min_days)


def mapping_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the campaign-reward mapping with reward ownership, including transaction counts."""
    table_names = "campaign_reward_mapping", "reward_campaign", "reward_transaction"
    return reconciliation.reconcile_mapping_with_owners(
        *read_tables(spark, data_dir, *table_names)
    )


def voucher_log_reconciliation(
    spark: SparkSession, data_dir: str, max_delay_seconds: int = 60
) -> DataFrame:
    """List issue requests with no matching voucher, and vouchers with no matching request."""
    tables = read_tables(spark, data_dir, "http_log", "voucher")
    return reconciliation.reconcile_issues_with_vouchers(*tables, max_delay_seconds)


def http_log_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return invalid landed log lines, with their location and rejection reason."""
    rejected_lines = get_rejected_lines(
        parse_log_lines(Warehouse(spark, data_dir).read("http_log_lines"))
    )
    return Warehouse.for_output(spark, output_dir).replace(
        get_quarantine_table_name(LOG_LINES), rejected_lines
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed CSV file to detect schema drift."""
    source = Warehouse(spark, data_dir)
    return union_all(
        deliveries.infer_column_types(source.read(name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("catalog_csv", "transaction_csv")
    )


def log_delivery_lateness(
    spark: SparkSession,
    data_dir: str,
    allowance_seconds: Sequence[int] = (0, 300, 3600, 21600, 86400, 259200),
) -> DataFrame:
    """Count the log lines that a streaming job would drop for each watermark delay."""
    lines = Warehouse(spark, data_dir).read("http_log_lines")
    return deliveries.measure_delivery_lateness(lines, allowance_seconds)
