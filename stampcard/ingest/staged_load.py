"""Bulk loading: validate input files, stage the valid rows, and append them to their tables.

Keys are not enforced and nothing is deduplicated, so loading a folder twice appends it twice.
For idempotent loads, see ``resumable``, ``daily_log`` and ``upserts``.
"""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stampcard.concurrency import run_concurrently
from stampcard.ingest.staging import StagingArea
from stampcard.sources.avro import parse_log_avro
from stampcard.sources.csv_records import parsed_exports
from stampcard.sources.log_lines import parse_log_lines
from stampcard.sources.parsed import (
    get_accepted_rows,
    get_quarantine_table_name,
    get_rejected_lines,
)
from stampcard.sources.schemas import HTTP_LOG, LOADED_TABLES, TABLES, Table
from stampcard.sources.text import read_lines
from stampcard.sources.warehouse import Warehouse, create_literal_df

logger = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_read bigint, rows_rejected bigint, "
    "rows_after bigint, latest_time timestamp_ntz"
)


@dataclass(frozen=True)
class Load:
    """The source folder, target table and file format of a load.

    The format is ``csv`` for exports with a header. The log may also come as raw ``text`` or
    already converted to ``avro``.
    """

    folder: str
    table: str
    file_format: str

    def __post_init__(self) -> None:
        if TABLES.get(self.table) not in LOADED_TABLES:
            raise ValueError(f"cannot load into table {self.table!r}")
        formats = ("csv", "text", "avro") if self.table == HTTP_LOG.name else ("csv",)
        if self.file_format not in formats:
            raise ValueError(
                f"{self.table} loads from {formats}, not from {self.file_format!r}"
            )

    @classmethod
    def parse(cls, spec: str) -> "Load":
        """Parse a load specification of the form ``table:format:folder``."""
        table, file_format, folder = spec.split(":", 2)
        return cls(folder, table, file_format)


def _parse_files(spark: SparkSession, load: Load) -> AbstractContextManager[DataFrame]:
    """Parse the load's files. The log is large and cheap to parse, so it is not cached."""
    if load.file_format == "avro":
        return nullcontext(parse_log_avro(spark, load.folder))
    lines = read_lines(spark, load.folder)
    if load.file_format == "text":
        return nullcontext(parse_log_lines(lines))
    return parsed_exports(lines, TABLES[load.table])


def load_table(
    warehouse: Warehouse, load: Load, staging: StagingArea | None = None
) -> tuple[int, int]:
    """Append a folder to its table and return the counts of lines read and rejected.

    The table is created if it does not exist. Valid rows pass through ``staging`` if given, and are
    appended directly otherwise. Rejected lines are appended to the quarantine table.
    """
    table = TABLES[load.table]
    observation = Observation()
    warehouse.create(table)
    with _parse_files(warehouse.spark, load) as parsed:
        counts = F.count("*").alias("read"), F.count("reason").alias("rejected")
        observed = parsed.observe(observation, *counts)
        if staging:
            rejected = staging.admit(table, observed)
        else:
            warehouse.append(table.name, get_accepted_rows(parsed, table))
            rejected = get_rejected_lines(observed)
        if not staging or observation.get["rejected"]:
            warehouse.append(get_quarantine_table_name(table), rejected)
        lines_read = observation.get["read"]
        lines_rejected = observation.get["rejected"]
    if staging:
        warehouse.append(table.name, staging.read(table))
    logger.info(
        "%s: read %d lines, rejected %d", table.name, lines_read, lines_rejected
    )
    return lines_read, lines_rejected


def _get_count_and_latest_time(df: DataFrame, table: Table) -> tuple[int, str | None]:
    latest = F.max(table.time_columns[0]) if table.time_columns else F.lit(None)
    return tuple(df.agg(F.count("*"), latest.cast("string")).first())


def _load_and_report(warehouse: Warehouse, load: Load, staging: StagingArea) -> tuple:
    table = TABLES[load.table]
    rows_before = (
        warehouse.read(table.name).count() if warehouse.exists(table.name) else 0
    )
    lines_read, lines_rejected = load_table(warehouse, load, staging)
    rows_after, latest_time = _get_count_and_latest_time(
        warehouse.read(table.name), table
    )
    return table.name, rows_before, lines_read, lines_rejected, rows_after, latest_time


def staged_load(
    spark: SparkSession,
    loads: Sequence[Load],
    data_dir: str,
    staging_dir: str | None = None,
) -> DataFrame:
    """Stage input files, append them to the warehouse tables, and return a per-table report.

    Tables load concurrently. If some fail, the others still finish, and ``StepsFailedError``
    reports the errors keyed by table name.
    """
    if len({load.table for load in loads}) < len(loads):
        raise ValueError("each table can have only one load in a run")
    warehouse = Warehouse(spark, data_dir)
    staging = StagingArea(spark, staging_dir or warehouse.folder("staging"))
    steps = {
        load.table: partial(_load_and_report, warehouse, load, staging)
        for load in loads
    }
    return create_literal_df(
        spark, list(run_concurrently(spark, steps).values()), REPORT_SCHEMA
    )
