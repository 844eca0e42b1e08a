"""Export the five loaded tables to a remote warehouse that bulk-loads from object storage.

Spark writes the files in parallel and the warehouse loads them with one ``COPY`` per table,
so no rows pass through a database connection.
"""

import logging
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame

from stampcard.concurrency import StepsFailedError, run_concurrently
from stampcard.ingest.staging import StagingArea, get_staging_format
from stampcard.sources.schemas import FOREIGN_KEYS, KEYED_TABLES, LOADED_TABLES, Table
from stampcard.sources.warehouse import Warehouse, write_and_count, create_literal_df

logger = logging.getLogger(__name__)

StatementExecutor = Callable[[str], object]

# Avro fields map to columns by name. CSV fields map by position, and the header is skipped.
FORMAT_CLAUSES = {
    "avro": "FORMAT AS AVRO 'auto'",
    "csv": "FORMAT AS CSV IGNOREHEADER 1",
}

# Spark-to-warehouse type mapping. Strings use the maximum length because paths can be very long.
REMOTE_TYPES = {
    "bigint": "BIGINT",
    "string": "VARCHAR(MAX)",
    "timestamp_ntz": "TIMESTAMP",
}

# Avro is loaded by name, so the log's timestamp column must match its Avro field name.
REMOTE_COLUMN_NAMES = {"event_time": "timestamp"}

REPORT_SCHEMA = (
    "table_name string, file_format string, rows_staged bigint, status string"
)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "''") + "'"


def build_create_statement(table: Table) -> str:
    """Build a remote table's ``CREATE TABLE IF NOT EXISTS`` statement, with key constraints."""
    has_primary_key = table in KEYED_TABLES
    definitions = [
        f'"{REMOTE_COLUMN_NAMES.get(name, name)}" {REMOTE_TYPES[data_type]}'
        + (" NOT NULL" if has_primary_key and name in table.required else "")
        for name, data_type in table.columns.items()
    ]
    if has_primary_key:
        definitions.append("PRIMARY KEY (id)")
    definitions += [
        f"FOREIGN KEY ({key.column}) REFERENCES {key.parent} (id)"
        for key in FOREIGN_KEYS
        if key.table == table.name
    ]
    return f"CREATE TABLE IF NOT EXISTS {table.name} ({', '.join(definitions)})"


def build_copy_statement(table: Table, folder: str, role: str | None = None) -> str:
    """Build the ``COPY`` statement for a staging folder, using ``role`` or the default IAM role."""
    # The trailing slash is required: ``campaign`` is also a prefix of ``campaign_reward_mapping``.
    prefix = folder.replace("s3a://", "s3://", 1).rstrip("/") + "/"
    iam_role = _quote_literal(role) if role else "default"
    format_clause = FORMAT_CLAUSES[get_staging_format(table)]
    return f"COPY {table.name} FROM {_quote_literal(prefix)} IAM_ROLE {iam_role} {format_clause}"


@contextmanager
def remote_transaction() -> Iterator[StatementExecutor]:
    """Open a remote warehouse transaction using PGHOST, PGDATABASE, PGUSER and PGPASSWORD."""
    if "PGHOST" not in os.environ:
        raise RuntimeError(
            "set PGHOST and the other PG* variables to reach the remote warehouse"
        )
    try:
        import psycopg
    except ImportError as error:
        raise RuntimeError(
            "the remote copy needs psycopg: install stampcard[remote]"
        ) from error
    with psycopg.connect(client_encoding="utf8") as connection:
        yield connection.execute


def stage_tables(source: Warehouse, staging: StagingArea) -> dict[str, int]:
    """Stage the five tables concurrently and return row counts by table name."""

    def stage_table(table: Table) -> int:
        return write_and_count(source.read(table.name), partial(staging.write, table))

    return run_concurrently(
        source.spark, {t.name: partial(stage_table, t) for t in LOADED_TABLES}
    )


def copy_tables(
    staging: StagingArea, execute: StatementExecutor, role: str | None = None
) -> None:
    """Create and load each remote table. Failures raise ``StepsFailedError`` naming the table."""
    for table in LOADED_TABLES:
        try:
            execute(build_create_statement(table))
            execute(build_copy_statement(table, staging.folder(table), role))
        except Exception as error:
            raise StepsFailedError({table.name: error}, {}) from error


def copy_to_remote(
    source: Warehouse, staging: StagingArea, submit: bool, role: str | None = None
) -> DataFrame:
    """Stage the tables, then load them into the remote warehouse in a single transaction.

    If ``submit`` is false, the statements are logged instead of executed.
    """
    row_counts = stage_tables(source, staging)
    with remote_transaction() if submit else nullcontext(logger.info) as execute:
        copy_tables(staging, execute, role)
    status = "loaded" if submit else "staged"
    report = [
        (t.name, get_staging_format(t), row_counts[t.name], status)
        for t in LOADED_TABLES
    ]
    return create_literal_df(source.spark, report, REPORT_SCHEMA)
