"""Validate an incoming batch: parse its lines, quarantine rejects and yield the valid rows."""

import hashlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.sources.csv_records import (
    parse_records,
    parsed_exports,
    read_landed_records,
)
from stampcard.sources.filesystem import Location
from stampcard.sources.log_lines import parse_log_lines
from stampcard.sources.parsed import (
    get_accepted_rows,
    get_quarantine_table_name,
    get_rejected_lines,
)
from stampcard.sources.schemas import HTTP_LOG, LOG_LINES, Table
from stampcard.sources.scratch import cached
from stampcard.sources.text import read_lines
from stampcard.sources.warehouse import Warehouse


def _parse_and_cache(
    source: Warehouse, table: Table, inbox: str | None
) -> AbstractContextManager[DataFrame]:
    if table == HTTP_LOG and inbox:
        return cached(
            parse_log_lines(read_lines(source.spark, inbox).select("file_name", "line"))
        )
    if table == HTTP_LOG:
        return cached(parse_log_lines(source.read(LOG_LINES.name).drop("delivered_at")))
    if inbox:
        return parsed_exports(read_lines(source.spark, inbox), table)
    return cached(parse_records(read_landed_records(source, table), table))


def _quarantine_new_rejects(
    output: Warehouse, table: Table, rejects: DataFrame
) -> None:
    name = get_quarantine_table_name(table)
    output.append(
        name, rejects.exceptAll(output.read(name)) if output.exists(name) else rejects
    )


@contextmanager
def admitted_rows(
    source: Warehouse, output: Warehouse, table: Table, inbox: str | None, *extra: str
) -> Iterator[DataFrame]:
    """Yield the valid rows for ``table`` from ``inbox`` if given, otherwise from the landed lines.

    Parsed lines are cached for all actions inside the block. Rejected lines are appended to the
    quarantine table in ``output``, and are not duplicated on a rerun.
    """
    with _parse_and_cache(source, table, inbox) as parsed_df:
        _quarantine_new_rejects(output, table, get_rejected_lines(parsed_df))
        yield get_accepted_rows(parsed_df, table, *extra)


def resolve_batch_name(df: DataFrame, inbox: str | None, batch_name: str | None) -> str:
    """Return ``batch_name`` if given, otherwise a hash of the row contents and inbox file names."""
    if batch_name is not None:
        return str(batch_name)
    fingerprint = df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38)"))
    ).first()
    file_names = Location(df.sparkSession, inbox).names() if inbox else []
    return hashlib.sha256(repr((*fingerprint, *file_names)).encode()).hexdigest()[:32]
