"""Parse CSV exports and strictly validate their records against the target table's schema.

Spark's CSV reader is too permissive for this: it accepts ``-5`` as an id and skips blank lines.
Each record is one line. Fields may be double-quoted, with inner quotes escaped by doubling. Empty
fields are null, whitespace is not trimmed, and backslash is not an escape character.
"""

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id
from stampcard.functions.times import parse_export_time
from stampcard.sources.parsed import get_accepted_rows, with_parse_result
from stampcard.sources.schemas import (
    CATALOG_LINES,
    TRANSACTION,
    TRANSACTION_LINES,
    Table,
)
from stampcard.sources.text import numbered_lines
from stampcard.sources.warehouse import Warehouse

# Matches a quoted or unquoted field and its trailing comma.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

CONVERTERS = {
    "bigint": numeric_id,
    "timestamp_ntz": parse_export_time,
    "string": lambda text: text,
}


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain split."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def split_records(records: DataFrame, table: Table) -> DataFrame:
    """Add ``field_count`` and a string column for each table column, matched by position."""
    fields = F.col("fields")
    raw_columns = {
        name: unquote_field(F.get(fields, i)) for i, name in enumerate(table.columns)
    }
    return (
        records.withColumn("fields", split_fields(F.col("line")))
        .withColumns({"field_count": F.size(fields), **raw_columns})
        .drop("fields")
    )


def parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse each ``line`` into the table's typed columns, with a rejection ``reason`` if invalid.

    The reason is the first failed check among ``wrong_field_count``, ``missing_value`` (a required
    column is empty) and ``bad_value`` (a field cannot be converted to its column's type).
    """
    conversions = {
        f"typed_{name}": CONVERTERS[dtype](F.col(name))
        for name, dtype in table.columns.items()
    }
    values = {name: F.col(f"typed_{name}") for name in table.columns}
    null_checks = [F.isnull(name) for name in table.required]
    cast_failures = [
        F.isnotnull(name) & F.isnull(value) for name, value in values.items()
    ]
    reason = (
        F.when(F.col("field_count") != len(table.columns), "wrong_field_count")
        .when(reduce(operator.or_, null_checks, F.lit(False)), "missing_value")
        .when(reduce(operator.or_, cast_failures), "bad_value")
    )
    typed_df = split_records(records, table).withColumns(conversions)
    return with_parse_result(typed_df, reason, **values).drop(
        "field_count", *conversions
    )


@contextmanager
def parsed_exports(lines: DataFrame, table: Table) -> Iterator[DataFrame]:
    """Apply ``parse_records`` to the lines of complete files, caching the result within the block.

    The first line of each file is treated as a header and skipped, regardless of its content.
    """
    keyed_df = lines.selectExpr(
        "file_name", "line", "xxhash64(file_path) AS file", "split_start"
    )
    # Keep the file name only for rejected records; it would double the size of valid ones.
    parsed_df = parse_records(keyed_df, table).withColumn(
        "file_name", F.expr("IF(reason IS NULL, NULL, file_name)")
    )
    with numbered_lines(parsed_df, "file", split=["split_start"]) as numbered_df:
        yield numbered_df.filter("line_no > 1")


def parse_valid_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse the records and return the valid ones with the schema of ``table``."""
    return get_accepted_rows(parse_records(records, table), table)


def read_landed_records(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read the raw CSV lines for ``table`` from its landing table, excluding headers."""
    if table == TRANSACTION:
        lines = warehouse.read(TRANSACTION_LINES.name)
    else:
        lines = warehouse.read(CATALOG_LINES.name).filter(
            F.col("file_name") == f"{table.name}.csv"
        )
    return lines.filter("line_no > 1")
