"""Parse result helpers: typed columns, plus a ``reason`` and the raw ``line`` for rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.sources.schemas import Table

QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def with_parse_result(rows: DataFrame, reason: Column, **values: Column) -> DataFrame:
    """Add the parsed ``values`` and rejection ``reason``, and set ``line`` to null for valid rows.

    The columns pass through a single-row generator to block predicate pushdown. Otherwise, a
    filter on ``reason`` would inline its expression and parse each line many times.
    """
    parsed_df = rows.withColumns({"reason": reason, **values})
    other_columns = [
        name for name in parsed_df.columns if name != "reason" and name not in values
    ]
    parse_result = F.inline(F.array(F.struct(*values, "reason")))
    return parsed_df.select(*other_columns, parse_result).withColumn(
        "line", F.expr("IF(reason IS NULL, NULL, line)")
    )


def get_accepted_rows(
    parsed_df: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return the valid rows with the columns of ``table`` and any ``extra_columns``."""
    return parsed_df.filter("reason IS NULL").select(*table.columns, *extra_columns)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their file name, line number (if known) and reason."""
    line_no = (
        F.col("line_no")
        if "line_no" in parsed_df.columns
        else F.lit(None).cast("bigint")
    )
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", line_no.alias("line_no"), "line", "reason"
    )


def get_quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores lines rejected while loading ``table``."""
    return f"{table.name}_quarantine"
