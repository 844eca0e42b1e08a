"""Deduplicate incoming rows against previously ingested rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``.

    Rows are compared on the incoming columns with null-safe equality. A single aggregation replaces
    a ``distinct`` and an anti join, and collapses duplicates on either side before the shuffle.
    """
    return (
        incoming.withColumn("is_stored", F.lit(False))
        .union(existing.select(*incoming.columns, F.lit(True)))
        .groupBy(*incoming.columns)
        .agg(F.bool_or("is_stored").alias("is_stored"))
        .filter("NOT is_stored")
        .drop("is_stored")
    )
