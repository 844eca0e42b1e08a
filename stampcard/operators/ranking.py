"""Ranking rows within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.sources.scratch import materialize


def top_k(
    df: DataFrame, k: int, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place``.

    Spark applies the limit before the shuffle as well, so each task sends at most ``k`` rows per
    group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each group's max row (nulls lowest), plus any measures."""
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *measures
    )
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Keys must be non-null and rows must not tie.

    A window would sort a whole group in one task. Instead, groups are range-partitioned, each task
    numbers its own rows, and offsets are derived from the cumulative partition sizes.
    """
    numbered = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_piece": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_piece")
    offsets = (
        numbered.groupBy(*keys, "_piece")
        .agg(F.count("*").alias("_size"), F.max("rank").alias("_last"))
        .withColumn("_shift", F.sum("_size").over(cumulative_window) - F.col("_last"))
    )
    return numbered.join(offsets, [*keys, "_piece"]).select(
        *df.columns, (F.col("rank") + F.col("_shift")).alias("rank")
    )
