"""Exact medians that never hold a group's values in memory."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _contains_median(count_col: str, cumulative_col: str) -> Column:
    """Check if the ``count_col`` values ending at rank ``cumulative_col`` include a middle one."""
    return F.expr(
        f"{cumulative_col} >= lower_middle AND {cumulative_col} - {count_col} < upper_middle"
    )


def exact_median(
    df: DataFrame, key: str, value_col: str, bin_width: float
) -> DataFrame:
    """Compute the ``median`` of the non-null values for each non-null ``key``.

    For an even count it is the mean of the two middle values. A histogram locates the one or two
    bins that contain them, and only the distinct values in those bins are sorted.
    """
    binned = (
        df.select(key, value_col)
        .dropna()
        .withColumn("bin", F.floor(F.col(value_col) / bin_width))
    )
    key_window = Window.partitionBy(key)
    median_bins = (
        binned.groupBy(key, "bin")
        .agg(F.count("*").alias("in_bin"))
        .withColumn("through_bin", F.sum("in_bin").over(key_window.orderBy("bin")))
        .withColumn("total", F.sum("in_bin").over(key_window))
        .selectExpr(
            "*", "(total + 1) DIV 2 AS lower_middle", "total DIV 2 + 1 AS upper_middle"
        )
        .filter(_contains_median("in_bin", "through_bin"))
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(key, "bin").orderBy(value_col)
    )
    return (
        binned.groupBy(key, "bin", value_col)
        .agg(F.count("*").alias("copies"))
        .join(median_bins, [key, "bin"])
        .withColumn(
            "through_value", F.col("through_bin") - F.col("in_bin") + running_count
        )
        .filter(_contains_median("copies", "through_value"))
        .groupBy(key)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )
