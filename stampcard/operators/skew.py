"""Data skew helpers: hot key detection, partition sizing and repartitioning before a fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

HEAVY_KEY_ROWS = 10_000
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_HOT_KEY = 50
ROWS_PER_TASK = 250_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = HEAVY_KEY_ROWS
) -> list[Row]:
    """Return the values of ``keys`` with about ``min_rows`` rows or more, most frequent first.

    The result is estimated from a sample and capped at ``MAX_HOT_KEYS``. Use it only to choose
    between plans that give the same result.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    hot_keys = counts.filter(F.col("count") >= min_rows * fraction).orderBy(
        F.desc("count"), *keys
    )
    return hot_keys.limit(MAX_HOT_KEYS).select(*keys).collect()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the Spark session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(row_count: int, at_least: int) -> int:
    """Return a partition count that keeps in-memory rows per task bounded as the input grows."""
    return max(at_least, -(-row_count // ROWS_PER_TASK))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a step that multiplies the row count.

    The partition count is explicit because adaptive query execution would otherwise coalesce the
    partitions based on their input size.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)
