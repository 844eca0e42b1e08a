"""Intermediate tables in shared storage that survive executor loss and are cleaned up early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.session import temporary_settings
from stampcard.sources.filesystem import Location
from stampcard.sources.scratch import materialize, create_scratch_folder

WRITE_CONF = {
    # Split skewed join keys even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile larger methods. Above this size Spark generates several small ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a table that is kept for the lifetime of the application."""
    with temporary_settings(df.sparkSession, WRITE_CONF):
        return materialize(df)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``key`` in a way that allows skew join optimization.

    Spark only splits a skewed key if both sides come directly from a shuffle. A null-safe
    comparison makes the join keys differ from the grouping keys, so the aggregate is reshuffled.
    """
    condition = F.col(key).eqNullSafe(F.col("summarised"))
    return df.join(agg_df.withColumnRenamed(key, "summarised"), condition, how).drop(
        "summarised"
    )


class Workspace:
    """Context manager for a new scratch folder of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark)
        self._tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        Location(self._spark, self._folder).remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back.

        This gives the planner its size, and lets Spark split skewed keys when joining two such
        tables.
        """
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with temporary_settings(self._spark, WRITE_CONF):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
