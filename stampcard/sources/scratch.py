"""Cache intermediate results, or materialize them in shared storage to survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stampcard.sources.filesystem import NO_SUCCESS_MARKER, Location


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that all executors can access. It is deleted on application exit.

    It is created under ``spark.checkpoint.dir``, falling back to ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return Location(spark, root).new_temporary_folder("stampcard")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to a scratch table and read them back.

    This truncates the lineage and gives downstream joins an actual size instead of an estimate.
    Spark broadcasts the table if it is small, and otherwise can split a skewed shuffle join on it.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.options(**NO_SUCCESS_MARKER).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but eager, so that joins are planned with accurate size statistics."""
    with cached(rows):
        rows.count()
        yield rows
