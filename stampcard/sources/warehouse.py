"""A warehouse is a folder with one Parquet dataset per table, named ``<table>.parquet``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stampcard.sources.filesystem import REPLACE_ALL_PARTITIONS, Location
from stampcard.sources.schemas import TABLES, Table
from stampcard.sources.scratch import create_scratch_folder

PARQUET_SUFFIX = ".parquet"
DATE_PARTITION_COLUMN = "utc_date"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of literals from a few driver-side rows, such as a job's run report.

    Unlike ``createDataFrame``, this starts no Python workers on the executors.
    """
    if not rows:
        return create_empty_df(spark, schema)
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    structs = [
        F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in string_rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], object]) -> int:
    """Write ``df`` with ``write_fn`` and return the row count without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``root``. Nothing else in that folder is touched."""

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a temporary one if no root is given."""
        return cls(spark, root or create_scratch_folder(spark))

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet dataset."""
        return f"{self.root}/{name}{PARQUET_SUFFIX}"

    def folder(self, name: str) -> str:
        """Return the path for output other than a plain table, such as staged files or a model."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        df = self._scan(name)
        return df.drop(DATE_PARTITION_COLUMN) if name in TABLES else df

    def read_range(self, name: str, start: Column, end: Column) -> DataFrame:
        """Read an inclusive range of the table's ``dated_by`` column, with partition pruning."""
        df = self._scan(name).filter(F.col(TABLES[name].dated_by).between(start, end))
        if DATE_PARTITION_COLUMN in df.columns:
            df = df.filter(
                F.col(DATE_PARTITION_COLUMN).between(
                    start.cast("date"), end.cast("date")
                )
            )
        return df.drop(DATE_PARTITION_COLUMN)

    def _scan(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in TABLES:
            reader = reader.schema(TABLES[name].ddl)
        return reader.parquet(self.path(name))

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table.name):
            self.append(table.name, create_empty_df(self.spark, table.ddl))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df``. ``dated_by`` tables are date-partitioned unless stored unpartitioned."""
        time_column = TABLES[name].dated_by if name in TABLES else None
        entries = (
            Location(self.spark, self.path(name)).names(limit=1) if time_column else []
        )
        if time_column and all(
            entry.startswith(f"{DATE_PARTITION_COLUMN}=") for entry in entries
        ):
            dated_df = df.withColumn(DATE_PARTITION_COLUMN, F.to_date(time_column))
            writer = dated_df.hint(
                "rebalance", DATE_PARTITION_COLUMN
            ).write.partitionBy(DATE_PARTITION_COLUMN)
        else:
            writer = df.write
        writer.mode("append").parquet(self.path(name))

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or fully overwrite a table with ``df``, and read it back."""
        writer = df.write.mode("overwrite").options(**REPLACE_ALL_PARTITIONS)
        writer.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name, and return the names."""
        entries = Location(self.spark, self.root).names()
        names = [
            entry.removesuffix(PARQUET_SUFFIX)
            for entry in entries
            if entry.endswith(PARQUET_SUFFIX)
        ]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read the named tables from the warehouse at ``root``, in the given order."""
    warehouse = Warehouse(spark, root)
    return [warehouse.read(name) for name in names]
