"""The staging area: one folder of validated data per table, in formats that bulk loaders read.

The log is staged as Avro and loaded by field name. All other tables are staged as CSV and loaded
by position. Timestamps are staged in UTC with second precision.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stampcard.sources.avro import (
    read_log_avro,
    stage_avro_and_split_rejects,
    write_log_avro,
)
from stampcard.sources.csv_files import read_staged_csv, write_staged_csv
from stampcard.sources.filesystem import Location
from stampcard.sources.parsed import get_accepted_rows, get_rejected_lines
from stampcard.sources.schemas import HTTP_LOG, Table
from stampcard.sources.warehouse import create_empty_df


def get_staging_format(table: Table) -> str:
    return "avro" if table == HTTP_LOG else "csv"


@dataclass(frozen=True)
class StagingArea:
    """Per-table staging folders under ``root``."""

    spark: SparkSession
    root: str

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's staging folder with ``df``."""
        df = df.select(*table.columns)
        if get_staging_format(table) == "avro":
            write_log_avro(df, self.folder(table), mode="overwrite")
        else:
            write_staged_csv(df, self.folder(table))

    def admit(self, table: Table, parsed: DataFrame) -> DataFrame:
        """Overwrite the table's staging folder with accepted rows and return the rejected lines."""
        if get_staging_format(table) == "csv":
            self.write(table, get_accepted_rows(parsed, table))
            return get_rejected_lines(parsed)
        records_dir, rejected = stage_avro_and_split_rejects(parsed, self.folder(table))
        self.write(table, create_empty_df(self.spark, table.ddl))
        records_dir.move_to(Location(self.spark, f"{self.folder(table)}/records"))
        return rejected

    def read(self, table: Table) -> DataFrame:
        if get_staging_format(table) == "avro":
            return read_log_avro(self.spark, self.folder(table))
        return read_staged_csv(self.spark, self.folder(table), table.ddl)
