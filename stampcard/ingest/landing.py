"""Write raw file lines to landing tables so they can be validated before loading."""

from pyspark.sql import DataFrame, SparkSession

from stampcard.sources.schemas import LINE_TABLES, TABLES
from stampcard.sources.text import numbered_lines, read_lines
from stampcard.sources.warehouse import Warehouse


def land_files(spark: SparkSession, inbox: str, table: str, data_dir: str) -> DataFrame:
    """Overwrite http_log_lines, catalog_csv or transaction_csv with raw lines from ``inbox``."""
    if TABLES.get(table) not in LINE_TABLES:
        raise ValueError(f"{table!r} is not a table of raw lines")
    lines = read_lines(spark, inbox)
    with numbered_lines(
        lines, "file_name", split=["file_path", "split_start"]
    ) as numbered_df:
        return Warehouse(spark, data_dir).replace(
            table, numbered_df.select(*TABLES[table].columns)
        )
