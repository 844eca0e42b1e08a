"""Exactly-once ingestion of log files that can resume after an interruption."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.sources.filesystem import REPLACE_ALL_PARTITIONS, Location
from stampcard.sources.log_lines import (
    IS_LOADED,
    IS_QUARANTINED,
    CLASSIFIED_LINES_SCHEMA,
    classify_log_lines,
)
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.text import read_lines
from stampcard.sources.versioned import VersionedTable
from stampcard.sources.warehouse import create_empty_df

MAX_FILES_PER_LOAD = 10_000
NAMES_PER_LOOKUP = 100_000

LEDGER_SCHEMA = (
    "file_name string, lines_read bigint, rows_loaded bigint, lines_rejected bigint, "
    "first_event timestamp_ntz, last_event timestamp_ntz"
)


class ResumableLog:
    """A log table with a quarantine and a ledger of committed files.

    Files are ingested in numbered loads. Each load writes its lines to its own directory, then
    commits its files to the ledger. Only a commit advances the load ID, so readers never see an
    interrupted load, and the next load reuses the ID and overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger = VersionedTable(spark, f"{root}/ledger", LEDGER_SCHEMA)

    def requests(self) -> DataFrame:
        """Return the valid lines of committed files as ``http_log`` rows with ``file_name``."""
        return (
            self._recorded_lines()
            .filter(IS_LOADED)
            .select(*HTTP_LOG.columns, "file_name")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines of committed files."""
        return (
            self._recorded_lines()
            .filter(IS_QUARANTINED)
            .select("file_name", "line", "reason")
        )

    def pending_files(self, inbox: str) -> Iterator[str]:
        """Yield the names of inbox files missing from the ledger, checking one page at a time."""
        entries = Location(self.spark, inbox).entries()
        while page := list(islice(entries, NAMES_PER_LOOKUP)):
            pending = self._file_names(page).join(
                self.ledger.read(), "file_name", "left_anti"
            )
            yield from sorted(row.file_name for row in pending.collect())

    def write_rows(self, inbox: str, names: Sequence[str]) -> None:
        """Write the valid and rejected lines of the given files (phase one of a load)."""
        lines = classify_log_lines(read_lines(self.spark, inbox, names))
        writer = lines.write.mode("overwrite").options(**REPLACE_ALL_PARTITIONS)
        writer.partitionBy("outcome").parquet(self._folder(self._next_load))

    def record(self, names: Sequence[str]) -> None:
        """Commit the files to the ledger with statistics on the written lines (phase two)."""
        file_stats = (
            self._file_names(names)
            .unionByName(self._lines([self._next_load]), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("outcome").alias("lines_read"),
                F.count("event_time").alias("rows_loaded"),
                F.count("reason").alias("lines_rejected"),
                F.min("event_time").alias("first_event"),
                F.max("event_time").alias("last_event"),
            )
        )
        self.ledger.append(file_stats)

    @property
    def _next_load(self) -> int:
        return self.ledger.version + 1

    def _folder(self, load_id: int) -> str:
        return f"{self.root}/lines/load={load_id}"

    def _lines(self, loads: Sequence[int]) -> DataFrame:
        if not loads:
            return create_empty_df(self.spark, CLASSIFIED_LINES_SCHEMA)
        reader = self.spark.read.schema(CLASSIFIED_LINES_SCHEMA).option(
            "basePath", f"{self.root}/lines"
        )
        return reader.parquet(*map(self._folder, loads))

    def _recorded_lines(self) -> DataFrame:
        return self._lines(range(1, self._next_load))

    def _file_names(self, names: Sequence[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"file_name": pa.array(names, pa.string())})
        )


def load_new_log_files(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    files_per_load: int = MAX_FILES_PER_LOAD,
) -> DataFrame:
    """Load the inbox's log files that are not yet in the ledger, and return the ledger."""
    log = ResumableLog(spark, table_dir)
    pending = log.pending_files(inbox)
    while names := list(islice(pending, files_per_load)):
        log.write_rows(inbox, names)
        log.record(names)
    return log.ledger.read()
