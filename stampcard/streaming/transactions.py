"""Streaming upserts of transaction state from incoming CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.concurrency import run_concurrently
from stampcard.plans.transactions import get_latest_transactions
from stampcard.sources.csv_records import parsed_exports
from stampcard.sources.parsed import (
    QUARANTINE_SCHEMA,
    get_accepted_rows,
    get_rejected_lines,
)
from stampcard.sources.schemas import TRANSACTION
from stampcard.sources.scratch import measured
from stampcard.sources.versioned import Layout, MergeOnReadTable, VersionedTable
from stampcard.streaming.live_table import MergedTable


def _build_id_range_layout() -> Layout:
    """Partition by ranges of at least 16 million ids, so a batch reads only the ranges it affects.

    The partition key keeps at most the ten leading bits of an id, which bounds the partition count
    for any id distribution.
    """
    low_bits = "greatest(24, length(bin(id)) - 10)"
    return Layout(
        "ranges of id", F.expr(f"shiftleft(shiftright(id, {low_bits}), {low_bits})")
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return get_latest_transactions(
        states,
        F.min("first_updated_at").alias("first_updated_at"),
        F.sum("records").alias("records"),
    )


class LiveTransactions(MergedTable):
    """Upserts streamed CSV export lines into a table with one row per transaction.

    Each row holds the latest version, the earliest update timestamp and the count of valid records.
    Invalid records are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{TRANSACTION.ddl}, first_updated_at timestamp_ntz, records bigint"
        self.states = MergeOnReadTable(
            spark, f"{root}/states", schema, _build_id_range_layout()
        )
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with parsed_exports(batch, TRANSACTION) as parsed:
            records = get_accepted_rows(parsed, TRANSACTION).selectExpr(
                "*", "updated_at AS first_updated_at", "1L AS records"
            )
            writes = {
                "states": lambda: self._merge(records, batch_id),
                "quarantine": lambda: self.quarantine.append(
                    get_rejected_lines(parsed), batch_id
                ),
            }
            run_concurrently(batch.sparkSession, writes)

    def read(self) -> DataFrame:
        return self.states.current()

    def _merge(self, records: DataFrame, batch_id: int) -> None:
        with measured(records.select("id").distinct()) as ids:
            partitions = self.states.partitions_of(ids)
            existing = self.states.pick(
                partitions, lambda df: df.join(ids, "id", "left_semi")
            )
            self.states.revise(
                existing, _merge_states(existing.unionByName(records)), batch_id
            )
