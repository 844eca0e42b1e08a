"""Tables with one row per ID, upserted from exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import WEEK
from stampcard.operators.ranking import max_row_per_group
from stampcard.plans.transactions import VERSION_ORDER
from stampcard.sources.schemas import REWARD, TRANSACTION
from stampcard.sources.versioned import Layout, VersionedTable

REWARD_VALUE_COLUMNS = ("reward_name", "updated_at", "campaign_id")


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest row per ID. Ties keep the row stored first, so a duplicate is a no-op."""
    with_tiebreaker = rows.withColumn("seniority", -F.col("changed_by"))
    inserted_by = F.min("inserted_by").alias("inserted_by")
    return max_row_per_group(
        with_tiebreaker, ["id"], [*VERSION_ORDER, "seniority"], inserted_by
    ).selectExpr(*TRANSACTION.columns, "inserted_by", "-seniority AS changed_by")


class CurrentTransactions:
    """The latest version of each transaction, partitioned by its ``updated_at`` period.

    Most changes affect recent transactions, so older partitions are rarely rewritten. Each row
    records the table versions that inserted it and last changed it, so the outcome of an update
    can be derived without diffing two snapshots.
    """

    def __init__(self, spark: SparkSession, root: str, partition_seconds: int = WEEK):
        schema = f"{TRANSACTION.ddl}, inserted_by int, changed_by int"
        layout = Layout.by_period("updated_at", partition_seconds)
        self.table = VersionedTable(spark, root, schema, layout)

    def start_from(self, transactions: DataFrame) -> None:
        """Initialize the table from the transaction history, unless it is already initialized."""
        if not self.table.version:
            self.merge(transactions)

    def merge(self, transactions: DataFrame) -> None:
        """Upsert transactions without overwriting newer versions."""
        next_version = F.lit(self.table.version + 1)
        changes = transactions.withColumns(
            {"inserted_by": next_version, "changed_by": next_version}
        )
        self.table.upsert(changes, ["id"], _get_latest_versions)

    def read(self) -> DataFrame:
        """Return all transactions with their ``outcome`` in the latest update."""
        outcome = (
            F.when(F.col("inserted_by") == self.table.version, "inserted")
            .when(F.col("changed_by") == self.table.version, "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(*TRANSACTION.columns, outcome.alias("outcome"))


class RewardCatalog:
    """A table with one row per reward, upserted from full exports."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, f"{REWARD.ddl}, outcome string")

    def refresh(self, export: DataFrame, initial: DataFrame) -> None:
        """Upsert an export into the stored rewards, or into ``initial`` on the first run.

        The export is deduplicated by ID, keeping the latest record and breaking ties by highest
        ``line_no``. Rewards absent from the export are retained and marked ``missing``.
        """
        existing = self.table.read() if self.table.version else initial
        order_by = ["updated_at", "line_no", "reward_name", "campaign_id"]
        latest = max_row_per_group(export, ["id"], order_by)
        old = existing.select("id", F.struct(*REWARD_VALUE_COLUMNS).alias("old"))
        new = latest.select("id", F.struct(*REWARD_VALUE_COLUMNS).alias("new"))
        outcome = """
            CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'missing'
                 WHEN old = new THEN 'unchanged' ELSE 'updated' END AS outcome"""
        merged = old.join(new, "id", "full").withColumn(
            "kept", F.coalesce("new", "old")
        )
        self.table.replace(merged.selectExpr("id", "kept.*", outcome))

    def read(self) -> DataFrame:
        """Return all rewards with their ``outcome`` in the latest refresh."""
        return self.table.read()
