"""Versioning and atomic publishing of the taste model and its recommendation lists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.operators.duplicates import find_new_rows
from stampcard.recommend.holdings import label_training_vouchers
from stampcard.recommend.tastes import TasteModel
from stampcard.sources.releases import Release, Releases
from stampcard.sources.versioned import VersionedTable
from stampcard.sources.warehouse import Warehouse

TRAINING_SCHEMA = (
    "voucher_id bigint, user_id string, reward_id bigint, reward_category string, "
    "issued_at timestamp_ntz"
)


class TasteModelRegistry:
    """Stores each version in its own folder, visible to readers only once fully written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._releases = Releases(spark, root)

    def publish(self, vouchers: DataFrame, cutoff: str | date, k: int) -> None:
        """Train on vouchers before ``cutoff`` and publish the model with its recommendations."""
        previous = self._releases.current()
        folder = Releases.new_data_folder()
        store = Warehouse(self.spark, f"{self.root}/{folder}")
        self.store_lists(store, TasteModel.train(vouchers, cutoff, store).recommend(k))
        self._releases.publish(
            {"folder": folder, "cutoff": str(cutoff)}, after=previous
        )

    def retrain(self, vouchers: DataFrame, cutoff: date, k: int) -> None:
        """Append new training vouchers and publish, unless the current version covers ``cutoff``."""
        if self._releases.current().content.get("cutoff", "") >= str(cutoff):
            return
        training_table = VersionedTable(
            self.spark, f"{self.root}/vouchers", TRAINING_SCHEMA
        )
        existing = training_table.read()
        incoming = (
            label_training_vouchers(vouchers, cutoff)
            .filter("is_training")
            .select(existing.columns)
        )
        training_table.append(find_new_rows(incoming, existing))
        self.publish(training_table.read(), cutoff, k)

    def store_lists(self, store: Warehouse, recommendations: DataFrame) -> None:
        """Write recommendations sorted by user, so that lookups can skip most of each file."""
        store.append("lists", recommendations.sortWithinPartitions("user_id", "place"))

    def lists(self) -> DataFrame:
        """Return the current recommendation lists with their ``version``."""
        release = self._releases.current()
        return (
            self._store(release)
            .read("lists")
            .withColumn("version", F.lit(release.number))
        )

    def model(self) -> TasteModel:
        """Load the model that produced the current recommendation lists."""
        return TasteModel.load(self._store(self._releases.current()))

    def _store(self, release: Release) -> Warehouse:
        if not release.number:
            raise FileNotFoundError(f"no model has been published under {self.root}")
        return Warehouse(self.spark, f"{self.root}/{release.content['folder']}")
