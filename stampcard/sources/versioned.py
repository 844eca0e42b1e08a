"""Versioned Parquet tables with atomic updates."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import period_number
from stampcard.sources.filesystem import NO_SUCCESS_MARKER, Location
from stampcard.sources.releases import Releases
from stampcard.sources.warehouse import create_empty_df

logger = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
COPIES_COLUMN = "_copies"

# Compact a partition's small folders once its folder count exceeds this threshold.
MAX_FOLDERS = 8

# Number of releases that stay readable before a writer deletes its own superseded files.
MAX_RETAINED_RELEASES = 100

# Streaming micro-batches have increasing integer ids. Deliveries are named and arrive in any order.
BatchId = int | str | None


@dataclass(frozen=True, eq=False)
class Layout:
    """A partition spec: the ``label`` expression for each row's partition, and its description.

    The description is stored with the table. Opening it with a different one raises an error.
    """

    description: str
    label: Column

    @classmethod
    def by_period(cls, time: str, seconds: int) -> "Layout":
        return cls(
            f"periods of {seconds} seconds of {time}", period_number(time, seconds)
        )


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values. They are calendar periods, so the set stays small."""
    values_df = (
        df.select(partition_expr.alias(PARTITION_COLUMN))
        .distinct()
        .select(F.col(PARTITION_COLUMN).cast("string"))
    )
    return {row[PARTITION_COLUMN] for row in values_df.collect()}


class VersionedTable:
    """A table whose current release manifest lists the Parquet folders of each partition.

    An update writes only the changed partitions, to new folders, and then publishes a new
    manifest. A DataFrame from ``read`` is therefore a snapshot of the table at the time of the
    call. An instance sees its own updates; reopen the table to see another writer's.

    A table without a ``layout`` has a single partition. An update with an already committed
    ``batch_id`` is skipped, which makes replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, layout: Layout | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.layout = layout
        self._releases = Releases(spark, root)
        self._release = self._releases.current()
        self._own_paths: dict[str, int] = {}
        self._division = layout.description if layout else "one partition"
        stored_layout = self._release.content.get("layout", self._division)
        if stored_layout != self._division:
            raise ValueError(
                f"{root} is stored in {stored_layout}, not in {self._division}"
            )

    @property
    def version(self) -> int:
        """The number of updates committed to the table."""
        return self._release.number

    @property
    def folders(self) -> dict[str, list[str]]:
        """The folders of each partition, relative to the root."""
        return self._release.content.get("folders", {})

    @property
    def partitions(self) -> set[str]:
        return set(self.folders)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that the rows of ``df`` belong to."""
        if not self.layout or not self.partitions:
            return self.partitions
        return self.partitions & collect_partition_values(df, self.layout.label)

    def has_batch(self, batch_id: BatchId) -> bool:
        if isinstance(batch_id, int):
            return batch_id <= self._release.content.get("batch_id", -1)
        return batch_id in self._release.content.get("deliveries", [])

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        selected = sorted(self.partitions if partitions is None else partitions)
        return self._read(
            [folder for name in selected for folder in self.folders.get(name, [])]
        )

    def append(self, df: DataFrame, batch_id: BatchId = None) -> None:
        self.replace(df, partitions=(), batch_id=batch_id)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch_id: BatchId = None,
        rebalance: bool = True,
    ) -> None:
        """Atomically truncate the given partitions (all by default) and append ``df``.

        Rebalancing writes one file per small partition and splits large ones across tasks. Without
        it, each task writes a file for every partition it has rows for.
        """
        if self.has_batch(batch_id):
            logger.warning("%s has batch %s already", self.root, batch_id)
            return
        retained = set() if partitions is None else self.partitions - set(partitions)
        folders = self._with_rows(
            {name: self.folders[name] for name in retained}, df, rebalance
        )
        if to_compact := {
            folder
            for paths in folders.values()
            for folder in self._small_folders(paths)
        }:
            remaining = {
                name: [f for f in paths if f not in to_compact]
                for name, paths in folders.items()
            }
            folders = self._with_rows(
                remaining, self._fold(self._read(sorted(to_compact))), rebalance=True
            )
        self._publish(folders, batch_id)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId = None,
    ) -> None:
        """Upsert ``changes_df``, using ``merge_fn`` to reduce existing and new rows to one per key.

        Only partitions that contain a changed key are rewritten. Finding them scans just the key
        and partition columns.
        """
        matched_df = self.read().join(
            changes_df.select(*keys).distinct(), list(keys), "left_semi"
        )
        affected = self.partitions_of(matched_df)
        self.replace(
            merge_fn(self.read(affected).unionByName(changes_df)), affected, batch_id
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier or aborted updates, for a retention job."""
        referenced = {folder for folders in self.folders.values() for folder in folders}
        return [
            f"{self.root}/{folder}"
            for update_id in Location(self.spark, f"{self.root}/data").names()
            for folder in self._partition_folders(f"data/{update_id}").values()
            if folder not in referenced
        ]

    def expire(self, kept_releases: int = MAX_RETAINED_RELEASES) -> None:
        """Delete paths written by this instance that no retained release references."""
        for path, last_referenced_version in list(self._own_paths.items()):
            if last_referenced_version <= self.version - max(1, kept_releases):
                Location(self.spark, f"{self.root}/{path}").remove()
                del self._own_paths[path]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = (f"{self.root}/{folder}" for folder in folders)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _fold(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction. Keeps all rows unless overridden."""
        return df

    def _small_folders(self, folders: list[str]) -> list[str]:
        """Select folders to compact: the largest set where none is bigger than the rest combined.

        Each compaction at least doubles the size of a row's folder, limiting write amplification.
        """
        if len(folders) <= MAX_FOLDERS:
            return []
        sizes = {
            folder: Location(self.spark, f"{self.root}/{folder}").size()
            for folder in folders
        }
        candidates = sorted(folders, key=sizes.get)
        while candidates and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _publish(self, folders: dict[str, list[str]], batch_id: BatchId) -> None:
        manifest = {
            **self._release.content,
            "layout": self._division,
            "folders": folders,
        }
        if isinstance(batch_id, int):
            manifest["batch_id"] = batch_id
        elif batch_id is not None:
            manifest["deliveries"] = [*manifest.get("deliveries", []), batch_id]
        self._release = self._releases.publish(manifest, after=self._release)
        referenced = {
            path
            for paths in folders.values()
            for f in paths
            for path in (f, dirname(f))
        }
        for path in [
            Releases.file_name(self.version),
            *(referenced & self._own_paths.keys()),
        ]:
            self._own_paths[path] = self.version
        self.expire()

    def _with_rows(
        self, folders: dict[str, list[str]], df: DataFrame, rebalance: bool
    ) -> dict[str, list[str]]:
        """Write ``df`` and return a copy of ``folders`` with the new folders added."""
        df = df.withColumn(
            PARTITION_COLUMN, self.layout.label if self.layout else F.lit("all")
        )
        if self.layout and rebalance:
            df = df.hint("rebalance", PARTITION_COLUMN)
        data_folder = self._releases.new_data_folder()
        writer = df.write.options(**NO_SUCCESS_MARKER).partitionBy(PARTITION_COLUMN)
        writer.parquet(f"{self.root}/{data_folder}")
        new_folders = self._partition_folders(data_folder)
        self._own_paths |= dict.fromkeys(
            [*new_folders.values(), data_folder], self.version
        )
        folders = {
            name: list(paths) for name, paths in sorted(folders.items()) if paths
        }
        for name, folder in new_folders.items():
            folders.setdefault(name, []).append(folder)
        return folders

    def _partition_folders(self, data_folder: str) -> dict[str, str]:
        names = Location(self.spark, f"{self.root}/{data_folder}").names()
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{data_folder}/{name}"
            for name in names
        }


class MergeOnReadTable(VersionedTable):
    """A table of distinct rows in which an update writes only the changed rows.

    A row is deleted by appending a retraction: the same row with a count of -1. The pair cancels
    out on read and is physically removed when their folders are compacted together.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, layout: Layout):
        layout = Layout(f"revisions by {layout.description}", layout.label)
        super().__init__(spark, root, f"{schema}, {COPIES_COLUMN} bigint", layout)

    def current(self) -> DataFrame:
        """Return all live rows. Single-folder partitions have no retractions and skip the merge."""
        unmerged_partitions = {
            name for name, paths in self.folders.items() if len(paths) > 1
        }
        compacted_df = self.read(self.partitions - unmerged_partitions)
        return compacted_df.union(self._fold(self.read(unmerged_partitions))).drop(
            COPIES_COLUMN
        )

    def pick(
        self, partitions: Collection[str], filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the live rows of ``partitions``, applying ``filter_fn`` before any shuffle."""
        return self._fold(filter_fn(self.read(partitions))).drop(COPIES_COLUMN)

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, batch_id: BatchId = None
    ) -> None:
        """Replace the live rows in ``old_df`` with ``new_df``. Rows in both are not written."""
        changes_df = new_df.withColumn(COPIES_COLUMN, F.lit(1)).unionByName(
            old_df.withColumn(COPIES_COLUMN, F.lit(-1))
        )
        self.append(self._fold(changes_df), batch_id)

    def _fold(self, df: DataFrame) -> DataFrame:
        data_columns = df.drop(COPIES_COLUMN).columns
        return (
            df.groupBy(data_columns)
            .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
            .filter(F.col(COPIES_COLUMN) != 0)
        )
