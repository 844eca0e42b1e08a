"""Incremental sessionization of new and late requests, without rescanning the historical log.

Stored sessions and slots of new requests are both spans of continuous activity, so the rule that
built the sessions is also used to extend and merge them.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import WEEK, period_number, seconds
from stampcard.operators.sessions import (
    DEFAULT_GAP,
    SESSION_KEY,
    SessionGap,
    aggregate_activity_slots,
    assign_sessions,
    filter_sessionizable,
)
from stampcard.sources.scratch import measured
from stampcard.sources.versioned import (
    BatchId,
    Layout,
    MergeOnReadTable,
    collect_partition_values,
)

SESSION_BOUNDS = ("session_start", "session_end")
SESSION_COLUMNS = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint"


def sessions_to_spans(sessions: DataFrame) -> DataFrame:
    return sessions.withColumnsRenamed(
        {"session_start": "first_time", "session_end": "last_time"}
    )


def _get_partition_periods(partition: str) -> range:
    first, last = map(int, partition.split("_"))
    return range(first, last + 1)


class SessionStore:
    """Session storage that updates only the sessions close in time to each user's new requests.

    Partitions are named after the start and end periods of their sessions, e.g. ``7_7``, or ``7_8``
    for the few sessions that cross a period boundary.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        measures_ddl: str,
        gap: SessionGap,
        partition_seconds: int,
    ):
        self.gap = gap
        self._partition_seconds = partition_seconds
        periods = map(self._period_of, SESSION_BOUNDS)
        layout = Layout(
            f"periods of {partition_seconds} seconds of sessions cut at {gap}",
            F.concat_ws("_", *periods),
        )
        self.table = MergeOnReadTable(
            spark, root, f"{SESSION_COLUMNS}, {measures_ddl}", layout
        )

    def _stretches(self, requests: DataFrame) -> DataFrame:
        """Return the ``since``/``until`` range per user and period, padded by the session gap."""
        gap_interval = seconds(self.gap.seconds)
        return (
            filter_sessionizable(requests)
            .groupBy(
                F.col("user_id").alias("user"),
                self._period_of("event_time").alias("period"),
            )
            .agg(
                (F.min("event_time") - gap_interval).alias("since"),
                (F.max("event_time") + gap_interval).alias("until"),
            )
        )

    def _period_of(self, time: str) -> Column:
        return period_number(time, self._partition_seconds)

    def _sessions_in(self, time_ranges: DataFrame) -> DataFrame:
        periods = F.explode(
            F.sequence(self._period_of("since"), self._period_of("until"))
        )
        affected_periods = set(map(int, collect_partition_values(time_ranges, periods)))
        partitions = [
            name
            for name in self.table.partitions
            if affected_periods & set(_get_partition_periods(name))
        ]
        overlaps = F.expr(
            "user_id = user AND session_start <= until AND session_end >= since"
        )
        return self.table.pick(
            partitions, lambda df: df.join(time_ranges, overlaps, "left_semi")
        )

    def update(
        self,
        requests: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: BatchId = None,
    ) -> None:
        """Replace the sessions that ``requests`` may affect with the result of ``merge``.

        ``merge`` receives those sessions as spans from ``first_time`` to ``last_time``.
        """
        with ExitStack() as stack:
            affected = self.table.pick((), lambda df: df)
            if self.table.partitions:
                time_ranges = stack.enter_context(measured(self._stretches(requests)))
                affected = stack.enter_context(measured(self._sessions_in(time_ranges)))
            self.table.revise(affected, merge(sessions_to_spans(affected)), batch_id)


class SessionTable:
    """A table of all sessions that tracks how the latest update changed each one."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: SessionGap = DEFAULT_GAP,
        partition_seconds: int = WEEK,
    ):
        measures_ddl = "new_requests bigint, old_sessions bigint, written_by int"
        self._store = SessionStore(spark, root, measures_ddl, gap, partition_seconds)
        self.table = self._store.table

    def start_from(self, log: DataFrame) -> None:
        """Initialize the table with the sessions in ``log``, unless it is already initialized."""
        if not self.table.version:
            self.add(log)

    def add(self, requests: DataFrame, batch_id: str | None = None) -> None:
        """Add requests without deduplicating them, unless ``batch_id`` was already applied."""
        gap = self._store.gap
        next_version = self.table.version + 1
        slots = (
            aggregate_activity_slots(requests, gap=gap)
            .drop("slot")
            .withColumn("is_new", F.lit(True))
        )

        def merge(existing: DataFrame) -> DataFrame:
            spans = (
                existing.withColumn("is_new", F.lit(False))
                .select(slots.columns)
                .union(slots)
            )
            return (
                assign_sessions(spans, gap)
                .groupBy(*SESSION_KEY)
                .agg(
                    F.max("last_time").alias("session_end"),
                    F.sum("requests").alias("requests"),
                    F.expr("sum(IF(is_new, requests, 0)) AS new_requests"),
                    F.expr("count_if(NOT is_new) AS old_sessions"),
                    F.lit(next_version).alias("written_by"),
                )
            )

        self._store.update(requests, merge, None if batch_id is None else str(batch_id))

    def read(self) -> DataFrame:
        """Return all sessions with the latest update's ``new_requests`` and ``old_sessions``."""
        is_latest = f"written_by = {self.table.version}"
        return self.table.current().selectExpr(
            *SESSION_KEY,
            "session_end",
            "requests",
            f"IF({is_latest}, new_requests, 0) AS new_requests",
            f"IF({is_latest}, old_sessions, 1) AS old_sessions",
        )
