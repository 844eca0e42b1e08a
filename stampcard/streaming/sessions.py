"""Sessionization and reward attribution over the request stream."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.requests import is_issue, is_view
from stampcard.functions.times import DAY, period_number, period_start
from stampcard.ingest.session_table import SessionStore
from stampcard.operators.sessions import DEFAULT_GAP, SessionGap, filter_sessionizable
from stampcard.plans.attribution import match_issues_to_latest_views
from stampcard.plans.session_reports import (
    HAS_VIEW_AND_ISSUE,
    build_attributed_sessions,
    format_report,
    collect_ids_per_run,
)
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.scratch import cached, measured
from stampcard.sources.versioned import (
    Layout,
    MergeOnReadTable,
    VersionedTable,
    collect_partition_values,
)
from stampcard.streaming.live_table import MergedTable

REPORT_MEASURES = "campaigns array<string>, rewards array<string>, driven boolean"
ATTRIBUTION_SCHEMA = (
    "user_id string, issued_at timestamp_ntz, reward_id bigint, campaign_id bigint, "
    "viewed_at timestamp_ntz"
)


class LiveSessionReport(MergedTable):
    """Maintains the session report from the request stream, including open sessions.

    All sessions are stored, because a late request may add the campaign view or reward issue that
    qualifies a session for the report.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mapping: DataFrame,
        gap: SessionGap = DEFAULT_GAP,
        partition_seconds: int = DAY,
    ):
        super().__init__(spark, root)
        self.sessions = SessionStore(
            spark, f"{root}/sessions", REPORT_MEASURES, gap, partition_seconds
        )
        self._mapping = mapping

    def update(self, batch: DataFrame, batch_id: int) -> None:
        gap = self.sessions.gap

        def merge_sessions(existing: DataFrame) -> DataFrame:
            spans = existing.drop("driven").unionByName(collect_ids_per_run(batch, gap))
            return build_attributed_sessions(spans, self._mapping, gap)

        self.sessions.update(batch, merge_sessions, batch_id)

    def read(self) -> DataFrame:
        return format_report(self.sessions.table.current().filter(HAS_VIEW_AND_ISSUE))


class LiveAttribution(MergedTable):
    """Attributes each issued reward to the latest matching view within the lookback window.

    A view may arrive after its reward issue, so both are stored, and attribution is recomputed
    for the time slots that a user's new requests can affect. Each batch's files are read once;
    only requests from earlier batches are read from the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mapping: DataFrame,
        lookback_seconds: int = 300,
        partition_seconds: int = DAY,
    ):
        super().__init__(spark, root)
        if lookback_seconds >= partition_seconds:
            raise ValueError("a partition must be longer than the lookback")
        self._mapping = mapping
        self._lookback_seconds = lookback_seconds
        self._slot_seconds = lookback_seconds + 1
        self._partition_seconds = partition_seconds
        request_layout, issue_layout = (
            Layout.by_period(column, partition_seconds)
            for column in ("event_time", "issued_at")
        )
        self.requests = VersionedTable(
            spark, f"{root}/requests", HTTP_LOG.ddl, request_layout
        )
        self.issues = MergeOnReadTable(
            spark, f"{root}/issues", ATTRIBUTION_SCHEMA, issue_layout
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        with (
            cached(
                filter_sessionizable(batch).filter(is_view() | is_issue())
            ) as new_requests,
            measured(self._around(new_requests)) as slots,
        ):
            partitions = self._partitions_of(slots)
            is_affected = F.col("is_affected")
            existing = self.requests.read(partitions)
            candidates = self._within(
                existing, "event_time", slots, wanted=is_affected | is_view()
            )
            attributed = match_issues_to_latest_views(
                new_requests.unionByName(candidates),
                self._mapping,
                self._lookback_seconds,
            )
            slot_filter = partial(
                self._within, time="issued_at", slots=slots, wanted=is_affected
            )
            self.issues.revise(
                self.issues.pick(partitions, slot_filter), attributed, batch_id
            )
            self.requests.append(new_requests, batch_id)

    def read(self) -> DataFrame:
        return self.issues.current()

    def _slot_of(self, time: str) -> Column:
        return period_number(time, self._slot_seconds)

    def _around(self, new_requests: DataFrame) -> DataFrame:
        """Return each user's slots at or adjacent to new requests, through the latest partition.

        Attribution is recomputed for slots marked ``is_affected``. The others only supply views
        for the lookback.
        """
        may_be_stored = F.lit(False)
        if partitions := self.requests.partitions:
            end_seconds = (max(map(int, partitions)) + 1) * self._partition_seconds
            may_be_stored = F.col("slot") * self._slot_seconds < end_seconds
        return (
            new_requests.withColumn("step", F.explode(F.lit([-1, 0, 1])))
            .withColumn("slot", self._slot_of("event_time") + F.col("step"))
            .filter(may_be_stored)
            .groupBy("user_id", "slot")
            .agg(F.expr("bool_or(step >= 0) AS is_affected"))
        )

    def _within(
        self, df: DataFrame, time: str, slots: DataFrame, wanted: Column
    ) -> DataFrame:
        keys_match = (F.col("user_id") == F.col("user")) & (
            self._slot_of(time) == F.col("slot")
        )
        return df.join(
            slots.withColumnRenamed("user_id", "user"), keys_match & wanted, "left_semi"
        )

    def _partitions_of(self, slots: DataFrame) -> set[str]:
        bounds = (
            period_start(F.col("slot") + offset, self._slot_seconds)
            for offset in (0, 1)
        )
        partitions = (period_number(bound, self._partition_seconds) for bound in bounds)
        return collect_partition_values(slots, F.explode(F.array(*partitions)))
