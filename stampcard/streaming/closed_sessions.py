"""An append-only feed of closed sessions, for consumers that cannot handle retractions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import DAY, HOUR, period_number, seconds
from stampcard.ingest.session_table import SESSION_COLUMNS, sessions_to_spans
from stampcard.operators.sessions import DEFAULT_GAP, SessionGap, filter_sessionizable
from stampcard.plans.session_reports import (
    HAS_VIEW_AND_ISSUE,
    build_attributed_sessions,
    format_report,
    collect_ids_per_run,
)
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.scratch import cached
from stampcard.sources.versioned import Layout, VersionedTable
from stampcard.streaming.live_table import MergedTable
from stampcard.streaming.sessions import REPORT_MEASURES

OPEN = "open"


class ClosedSessions(MergedTable):
    """Consumes requests and appends each session report row once, when its session closes.

    The watermark lags the latest request by ``lateness_seconds``. A session closes when the
    watermark passes its end by more than the gap. Late requests, those older than the watermark,
    go to ``quarantine``. Spark's built-in watermark would silently drop them, so open sessions are
    stored in a table partition instead of the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mapping: DataFrame,
        gap: SessionGap = DEFAULT_GAP,
        lateness_seconds: int = HOUR,
        partition_seconds: int = DAY,
    ):
        super().__init__(spark, root)
        period = period_number("session_end", partition_seconds).cast("string")
        layout = Layout(
            f"open sessions, and periods of {partition_seconds} seconds, cut at {gap}",
            F.when(F.col("is_open"), OPEN).otherwise(period),
        )
        schema = f"{SESSION_COLUMNS}, {REPORT_MEASURES}, is_open boolean"
        self.sessions = VersionedTable(spark, f"{root}/sessions", schema, layout)
        self.quarantine = VersionedTable(spark, f"{root}/quarantine", HTTP_LOG.ddl)
        self._mapping = mapping
        self._gap = gap
        self._lateness_seconds = lateness_seconds

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        open_sessions = self.sessions.read([OPEN])
        requests = filter_sessionizable(batch_df)
        is_late = F.coalesce(
            F.col("event_time") < self._watermark(open_sessions), F.lit(False)
        )
        self.quarantine.append(requests.filter(is_late), batch_id)
        spans = sessions_to_spans(open_sessions).drop("driven", "is_open")
        spans = spans.unionByName(
            collect_ids_per_run(requests.filter(~is_late), self._gap)
        )
        with cached(
            build_attributed_sessions(spans, self._mapping, self._gap)
        ) as sessions:
            is_open = ~self._gap.separates(
                F.col("session_end"), self._watermark(sessions)
            )
            retained_df = sessions.withColumn("is_open", is_open).filter(
                f"is_open OR {HAS_VIEW_AND_ISSUE}"
            )
            self.sessions.replace(retained_df, [OPEN], batch_id)

    def read(self) -> DataFrame:
        return format_report(self.sessions.read(self.sessions.partitions - {OPEN}))

    def _watermark(self, sessions: DataFrame) -> Column:
        (max_session_end,) = sessions.agg(F.max("session_end").cast("string")).first()
        return F.lit(max_session_end).cast("timestamp_ntz") - seconds(
            self._lateness_seconds
        )
