"""Sessionization of each user's requests by inactivity gap.

Sorting a user's raw requests would put a shared kiosk or a crawler into a single task. Instead,
time is bucketed into slots no wider than the gap. A slot cannot contain a session boundary, so the
requests are pre-aggregated to one row per user and slot, in an ordinary aggregation with a map-side
combine. Only those rows are sorted. With the default gap a user has at most 288 of them a day,
regardless of request volume.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stampcard.functions.times import (
    DAY,
    HOUR,
    next_microsecond,
    seconds,
    slot_start,
    utc_literal,
)
from stampcard.operators.skew import HEAVY_KEY_ROWS, find_hot_keys
from stampcard.sources.scratch import materialize

SESSION_KEY = ("user_id", "session_start")
SLOT_KEY = ("slot", "user_id")
USER_TIME_KEY = ("user_id", "event_time")

QUARTER_HOUR = 900
RUN_BLOCK_SECONDS = 4 * HOUR


@dataclass(frozen=True)
class SessionGap:
    """The session inactivity timeout: more than ``seconds``, or at least that if ``inclusive``."""

    seconds: int = 300
    inclusive: bool = False

    def __post_init__(self) -> None:
        if self.seconds < 1:
            raise ValueError("a session gap must be at least one second")

    @property
    def slot_seconds(self) -> int:
        """The widest slot that fits the gap and divides 15 minutes, so none spans local midnight."""
        widths = range(min(self.seconds, QUARTER_HOUR), 0, -1)
        return next(width for width in widths if QUARTER_HOUR % width == 0)

    def separates(self, earlier: Column, later: Column) -> Column:
        """Check if two consecutive timestamps are in different sessions. True if either is null."""
        timeout_at = earlier + seconds(self.seconds)
        return F.coalesce(
            later >= timeout_at if self.inclusive else later > timeout_at, F.lit(True)
        )


DEFAULT_GAP = SessionGap()


@dataclass(frozen=True)
class TimeFrame:
    """A UTC time range that selects the complete sessions starting in ``[start, end)``."""

    start: str | datetime
    end: str | datetime

    def requests_needed(
        self, read_range: Callable[[Column, Column], DataFrame], gap: SessionGap
    ) -> DataFrame:
        """Read the requests needed to build these sessions. ``read_range`` takes inclusive bounds.

        Reading starts one gap before the frame. After the frame, it covers only users who were
        active at its end, and the range is extended only until their open sessions have closed.
        """
        start = utc_literal(self.start)
        end = utc_literal(self.end)
        timeout = seconds(gap.seconds)
        active_users = read_range(end - timeout, end).select("user_id")

        def read_active_user_requests(since: Column, until: Column) -> DataFrame:
            return read_range(since, until).join(active_users, "user_id", "left_semi")

        for days in (4**step for step in count()):
            horizon = end + seconds(days * DAY)
            is_open = (F.col("session_start") < end) & (
                F.col("session_end") + timeout > horizon
            )
            if (
                sessions(read_active_user_requests(end - timeout, horizon), gap)
                .filter(is_open)
                .isEmpty()
            ):
                trailing_requests = read_active_user_requests(
                    next_microsecond(end), horizon
                )
                return read_range(start - timeout, end).unionByName(trailing_requests)

    def holds_session(self) -> Column:
        session_start = F.col("session_start")
        return (session_start >= utc_literal(self.start)) & (
            session_start < utc_literal(self.end)
        )


def filter_sessionizable(requests: DataFrame) -> DataFrame:
    """Keep the requests that can be sessionized: those with a non-null user and timestamp."""
    return requests.filter("user_id IS NOT NULL AND event_time IS NOT NULL")


def with_slot(requests: DataFrame, gap: SessionGap = DEFAULT_GAP) -> DataFrame:
    """Filter to sessionizable requests and add their ``slot``."""
    return filter_sessionizable(requests).withColumn(
        "slot", slot_start("event_time", gap.slot_seconds)
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("requests"),
    ]


def aggregate_activity_slots(
    requests: DataFrame,
    *measures: Column,
    gap: SessionGap = DEFAULT_GAP,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``first_time``, ``last_time``, ``requests`` and the measures per user and slot.

    ``by`` adds extra grouping columns.
    """
    return (
        with_slot(requests, gap)
        .groupBy(*SLOT_KEY, *by)
        .agg(*_span_aggregates(), *measures)
    )


def aggregate_activity_runs(
    requests: DataFrame, *measures: Column, gap: SessionGap = DEFAULT_GAP
) -> DataFrame:
    """Aggregate like ``aggregate_activity_slots``, but for large measures such as sets.

    A high-volume user produces only a few rows a day. Two adjacent slots of half the gap always
    belong to one session, so a session window merges them in the same shuffle. Merging happens
    within blocks of a few hours, which spread a high-volume user over many tasks.
    """
    half_gap = f"{500 * gap.seconds} milliseconds"
    return (
        filter_sessionizable(requests)
        .withColumn("half_slot", F.window("event_time", half_gap)["start"])
        .withColumn("block", slot_start("half_slot", RUN_BLOCK_SECONDS))
        .groupBy("block", "user_id", F.session_window("half_slot", half_gap))
        .agg(*_span_aggregates(), *measures)
        .drop("block", "session_window")
    )


def user_timeline_window() -> WindowSpec:
    """Return a window over each user's spans, ordered by start time."""
    return Window.partitionBy("user_id").orderBy("first_time")


def assign_sessions(spans: DataFrame, gap: SessionGap = DEFAULT_GAP) -> DataFrame:
    """Assign spans of continuous activity, from ``first_time`` to ``last_time``, to sessions.

    A span is a slot, a run or an existing session, and spans may overlap. Adds ``previous_time``
    (the end of the user's preceding activity), ``opens_session``, ``session_id`` (1-based per user)
    and ``session_start``.
    """
    user_window = user_timeline_window()
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    first_time = F.col("first_time")
    opens_session = F.col("opens_session")
    return (
        spans.withColumn("previous_time", F.max("last_time").over(preceding_window))
        .withColumn("opens_session", gap.separates(F.col("previous_time"), first_time))
        .withColumns(
            {
                "session_id": F.count_if(opens_session).over(user_window),
                "session_start": F.max(F.when(opens_session, first_time)).over(
                    user_window
                ),
            }
        )
    )


def sessions(requests: DataFrame, gap: SessionGap = DEFAULT_GAP) -> DataFrame:
    """Return one row per session, with its first and last request time and its request count."""
    return (
        assign_sessions(aggregate_activity_slots(requests, gap=gap), gap)
        .groupBy(*SESSION_KEY)
        .agg(
            F.max("last_time").alias("session_end"), F.sum("requests").alias("requests")
        )
    )


def tag_sessions(
    df: DataFrame,
    requests: DataFrame,
    gap: SessionGap = DEFAULT_GAP,
    among: Column | None = None,
) -> DataFrame:
    """Add session columns to ``df``, whose rows are derived from a subset of ``requests``.

    The new columns are ``session_id``, ``session_start``, ``session_end``, the row's ``slot`` and
    ``time_before_slot``, the user's last request time before that slot. The join key is user and
    slot, so a high-volume user's rows are spread across the cluster.

    If all rows derive from requests that match the predicate ``among``, only the slots of those
    requests are joined. Session boundaries are still computed from all requests.
    """
    has_match = F.lit(True) if among is None else F.bool_or(among)
    # The slot can be recomputed from a span's timestamps, so drop it before the shuffle.
    spans = aggregate_activity_slots(
        requests, has_match.alias("is_wanted"), gap=gap
    ).drop("slot")
    slots = (
        assign_sessions(spans, gap)
        .withColumn(
            "session_end", F.max("last_time").over(Window.partitionBy(*SESSION_KEY))
        )
        .filter("is_wanted")
        .select(
            slot_start("first_time", gap.slot_seconds).alias("slot"),
            "user_id",
            F.col("previous_time").alias("time_before_slot"),
            "session_id",
            "session_start",
            "session_end",
        )
    )
    # Force a sort-merge join: slots grow with the log, so a size estimate must not broadcast them.
    return with_slot(df, gap).join(slots.hint("merge"), list(SLOT_KEY))


def _sessionize_requests(requests: DataFrame, gap: SessionGap) -> DataFrame:
    previous_time_sql = """
        max(event_time) OVER (
            PARTITION BY slot, user_id ORDER BY event_time
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"""
    return tag_sessions(requests, requests, gap).select(
        *requests.columns,
        F.coalesce(F.expr(previous_time_sql), "time_before_slot").alias(
            "previous_time"
        ),
        "session_id",
        "session_start",
        "session_end",
    )


def sessionize(
    requests: DataFrame, gap: SessionGap = DEFAULT_GAP, flood_rows: int = HEAVY_KEY_ROWS
) -> DataFrame:
    """Tag each sessionizable request with its session and the user's latest strictly earlier time.

    Requests are sorted only within their slot. For hot users, with about ``flood_rows`` requests or
    more in one slot, only the distinct timestamps are sorted and then joined back to the requests.
    """
    hot_keys = find_hot_keys(with_slot(requests, gap), SLOT_KEY, flood_rows)
    if not hot_keys:
        return _sessionize_requests(requests, gap)
    is_hot_user = F.col("user_id").isin({key.user_id for key in hot_keys})
    hot_requests = requests.filter(is_hot_user)
    session_lookup = materialize(
        _sessionize_requests(hot_requests.select(*USER_TIME_KEY).distinct(), gap)
    )
    return _sessionize_requests(requests.filter(~is_hot_user), gap).unionByName(
        hot_requests.join(session_lookup, list(USER_TIME_KEY))
    )
