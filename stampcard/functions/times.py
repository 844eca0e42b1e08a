"""Date and timestamp column expressions.

Timestamps are stored as ``timestamp_ntz`` in UTC. They are never cast directly to or from
``timestamp_ltz`` here, so results are independent of the session and system time zones.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Asia/Singapore"

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Timestamp formats by source: ISO-8601 with an offset in the raw log, plain UTC in Avro records,
# and a trailing " UTC" in CSV exports.
LOG_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
RECORD_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"
EXPORT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})? UTC\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal of ``num_seconds`` seconds."""
    return F.expr(f"INTERVAL '{num_seconds:d}' SECOND")


def next_microsecond(time: Column | str) -> Column:
    """Return the next representable timestamp, to convert an inclusive bound to an exclusive one."""
    return _to_column(time) + F.expr("INTERVAL '0.000001' SECOND")


def utc_literal(value: str | date | datetime, zone: str = "UTC") -> Column:
    """Convert an ISO timestamp to a UTC literal for filter pushdown. Naive values use ``zone``."""
    time = datetime.fromisoformat(str(value))
    if time.tzinfo:
        time = time.astimezone(UTC).replace(tzinfo=None)
        zone = "UTC"
    return F.convert_timezone(
        F.lit(zone), F.lit("UTC"), F.expr(f"TIMESTAMP_NTZ '{time}'")
    )


def epoch_seconds(time: Column | str) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (_to_column(time) - _epoch()).cast("bigint")


def instant_to_utc(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``, truncated to seconds."""
    return _epoch() + F.unix_seconds(instant).cast("interval second")


def utc_to_instant(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, as required for watermarks."""
    return F.timestamp_seconds((_to_column(time) - _epoch()).cast("decimal(18,6)"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)").cast("double")


def local_time(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``.

    Equivalent to ``convert_timezone``, which is several times slower because it resolves both
    time zones for every row.
    """
    utc_secs = epoch_seconds(time)
    offset = (
        F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(utc_secs), zone))
        - utc_secs
    )
    return _to_column(time) + offset.cast("interval second")


def local_date(time: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Return the calendar date in ``zone``."""
    return local_time(time, zone).cast("date")


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(_to_column(time).cast("date"), "week")


def slot_start(time: Column | str, width_seconds: int) -> Column:
    """Return the start of the tumbling window containing ``time``. Drops rows where it is null."""
    return F.window(time, f"{width_seconds} seconds")["start"]


def period_number(time: Column | str, width_seconds: int) -> Column:
    """Return the index of the fixed-width period containing ``time``, counted from the epoch."""
    return F.floor(epoch_seconds(time) / width_seconds)


def period_start(period_index: Column, width_seconds: int) -> Column:
    """Return the start timestamp for an index produced by ``period_number``."""
    return _epoch() + (period_index * width_seconds).cast("interval second")


def format_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(_to_column(time).cast("string"), ".", 1)


def parse_log_time(text: Column) -> Column:
    """Parse a log timestamp to UTC at second precision. Null if malformed or out of range."""
    return F.when(
        text.rlike(LOG_TIME_PATTERN), instant_to_utc(text.try_cast("timestamp_ltz"))
    )


def parse_record_time(text: Column) -> Column:
    """Parse an Avro timestamp (plain or log format) to UTC at second precision. Null if invalid."""
    naive_time = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(text.rlike(RECORD_TIME_PATTERN), naive_time).otherwise(
        parse_log_time(text)
    )


def parse_export_time(text: Column) -> Column:
    """Parse a CSV timestamp to UTC at second precision. Null if malformed or out of range."""
    return F.when(
        text.rlike(EXPORT_TIME_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
