"""As-of (point-in-time) lookups without a range join.

Rows are sorted in a window instead of joined. The window is partitioned by time block, so a hot
key is spread over as many tasks as it has blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.functions.times import HOUR, period_number, seconds

BLOCK_COLUMN = "_block"


def latest_event_within(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    is_event: Column,
    lookback_seconds: int,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return each non-event row with a ``latest_event`` column (an as-of self-join).

    ``latest_event`` is the time of the latest event with the same non-null keys, from
    ``lookback_seconds`` before the row up to the row's own time, or null if there is none. At most
    one hour of rows is sorted together.

    If ``together`` lists some of the keys, the result also includes ``BLOCK_COLUMN``. With a long
    lookback it is partitioned by these columns, so a grouping that includes them needs no shuffle.
    """
    if 2 * lookback_seconds <= HOUR:
        timeline = _build_overlapping_blocks(df, time, is_event, lookback_seconds)
    else:
        timeline = _build_carry_forward_blocks(
            df, keys, time, is_event, lookback_seconds, by=together or keys
        )
        is_event = F.col("_is_event")
    ts, latest = F.col(time), F.col("_latest")
    running_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(time)
    output_columns = [*df.columns, BLOCK_COLUMN] if together else df.columns
    return (
        timeline.withColumn("_latest", F.max(F.when(is_event, ts)).over(running_window))
        .filter(~is_event)
        .withColumn(
            "latest_event", F.when(latest >= ts - seconds(lookback_seconds), latest)
        )
        .select(*output_columns, "latest_event")
    )


def _build_overlapping_blocks(
    df: DataFrame, time: str, is_event: Column, lookback_seconds: int
) -> DataFrame:
    """Assign rows to time blocks in a single pass, for short lookbacks.

    An event within the lookback of the next block is also copied into that block.
    """
    ts, width = F.col(time), HOUR - lookback_seconds
    block = period_number(ts, width)
    end_block = period_number(ts + seconds(lookback_seconds), width)
    blocks = F.when(
        is_event & (end_block > block), F.array(block, end_block)
    ).otherwise(F.array(block))
    return df.withColumn(BLOCK_COLUMN, F.explode(blocks))


def _build_carry_forward_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    is_event: Column,
    lookback_seconds: int,
    by: Sequence[str],
) -> DataFrame:
    """Assign hourly blocks and copy the latest earlier event into each, if within the lookback.

    Works for any lookback. Only the latest event of an hour is carried forward. The copies are
    partitioned like the input rows, so their union needs no further shuffle. ``_is_event`` flags
    both the copies and the original events.
    """
    ts = F.col(time)
    end_block = period_number(F.col(time) + seconds(lookback_seconds), HOUR)
    partitioned = df.withColumn(BLOCK_COLUMN, period_number(ts, HOUR)).repartition(
        *by, BLOCK_COLUMN
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = (
        partitioned.groupBy(*keys, BLOCK_COLUMN)
        .agg(
            F.max(F.when(is_event, ts)).alias("_last"),
            F.bool_or(~is_event).alias("_needed"),
        )
        .withColumn(time, F.max("_last").over(preceding))
        .filter(F.col("_needed") & (end_block >= F.col(BLOCK_COLUMN)))
        .select(*keys, BLOCK_COLUMN, time)
        .repartition(*by, BLOCK_COLUMN)
        .withColumn("_is_event", F.lit(True))
    )
    return partitioned.withColumn("_is_event", is_event).unionByName(
        prior_events, allowMissingColumns=True
    )


def max_before(df: DataFrame, time: str, value: str) -> DataFrame:
    """Return each distinct ``time`` with the maximum ``value`` of strictly earlier rows, or null.

    Only the hourly maxima are carried forward between blocks.
    """
    max_by_time = (
        df.groupBy(time)
        .agg(F.max(value).alias(value))
        .withColumn("_block", period_number(time, HOUR))
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks_max = (
        max_by_time.groupBy("_block")
        .agg(F.max(value).alias(value))
        .select(
            "_block", F.max(value).over(preceding.orderBy("_block")).alias("_carried")
        )
    )
    max_in_block = F.max(value).over(preceding.partitionBy("_block").orderBy(time))
    return max_by_time.join(prior_blocks_max, "_block").select(
        time, F.greatest(max_in_block, "_carried").alias(value)
    )
