"""Compact the small files that incremental loads create in the date-partitioned log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.ingest.daily_log import DailyLog
from stampcard.sources.warehouse import create_literal_df

SMALL_FILE_BYTES = 32 * 2**20
MAX_FILE_BYTES = 256 * 2**20

# Compaction changes the compression ratio, so target a size below the limit and retry on a miss.
TARGET_FILL_RATIO = 0.75
MAX_REWRITES = 6

REPORT_SCHEMA = (
    "event_date date, files_before bigint, files_after bigint, bytes_before bigint, "
    "bytes_after bigint, rewritten boolean"
)


def _get_file_stats_by_date(log: DailyLog) -> dict[str, tuple[int, int, int]]:
    """Return the data file count, total bytes and largest file size for each date."""
    if not log.dates:
        return {}
    date = F.to_date("event_time").cast("string").alias("date")
    files_df = (
        log.requests()
        .select(date, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    stats_df = files_df.groupBy("date").agg(
        F.count("*"), F.sum("file_size"), F.max("file_size")
    )
    return {date: tuple(stats) for date, *stats in stats_df.collect()}


def _rewrite_partitions(log: DailyLog, target_file_counts: dict[str, int]) -> None:
    """Repartition each date evenly into its target number of files, with one task per file."""
    partition_ranges, num_partitions = [], 0
    for date, num_files in target_file_counts.items():
        partition_ranges.append((date, num_partitions, num_files))
        num_partitions += num_files
    df = log.table.read(target_file_counts)
    repartitioned_df = (
        df.withColumn("lot", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
        .withColumn("date", F.to_date("event_time"))
        .join(
            create_literal_df(
                df.sparkSession, partition_ranges, "date date, first int, files int"
            ),
            "date",
        )
        .repartitionById(num_partitions, F.expr("int(first + pmod(lot, files))"))
        .sortWithinPartitions("event_time")
    )
    log.table.replace(
        repartitioned_df.select(df.columns), target_file_counts, rebalance=False
    )


def compact_log(
    log: DailyLog, small_bytes: int = SMALL_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Compact dates with multiple files averaging under ``small_bytes``, and report on all dates.

    No new file exceeds ``max_bytes``. Each rewrite commits atomically, so an interrupted one changes
    nothing. Superseded files are deleted if this ``log`` instance wrote them. Those from earlier
    runs are only dereferenced, and are listed by ``log.table.unused_folders``.
    """
    if max_bytes < 3 * small_bytes:
        raise ValueError(
            "the largest file size must be at least three times the small one"
        )
    stats_before = stats_after = _get_file_stats_by_date(log)
    rewritten: set[str] = set()
    for _ in range(MAX_REWRITES):
        target_file_counts = {
            date: math.ceil(total_bytes / (TARGET_FILL_RATIO * max_bytes))
            for date, (num_files, total_bytes, largest_bytes) in stats_after.items()
            if (num_files > 1 and total_bytes < num_files * small_bytes)
            or (date in rewritten and largest_bytes > max_bytes)
        }
        if not target_file_counts:
            break
        _rewrite_partitions(log, target_file_counts)
        rewritten |= target_file_counts.keys()
        stats_after = _get_file_stats_by_date(log)
    else:
        raise RuntimeError(
            f"the files of {sorted(target_file_counts)} do not fit between the two sizes"
        )
    log.table.expire(kept_releases=1)

    report_rows = [
        (
            date,
            num_files,
            stats_after[date][0],
            total_bytes,
            stats_after[date][1],
            date in rewritten,
        )
        for date, (num_files, total_bytes, _) in stats_before.items()
    ]
    return (
        log.requests()
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("user_id").alias("users")
        )
        .join(
            create_literal_df(log.table.spark, report_rows, REPORT_SCHEMA), "event_date"
        )
    )
