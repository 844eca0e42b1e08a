"""Structured Streaming job entry points.

Each job reads new files from ``inbox`` and writes its output and checkpoint to ``table_dir``.
Campaigns, rewards and their mapping come from the warehouse in ``data_dir``. Without ``every``, a
job processes all available input and returns the result, and the next run resumes from the
checkpoint. With a trigger interval such as ``1 minute``, it runs until it is stopped.

Each micro-batch scans the affected time partitions, each spanning ``partition_seconds``, for rows
to update. Use shorter partitions for higher throughput or more frequent triggers. The partition
duration is fixed when the table is created.
"""

from pyspark.sql import DataFrame, SparkSession

from stampcard.functions.times import DAY, HOUR
from stampcard.sources.schemas import CAMPAIGN, HTTP_LOG, MAPPING, REWARD, TRANSACTION
from stampcard.sources.text import stream_lines
from stampcard.sources.warehouse import Warehouse, read_tables
from stampcard.streaming.closed_sessions import ClosedSessions
from stampcard.streaming.counts import LiveHotspots, LiveWeeklyReport, TrendingCampaigns
from stampcard.streaming.live_table import MAX_BYTES_PER_BATCH, LiveTable, stream_table
from stampcard.streaming.requests import DistinctRequests, IngestedLog
from stampcard.streaming.sessions import LiveAttribution, LiveSessionReport
from stampcard.streaming.transactions import LiveTransactions


def _run_stream(
    table: LiveTable, stream: DataFrame, trigger_interval: str | None
) -> DataFrame:
    table.follow(stream, trigger_interval).awaitTermination()
    return table.read()


def stream_log_ingest(
    spark: SparkSession, inbox: str, table_dir: str, every: str | None = None
) -> DataFrame:
    """Ingest log files into a typed, date-partitioned table with exactly-once semantics."""
    lines = stream_lines(spark, inbox, MAX_BYTES_PER_BATCH)
    return _run_stream(IngestedLog(spark, table_dir), lines, every)


def stream_log_dedup(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    every: str | None = None,
    partition_seconds: int = DAY,
) -> DataFrame:
    """Deduplicate redelivered requests in the request stream."""
    table = DistinctRequests(spark, table_dir, partition_seconds)
    return _run_stream(table, stream_table(spark, inbox, HTTP_LOG), every)


def stream_session_report(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    data_dir: str,
    every: str | None = None,
    partition_seconds: int = DAY,
) -> DataFrame:
    """Incrementally update the session report with reward attribution from the request stream."""
    mapping = Warehouse(spark, data_dir).read(MAPPING.name)
    table = LiveSessionReport(
        spark, table_dir, mapping, partition_seconds=partition_seconds
    )
    return _run_stream(table, stream_table(spark, inbox, HTTP_LOG), every)


def stream_closed_sessions(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    data_dir: str,
    every: str | None = None,
    lateness_seconds: int = HOUR,
) -> DataFrame:
    """Append each reported session once, when no request within the allowed lateness can extend it.

    Later requests are quarantined. Use ``log_delivery_lateness`` to estimate how many.
    """
    mapping = Warehouse(spark, data_dir).read(MAPPING.name)
    table = ClosedSessions(spark, table_dir, mapping, lateness_seconds=lateness_seconds)
    return _run_stream(table, stream_table(spark, inbox, HTTP_LOG), every)


def stream_reward_attribution(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    data_dir: str,
    every: str | None = None,
    lookback_seconds: int = 300,
    partition_seconds: int = DAY,
) -> DataFrame:
    """Attribute issued rewards in the stream to campaign views within the lookback window."""
    mapping = Warehouse(spark, data_dir).read(MAPPING.name)
    table = LiveAttribution(
        spark, table_dir, mapping, lookback_seconds, partition_seconds
    )
    return _run_stream(table, stream_table(spark, inbox, HTTP_LOG), every)


def stream_trending_campaigns(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    every: str | None = None,
    top: int = 5,
    partition_seconds: int = DAY,
) -> DataFrame:
    """Track the most viewed campaigns over a one-hour window that slides every 15 minutes."""
    table = TrendingCampaigns(
        spark, table_dir, top, partition_seconds=partition_seconds
    )
    return _run_stream(table, stream_table(spark, inbox, HTTP_LOG), every)


def stream_engagement_hotspots(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update transaction counts per campaign, local date and hour."""
    rewards, campaigns = read_tables(spark, data_dir, REWARD.name, CAMPAIGN.name)
    table = LiveHotspots(spark, table_dir, rewards, campaigns)
    return _run_stream(table, stream_table(spark, inbox, TRANSACTION), every)


def stream_weekly_reward_performance(
    spark: SparkSession,
    inbox: str,
    table_dir: str,
    data_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update weekly redemptions and their percentage change."""
    table = LiveWeeklyReport(
        spark, table_dir, Warehouse(spark, data_dir).read(REWARD.name)
    )
    return _run_stream(table, stream_table(spark, inbox, TRANSACTION), every)


def stream_transaction_upsert(
    spark: SparkSession, inbox: str, table_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert each transaction's current state from incoming CSV exports."""
    lines = stream_lines(spark, inbox, MAX_BYTES_PER_BATCH)
    return _run_stream(LiveTransactions(spark, table_dir), lines, every)
