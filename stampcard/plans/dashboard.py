"""The tables behind the engagement and reward dashboard, published as one consistent release."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stampcard.concurrency import run_concurrently
from stampcard.plans import campaigns, engagement, vouchers
from stampcard.sources.releases import Releases
from stampcard.sources.scratch import materialize
from stampcard.sources.warehouse import Warehouse, write_and_count, create_literal_df


def build_dashboard_tables(
    source: Warehouse, report_time: str | datetime
) -> dict[str, DataFrame]:
    """Build all dashboard tables, keyed by table name."""
    log = source.read("http_log")
    issued_vouchers = source.read("voucher")
    rewards = source.read("reward_campaign")
    mapping = source.read("campaign_reward_mapping")
    daily_activity = materialize(engagement.aggregate_daily_user_activity(log))
    return {
        "campaign_funnel": campaigns.build_conversion_funnel(
            source.read("campaign"), log, mapping, issued_vouchers
        ),
        "user_profiles": engagement.user_profiles(daily_activity, log, issued_vouchers),
        "daily_engagement": engagement.daily_engagement(daily_activity),
        "active_users": engagement.count_rolling_active_users(daily_activity),
        "retention_cohorts": engagement.retention_cohorts(daily_activity),
        "reward_scorecard": vouchers.reward_scorecard(
            issued_vouchers, rewards, report_time
        ),
        "voucher_totals": vouchers.build_voucher_cube(issued_vouchers),
        "outstanding_vouchers": vouchers.compute_daily_outstanding(issued_vouchers),
    }


def publish_dashboard(
    spark: SparkSession, tables: dict[str, DataFrame], root: str
) -> DataFrame:
    """Write all tables, publish them atomically, and return their row counts.

    If any table fails, readers continue to see the complete previous release.
    """
    releases = Releases(spark, root)
    previous = releases.current()
    folder = releases.new_data_folder()
    staging = Warehouse(spark, f"{root}/{folder}")

    def write_table(name: str) -> int:
        return write_and_count(tables[name], partial(staging.append, name))

    row_counts = run_concurrently(
        spark, {name: partial(write_table, name) for name in tables}
    )
    release = releases.publish({"folder": folder, "rows": row_counts}, after=previous)
    summary = [(name, release.number, count) for name, count in row_counts.items()]
    return create_literal_df(
        spark, summary, "table_name string, release int, row_count bigint"
    )


def open_dashboard(spark: SparkSession, root: str) -> Warehouse:
    """Return a ``Warehouse`` for the tables of the latest release."""
    release = Releases(spark, root).current()
    if not release.number:
        raise FileNotFoundError(f"no dashboard has been published under {root}")
    return Warehouse(spark, f"{root}/{release.content['folder']}")
