"""DuckDB reference queries for testing the live tables once all input has been processed."""

from stampcard.plans.duckdb_sql import (
    FACTS,
    LATEST_VERSION,
    build_last_view_attribution_sql,
    build_requests_sql,
)
from stampcard.sources.duckdb_sql import CSV_LINES, LOG_LINES

INGESTED_LOG = (
    f"WITH {LOG_LINES} SELECT *, event_time::DATE AS event_date FROM good_lines"
)

DISTINCT_REQUESTS = "SELECT DISTINCT * FROM http_log WHERE event_time IS NOT NULL"

HOURLY_TRANSACTIONS = f"WITH {FACTS} SELECT * FROM slots"

TRANSACTION_STATES = f"""
WITH {CSV_LINES}
SELECT *, min(updated_at) OVER (PARTITION BY id) AS first_updated_at,
       count(*) OVER (PARTITION BY id) AS records
FROM new_transactions {LATEST_VERSION}
"""

RECENT_VIEW_ATTRIBUTION = (
    f"SELECT * EXCLUDE (same_session) FROM ({build_last_view_attribution_sql(300)})"
)

TRENDING_CAMPAIGNS = f"""
WITH {build_requests_sql()}, windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           campaign_id
    FROM requests WHERE campaign_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, campaign_id)::INT
           AS place,
       campaign_id, count(*) AS views
FROM windowed GROUP BY window_start, campaign_id QUALIFY place <= 5
"""
