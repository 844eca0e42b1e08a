"""DuckDB reference queries that fully recompute the expected result of each update for tests."""

from stampcard.plans.duckdb_sql import (
    LATEST_VERSION,
    build_sessions_sql,
    build_weekly_change_sql,
    build_weekly_counts_sql,
)
from stampcard.sources.duckdb_sql import CSV_LINES, LOG_LINES

ALL_TRANSACTIONS = "(FROM reward_transaction UNION ALL FROM new_transactions)"

TRANSACTION_UPSERT = f"""
WITH {CSV_LINES}
SELECT a.*,
       CASE WHEN b.id IS NULL THEN 'inserted'
            WHEN a IS DISTINCT FROM b THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (SELECT * FROM {ALL_TRANSACTIONS} {LATEST_VERSION}) a
LEFT JOIN (SELECT * FROM reward_transaction {LATEST_VERSION}) b ON a.id = b.id
"""

REWARD_CATALOG_REFRESH = f"""
WITH {CSV_LINES}, exported AS (
    SELECT * EXCLUDE (line_no) FROM numbered_rewards
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, line_no DESC) = 1
)
SELECT e.*,
       CASE WHEN r.id IS NULL THEN 'inserted'
            WHEN e IS DISTINCT FROM r THEN 'updated' ELSE 'unchanged' END AS outcome
FROM exported e LEFT JOIN reward_campaign r ON r.id = e.id
UNION ALL
SELECT *, 'missing' FROM reward_campaign ANTI JOIN exported USING (id)
"""

HTTP_LOG_DAILY_MERGE = f"""
WITH {LOG_LINES}
SELECT event_time::DATE AS event_date, count(*) - count(added) AS rows_before,
       count(added) AS rows_added, count(*) AS rows_after
FROM (SELECT event_time, true AS added FROM (FROM good_lines EXCEPT FROM http_log)
      UNION ALL
      SELECT event_time, NULL FROM http_log WHERE event_time IS NOT NULL)
GROUP BY ALL
"""

SESSION_TABLE_INCREMENTAL = f"""
WITH {LOG_LINES}, old_starts AS (
    WITH {build_sessions_sql()} SELECT user_id, session_start AS event_time, true AS opened FROM sessions
), whole_log AS (
    SELECT *, true AS added FROM good_lines UNION ALL SELECT *, NULL FROM http_log
), {build_sessions_sql("whole_log")}
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS requests, count(added) AS new_requests,
       count(DISTINCT event_time) FILTER (opened) AS old_sessions
FROM tagged LEFT JOIN old_starts USING (user_id, event_time) GROUP BY user_id, session_id
"""

WEEKLY_REPORT_RESTATEMENT = f"""
WITH {CSV_LINES}
SELECT reward_name, week_start,
       o.reward_redeemed_count AS old_count, n.reward_redeemed_count AS new_count,
       o.percentage_difference AS old_percentage, n.percentage_difference AS new_percentage
FROM ({build_weekly_change_sql(build_weekly_counts_sql(ALL_TRANSACTIONS))}) n
LEFT JOIN ({build_weekly_change_sql(build_weekly_counts_sql("reward_transaction"))}) o
    USING (reward_name, week_start)
WHERE old_count IS DISTINCT FROM new_count OR old_percentage IS DISTINCT FROM new_percentage
"""

CSV_STAGE_ROUND_TRIP = """
SELECT t.id, t.status, date_trunc('second', t.updated_at) AS updated_at, reward_name,
       c.name AS campaign_name
FROM reward_transaction t
LEFT JOIN reward_campaign r ON r.id = t.reward_campaign_id
LEFT JOIN campaign c ON c.id = r.campaign_id
"""
