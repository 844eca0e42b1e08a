"""DuckDB reference queries that tests use to verify the data quality jobs."""

from stampcard.plans.duckdb_sql import build_requests_sql
from stampcard.sources.duckdb_sql import CSV_LINES, LOG_LINES

CHECK_PRIMARY_KEYS = f"WITH {CSV_LINES} " + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, content.id, count(*) AS row_count, count(kept) AS stored_rows,
       count(DISTINCT content) AS distinct_rows
FROM (SELECT s AS content, true AS kept FROM {table} s UNION ALL SELECT n, NULL FROM {incoming} n)
GROUP BY content.id HAVING count(*) > 1"""
    for table, incoming in (
        ("campaign", "new_campaigns"),
        ("reward_campaign", "new_rewards"),
        ("reward_transaction", "new_transactions"),
    )
)

CHECK_REQUIRED_FIELDS = f"""
WITH {CSV_LINES}, required (table_name, width, column_name, place) AS (
    VALUES ('campaign', 3, 'id', 1),
           ('reward_campaign', 4, 'id', 1), ('reward_campaign', 4, 'reward_name', 2),
           ('reward_campaign', 4, 'updated_at', 3),
           ('reward_transaction', 4, 'id', 1), ('reward_transaction', 4, 'status', 2),
           ('reward_transaction', 4, 'updated_at', 3),
           ('http_log', 4, 'event_time', 1), ('http_log', 4, 'http_method', 2),
           ('http_log', 4, 'http_path', 3), ('http_log', 4, 'user_id', 4)
), checked AS (
    SELECT target, f FROM csv_records
    UNION ALL
    SELECT 'http_log', [event_time::VARCHAR, http_method, http_path, user_id] FROM http_log
)
SELECT table_name, column_name, count(f) AS rows_checked, count(f) - count(f[place]) AS rows_missing
FROM required LEFT JOIN checked ON target = table_name AND len(f) = width GROUP BY ALL
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
       count(*) AS row_count
FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent})
GROUP BY {column}"""
    for table, column, parent in (
        ("reward_campaign", "campaign_id", "campaign"),
        ("campaign_reward_mapping", "campaign_id", "campaign"),
        ("reward_transaction", "reward_campaign_id", "reward_campaign"),
        ("campaign_reward_mapping", "reward_id", "reward_campaign"),
    )
)

CHECK_LOG_IDS = f"""
WITH {build_requests_sql()}, strays AS (
    SELECT 'campaign' AS kind, campaign_text AS id_text, campaign_id AS value, user_id, event_time
    FROM requests ANTI JOIN campaign ON id = campaign_id
    UNION ALL
    SELECT 'reward', reward_text, reward_id, user_id, event_time
    FROM requests ANTI JOIN reward_campaign ON id = reward_id
)
SELECT kind, id_text, IF(value IS NULL, 'not_numeric', 'unknown') AS problem, count(*) AS requests,
       count(DISTINCT user_id) AS users, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM strays WHERE id_text IS NOT NULL GROUP BY ALL
"""

CHECK_VOUCHER_TIMES = """
SELECT voucher_id, 'redeemed_before_issue' AS problem, reward_id,
       epoch(issued_at - redeemed_at) AS seconds_off
FROM voucher WHERE redeemed_at < issued_at
UNION
SELECT voucher_id, 'expires_before_issue', reward_id, epoch(issued_at - expires_at)
FROM voucher WHERE expires_at < issued_at
UNION
SELECT voucher_id, 'redeemed_after_expiry', reward_id, epoch(redeemed_at - expires_at)
FROM voucher WHERE redeemed_at > expires_at
"""

CHECK_SHARED_ACCOUNTS = f"""
WITH {build_requests_sql()}, days AS (
    SELECT user_id, count(DISTINCT hour(event_time)) AS active_hours, count(*) AS n
    FROM identified GROUP BY user_id, local_date
)
SELECT user_id, count(*) AS active_days, count(*) FILTER (active_hours >= 8) AS long_days,
       sum(n)::BIGINT AS requests
FROM days GROUP BY user_id HAVING long_days >= 3
"""

MAPPING_RECONCILIATION = """
SELECT p.*,
       (SELECT count(*) FROM campaign_reward_mapping m
        WHERE m.campaign_id = p.campaign_id AND m.reward_id = p.reward_id) AS mapping_rows,
       EXISTS (FROM reward_campaign r
               WHERE r.campaign_id = p.campaign_id AND r.id = p.reward_id) AS is_owner,
       (SELECT count(DISTINCT id) FROM reward_transaction
        WHERE reward_campaign_id = p.reward_id) AS transactions
FROM (SELECT * FROM campaign_reward_mapping UNION SELECT campaign_id, id FROM reward_campaign) p
WHERE p.campaign_id IS NOT NULL AND p.reward_id IS NOT NULL
"""

VOUCHER_LOG_RECONCILIATION = f"""
WITH {build_requests_sql()}
SELECT 'issue_without_voucher' AS problem, user_id, reward_id, event_time AS occurred_at,
       count(*) AS records
FROM identified i ANTI JOIN voucher v ON v.user_id = i.user_id AND v.reward_id = i.reward_id
    AND issued_at BETWEEN event_time AND event_time + INTERVAL 60 SECOND
WHERE reward_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'voucher_without_issue', user_id, reward_id, issued_at, count(DISTINCT voucher_id)
FROM voucher v ANTI JOIN identified i ON v.user_id = i.user_id AND v.reward_id = i.reward_id
    AND issued_at BETWEEN event_time AND event_time + INTERVAL 60 SECOND
WHERE user_id IS NOT NULL AND reward_id IS NOT NULL AND issued_at IS NOT NULL GROUP BY ALL
"""

HTTP_LOG_QUARANTINE = f"""
WITH {LOG_LINES}
SELECT file_name, line_no, line, reason FROM parsed_lines WHERE reason IS NOT NULL
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_LINES}, headers AS (
    SELECT source_table, file_name, len(f) AS width, generate_subscripts(f, 1)::INT AS column_no,
           unnest(f) AS column_name
    FROM csv_fields WHERE line_no = 1
)
SELECT h.source_table, h.file_name, column_no, column_name,
       CASE WHEN count(f[column_no]) = 0 THEN 'text'
            WHEN count(f[column_no]) = count(n[column_no]) THEN 'integer'
            WHEN count(f[column_no]) = count(t[column_no]) THEN 'timestamp'
            ELSE 'text' END AS inferred_type,
       count(f[column_no]) AS filled_values, count(f) - count(f[column_no]) AS null_values
FROM headers h LEFT JOIN csv_records r
    ON r.source_table = h.source_table AND r.file_name = h.file_name AND len(f) = width
GROUP BY 1, 2, 3, 4
"""

LOG_DELIVERY_LATENESS = f"""
WITH {LOG_LINES}, late AS (
    SELECT user_id,
           epoch(max(event_time) OVER (ORDER BY delivered_at
                                       RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - event_time)
               AS lateness
    FROM parsed_lines WHERE reason IS NULL
)
SELECT allowance_seconds, (SELECT count(*) FROM late) AS good_lines,
       count(user_id) AS late_lines, count(DISTINCT user_id) AS late_users
FROM unnest([0, 300, 3600, 21600, 86400, 259200]) allowances (allowance_seconds)
LEFT JOIN late ON lateness > allowance_seconds GROUP BY allowance_seconds
"""
