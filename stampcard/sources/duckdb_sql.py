"""DuckDB CTEs that parse and validate raw lines, used to build reference queries for tests."""

LOG_LINES = r"""
log_fields AS (
    SELECT *, string_split(line, ' ') AS f FROM http_log_lines
), log_times AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    f[1],
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)')
                THEN try_strptime(f[1][1:19], '%Y-%m-%dT%H:%M:%S') END AS wall_clock,
           CASE WHEN f[1][-1] = 'Z' THEN 0
                ELSE (try_cast(f[1][-5:-4] AS INT) * 60 + try_cast(f[1][-2:] AS INT))
                     * IF(f[1][-6] = '-', -1, 1) END AS offset_minutes
    FROM log_fields
), parsed_lines AS (
    SELECT file_name, line_no, line, delivered_at,
           wall_clock - to_minutes(offset_minutes) AS event_time,
           f[2] AS http_method, f[3] AS http_path, f[4] AS user_id,
           CASE WHEN len(f) < 4 OR '' IN (f[1], f[2], f[3], f[4]) THEN 'missing_field'
                WHEN wall_clock IS NULL OR abs(offset_minutes) > 18 * 60 THEN 'bad_time'
           END AS reason
    FROM log_times
), good_lines AS (
    SELECT event_time, http_method, http_path, user_id FROM parsed_lines WHERE reason IS NULL
)"""

CSV_LINES = r"""
csv_lines AS (
    SELECT 'catalog_csv' AS source_table, file_name[:-5] AS target, * FROM catalog_csv
    UNION ALL
    SELECT 'transaction_csv', 'reward_transaction', * FROM transaction_csv
), csv_texts AS (
    SELECT *,
           [nullif(IF(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM csv_lines
), csv_fields AS (
    SELECT *,
           [IF(regexp_full_match(x, '\d{1,18}'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS n,
           [IF(regexp_full_match(x, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? UTC'),
               try_strptime(x[1:19], '%Y-%m-%d %H:%M:%S'), NULL) FOR x IN f] AS t
    FROM csv_texts
), csv_records AS (
    SELECT * FROM csv_fields WHERE line_no > 1
), new_campaigns AS (
    SELECT n[1] AS id, f[2] AS name, f[3] AS status
    FROM csv_records WHERE target = 'campaign' AND len(f) = 3 AND n[1] IS NOT NULL
), numbered_rewards AS (
    SELECT n[1] AS id, f[2] AS reward_name, t[3] AS updated_at, n[4] AS campaign_id, line_no
    FROM csv_records
    WHERE target = 'reward_campaign' AND len(f) = 4 AND n[1] IS NOT NULL AND f[2] IS NOT NULL
      AND t[3] IS NOT NULL AND (f[4] IS NULL OR n[4] IS NOT NULL)
), new_rewards AS (
    SELECT * EXCLUDE (line_no) FROM numbered_rewards
), new_transactions AS (
    SELECT n[1] AS id, f[2] AS status, t[3] AS updated_at, n[4] AS reward_campaign_id
    FROM csv_records
    WHERE target = 'reward_transaction' AND len(f) = 4 AND n[1] IS NOT NULL AND f[2] IS NOT NULL
      AND t[3] IS NOT NULL AND (f[4] IS NULL OR n[4] IS NOT NULL)
), new_mapping AS (
    SELECT n[1] AS campaign_id, n[2] AS reward_id
    FROM csv_records
    WHERE target = 'campaign_reward_mapping' AND len(f) = 2
      AND (f[1] IS NULL OR n[1] IS NOT NULL) AND (f[2] IS NULL OR n[2] IS NOT NULL)
)"""
