"""What each report returns, stated in the most direct DuckDB SQL. Tests compare the jobs with it.

The statements use the jobs' default arguments, and favour plainness over speed.
"""


def build_requests_sql(log: str = "http_log") -> str:
    """The relation ``requests``: a log with the id texts and numeric ids of views and issues."""
    return f"""
id_texts AS (
    SELECT *,
           IF(http_method = 'GET' AND starts_with(http_path, '/campaigns/'),
              string_split(http_path, '/')[3], NULL) AS campaign_text,
           IF(http_method = 'POST' AND starts_with(http_path, '/rewards/'),
              string_split(http_path, '/')[3], NULL) AS reward_text
    FROM {log}
), requests AS (
    SELECT *, (event_time + INTERVAL 8 HOUR)::DATE AS local_date,
           try_cast(regexp_extract(campaign_text, '^[0-9]{{1,18}}$') AS BIGINT) AS campaign_id,
           try_cast(regexp_extract(reward_text, '^[0-9]{{1,18}}$') AS BIGINT) AS reward_id
    FROM id_texts
), identified AS (
    SELECT * FROM requests WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)"""


def build_sessions_sql(log: str = "http_log", split_when: str = "> 300") -> str:
    """The relations ``tagged`` (requests with a session), ``views``, ``issues``, ``sessions``."""
    return f"""{build_requests_sql(log)}, instants AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous_time
    FROM (SELECT DISTINCT user_id, event_time FROM identified)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (epoch(event_time - previous_time) {split_when})
                  OVER (PARTITION BY user_id ORDER BY event_time) AS session_id
    FROM instants
), tagged AS (
    SELECT * FROM identified JOIN numbered USING (user_id, event_time)
), views AS (
    SELECT user_id, session_id, event_time AS viewed_at, campaign_text, campaign_id
    FROM tagged WHERE campaign_text IS NOT NULL
), issues AS (
    SELECT user_id, session_id, event_time AS issued_at, reward_text, reward_id
    FROM tagged WHERE reward_text IS NOT NULL
), sessions AS (
    SELECT user_id, session_id, min(event_time) AS session_start, max(event_time) AS session_end,
           count(*) AS requests,
           string_agg(DISTINCT campaign_text, ',' ORDER BY campaign_text) AS campaigns,
           string_agg(DISTINCT reward_text, ',' ORDER BY reward_text) AS rewards_issued
    FROM tagged GROUP BY ALL
)"""


def build_session_report_sql(
    log: str = "http_log",
    mapping: str = "campaign_reward_mapping",
    split_when: str = "> 300",
    drives_when: str = "true",
) -> str:
    """The relation ``report``: every session, and whether a view in it drove a reward."""
    return f"""{build_sessions_sql(log, split_when)}, driven AS (
    SELECT DISTINCT user_id, session_id, true AS found
    FROM issues JOIN {mapping} USING (reward_id) JOIN views USING (user_id, session_id, campaign_id)
    WHERE {drives_when}
), report AS (
    SELECT * EXCLUDE (session_id, found), found IS NOT NULL AS reward_driven_by_campaign_view
    FROM sessions LEFT JOIN driven USING (user_id, session_id)
)"""


def build_weekly_change_sql(counts: str) -> str:
    """The weekly report from ``reward_name``, ``week_start`` and ``n``, in integer arithmetic."""
    return f"""
    SELECT reward_name, n AS reward_redeemed_count,
           IF(p = 0, 100, coalesce(sign(n - p) * ((abs(n - p) * 20000 + p) // (2 * p)) / 100, 0))
               ::DOUBLE AS percentage_difference,
           week_start
    FROM (SELECT *, lag(n) OVER (PARTITION BY reward_name ORDER BY week_start) AS p
          FROM {counts})"""


def build_weekly_counts_sql(transactions: str, rewards: str = "reward_campaign") -> str:
    return f"""(
    SELECT reward_name, date_trunc('week', t.updated_at)::DATE AS week_start, count(*) AS n
    FROM {transactions} t JOIN {rewards} r ON r.id = t.reward_campaign_id
    WHERE status = 'redeemed' GROUP BY ALL)"""


REPORTED_SESSIONS = """
SELECT * EXCLUDE (requests) FROM report WHERE campaigns IS NOT NULL AND rewards_issued IS NOT NULL
"""

LATEST_VERSION = """QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC, status DESC, reward_campaign_id DESC NULLS LAST
) = 1"""

FACTS = """
facts AS (
    SELECT t.id AS transaction_id, t.status, t.updated_at, r.id AS reward_id, reward_name,
           c.id AS campaign_id, c.name AS campaign_name,
           (t.updated_at + INTERVAL 8 HOUR)::DATE AS local_date,
           hour(t.updated_at + INTERVAL 8 HOUR)::INT AS local_hour,
           date_trunc('week', t.updated_at)::DATE AS week_start
    FROM reward_transaction t, reward_campaign r, campaign c
    WHERE r.id = t.reward_campaign_id AND c.id = r.campaign_id
), slots AS (
    SELECT campaign_id, local_date, local_hour, count(*) AS no_of_transactions
    FROM facts GROUP BY ALL
)"""

TRANSACTION_FACT_TABLE = f"WITH {FACTS} SELECT * FROM facts"

ENGAGEMENT_HOTSPOTS = f"""
WITH {FACTS}
SELECT count(*) AS no_of_transactions, local_date AS date, local_hour AS time
FROM facts
WHERE campaign_id = 1 AND updated_at BETWEEN '2019-08-01 00:00:00' AND '2019-08-31 23:59:59'
GROUP BY ALL ORDER BY 1 DESC, 2, 3
"""

ENGAGEMENT_HOTSPOTS_LOCAL_RANGE = f"""
WITH {FACTS}
SELECT count(*) AS no_of_transactions, local_date AS date, local_hour AS time
FROM facts
WHERE campaign_id = 1
  AND updated_at + INTERVAL 8 HOUR BETWEEN '2019-08-01 00:00:00' AND '2019-08-31 23:59:59'
GROUP BY ALL ORDER BY 1 DESC, 2, 3
"""

TOP_HOTSPOTS_PER_CAMPAIGN = f"""
WITH {FACTS}
SELECT campaign_id,
       row_number() OVER (PARTITION BY campaign_id
                          ORDER BY no_of_transactions DESC, local_date, local_hour)::INT AS place,
       local_date, local_hour, no_of_transactions,
       no_of_transactions / sum(no_of_transactions) OVER (PARTITION BY campaign_id) AS share
FROM slots QUALIFY place <= 10
"""

HOTSPOT_CALLS_BATCH = f"""
WITH {FACTS}, covered AS (
    SELECT call_id, local_date, local_hour, count(*) AS n
    FROM hotspot_call JOIN facts USING (campaign_id)
    WHERE updated_at BETWEEN start_time AND end_time GROUP BY ALL
)
SELECT call_id, coalesce(sum(n), 0)::BIGINT AS total_transactions, count(n) AS active_slots,
       first(local_date ORDER BY n DESC, local_date, local_hour) AS peak_date,
       first(local_hour ORDER BY n DESC, local_date, local_hour) AS peak_hour,
       coalesce(max(n), 0) AS peak_transactions
FROM hotspot_call LEFT JOIN covered USING (call_id) GROUP BY call_id
"""

WEEKDAY_HOUR_HEATMAP = f"""
WITH {FACTS}, grid AS (
    SELECT *, unnest(range(24))::INT AS local_hour
    FROM (SELECT campaign_id, unnest(range(1, 8))::INT AS weekday
          FROM (SELECT DISTINCT campaign_id FROM facts))
), cells AS (
    SELECT campaign_id, weekday, local_hour, count(transaction_id) AS transactions
    FROM grid LEFT JOIN (SELECT *, isodow(local_date)::INT AS weekday FROM facts)
        USING (campaign_id, weekday, local_hour)
    GROUP BY ALL
)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY campaign_id) AS share,
       transactions = max(transactions) OVER (PARTITION BY campaign_id) AS is_peak
FROM cells
"""

WEEKLY_REWARD_PERFORMANCE = f"""
{build_weekly_change_sql(build_weekly_counts_sql("reward_transaction"))} ORDER BY reward_name, week_start
"""

WEEKLY_REWARD_PERFORMANCE_FILLED = f"""
WITH counts AS {build_weekly_counts_sql("reward_transaction")}, weeks AS (
    SELECT reward_name,
           unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
               AS week_start
    FROM counts GROUP BY reward_name
), filled AS (
    SELECT reward_name, week_start, coalesce(n, 0) AS n
    FROM weeks LEFT JOIN counts USING (reward_name, week_start)
) {build_weekly_change_sql("filled")}
"""

WEEKLY_REWARD_LEADERBOARD = f"""
WITH counts AS (
    SELECT campaign_id, date_trunc('week', t.updated_at + INTERVAL 8 HOUR)::DATE AS week_start,
           r.id AS reward_id, count(*) AS n
    FROM (SELECT * FROM reward_transaction {LATEST_VERSION}) t
    JOIN reward_campaign r ON r.id = t.reward_campaign_id
    WHERE status = 'redeemed' AND campaign_id IS NOT NULL GROUP BY ALL
)
SELECT c.campaign_id, c.week_start,
       row_number() OVER (PARTITION BY c.campaign_id, c.week_start
                          ORDER BY c.n DESC, c.reward_id)::INT AS place,
       c.reward_id, c.n AS redemptions, coalesce(p.n, 0) AS previous_redemptions
FROM counts c LEFT JOIN counts p ON p.reward_id = c.reward_id AND p.week_start = c.week_start - 7
QUALIFY place <= 3
"""

TRANSACTION_STATUS_HISTORY = """
SELECT id, (row_number() OVER w)::INT AS version, status, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM (SELECT * FROM reward_transaction
      QUALIFY status IS DISTINCT FROM
              lag(status) OVER (PARTITION BY id ORDER BY updated_at, status))
WINDOW w AS (PARTITION BY id ORDER BY updated_at, status)
"""

TRANSACTION_STATUS_TRANSITIONS = f"""
WITH history AS ({TRANSACTION_STATUS_HISTORY})
SELECT a.status AS from_status, b.status AS to_status, count(*) AS changes,
       avg(epoch(b.valid_from - a.valid_from)) AS mean_seconds,
       max(epoch(b.valid_from - a.valid_from)) AS max_seconds
FROM history a JOIN history b ON b.id = a.id AND b.version = a.version + 1 GROUP BY ALL
"""

CLASSIFY_REQUESTS = f"""
WITH {build_requests_sql()}
SELECT event_time, http_method, http_path, user_id,
       campaign_text AS campaign_id, reward_text AS reward_id
FROM id_texts
"""

SESSIONIZE_REQUESTS = f"""
WITH {build_sessions_sql()}
SELECT event_time, http_method, http_path, user_id,
       previous_time, session_id, session_start, session_end
FROM tagged JOIN sessions USING (user_id, session_id)
"""

USER_SESSIONS = f"""
WITH {build_sessions_sql()} SELECT user_id, session_start, session_end, requests FROM sessions
"""

SESSION_REPORT = f"WITH {build_session_report_sql()} {REPORTED_SESSIONS}"

SESSION_REPORT_TIME_FRAME = f"""
SELECT * FROM ({SESSION_REPORT}) WHERE date_trunc('month', session_start) = '2019-08-01'
"""

SESSION_REPORT_ALL_SESSIONS = f"WITH {build_session_report_sql()} SELECT * FROM report"

SESSION_REPORT_VIEW_FIRST = f"""
WITH {build_session_report_sql(split_when=">= 300", drives_when="viewed_at < issued_at")} {REPORTED_SESSIONS}
"""

SESSION_CAMPAIGN_REWARD_PAIRS = f"""
WITH {build_sessions_sql()}
SELECT user_id, session_id, session_start, session_end,
       campaign_text AS campaign_id, reward_text AS reward_id,
       EXISTS (FROM campaign_reward_mapping m
               WHERE m.campaign_id = v.campaign_id AND m.reward_id = i.reward_id) AS is_mapped
FROM sessions
JOIN (SELECT DISTINCT * EXCLUDE (viewed_at) FROM views) v USING (user_id, session_id)
JOIN (SELECT DISTINCT * EXCLUDE (issued_at) FROM issues) i USING (user_id, session_id)
"""

SESSION_GAP_SENSITIVITY = " UNION ALL ".join(f"""(
WITH {build_session_report_sql(split_when=f"> {gap}")}
SELECT {gap} AS gap_seconds, count(*) AS sessions,
       count(campaigns || rewards_issued) AS reported_sessions,
       count(*) FILTER (reward_driven_by_campaign_view) AS driven_sessions,
       avg(epoch(session_end - session_start)) AS mean_seconds
FROM report)""" for gap in (60, 300, 900, 1800, 3600, 21600))

CAMPAIGN_SESSION_PERFORMANCE = f"""
WITH {build_sessions_sql()}, visits AS (
    SELECT campaign_id, user_id, session_id, count(*) AS n
    FROM views JOIN sessions USING (user_id, session_id)
    WHERE campaign_id IS NOT NULL AND date_trunc('month', session_start) = '2019-08-01'
    GROUP BY ALL
), claims AS (
    SELECT DISTINCT campaign_id, user_id, session_id, true AS found
    FROM issues JOIN campaign_reward_mapping USING (reward_id)
)
SELECT campaign_id, name AS campaign_name, sum(n)::BIGINT AS views, count(*) AS sessions,
       count(DISTINCT user_id) AS users, count(found) AS driven_sessions,
       count(found) / count(*) AS driven_rate
FROM visits LEFT JOIN claims USING (campaign_id, user_id, session_id)
LEFT JOIN campaign ON id = campaign_id
GROUP BY ALL
"""


def build_last_view_attribution_sql(seconds: int) -> str:
    return f"""
WITH {build_sessions_sql()}, candidates AS (
    SELECT user_id, issued_at, reward_id, campaign_id, viewed_at,
           i.session_id = v.session_id AS same_session
    FROM issues i JOIN (SELECT DISTINCT * FROM campaign_reward_mapping) USING (reward_id)
    JOIN views v USING (user_id, campaign_id)
    WHERE viewed_at BETWEEN issued_at - INTERVAL {seconds} SECOND AND issued_at
    QUALIFY row_number() OVER (PARTITION BY user_id, issued_at, reward_id
                               ORDER BY viewed_at DESC, campaign_id) = 1
)
SELECT *
FROM (SELECT DISTINCT user_id, issued_at, reward_id FROM issues WHERE reward_id IS NOT NULL)
LEFT JOIN candidates USING (user_id, issued_at, reward_id)
"""


LAST_VIEW_ATTRIBUTION = build_last_view_attribution_sql(7 * 86400)

CAMPAIGN_TIME_TO_CLAIM = f"""
SELECT campaign_id, count(*) AS claims, median(epoch(issued_at - viewed_at)) AS median_seconds,
       max(epoch(issued_at - viewed_at)) AS max_seconds
FROM ({LAST_VIEW_ATTRIBUTION}) WHERE campaign_id IS NOT NULL GROUP BY campaign_id
"""

SHARED_CREDIT_ATTRIBUTION = f"""
WITH {build_sessions_sql()}, shares AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, session_id, reward_id) AS sharers
    FROM (SELECT DISTINCT user_id, session_id, campaign_id, reward_id
          FROM issues JOIN campaign_reward_mapping USING (reward_id)
          SEMI JOIN views USING (user_id, session_id, campaign_id))
)
SELECT campaign_id, reward_id, count(*) AS sessions, count(*) FILTER (sharers = 1) AS sole_sessions,
       sum(1 / sharers) AS credit
FROM shares GROUP BY ALL
"""

DAILY_ENGAGEMENT = f"""
WITH {build_sessions_sql()}
SELECT local_date, count(*) AS requests, count(campaign_text) AS views,
       count(reward_text) AS issues, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (previous_time IS NULL) AS new_users,
       count(DISTINCT (user_id, session_id)) FILTER (event_time = session_start) AS sessions
FROM tagged JOIN sessions USING (user_id, session_id) GROUP BY local_date
"""

ROLLING_ACTIVE_USERS = f"""
WITH {build_requests_sql()}, visits AS (
    SELECT DISTINCT user_id, local_date AS day FROM identified
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS local_date
    FROM visits
)
SELECT local_date, count(DISTINCT user_id) FILTER (day = local_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > local_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / nullif(users_28d, 0) AS stickiness
FROM calendar LEFT JOIN visits ON day BETWEEN local_date - 27 AND local_date GROUP BY local_date
"""

WEEKLY_RETENTION_COHORTS = f"""
WITH {build_requests_sql()}, weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', local_date)::DATE AS week FROM identified
), members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_week, week, cohort_users
"""

USER_ENGAGEMENT_PROFILE = f"""
WITH {build_sessions_sql()}, visits AS (
    SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
           max(session_id) AS sessions, count(DISTINCT local_date) AS days,
           count(campaign_id) AS views
    FROM tagged GROUP BY user_id
), favourites AS (
    SELECT user_id, first(campaign_id ORDER BY n DESC, campaign_id) AS top_campaign_id
    FROM (SELECT user_id, campaign_id, count(*) AS n FROM views
          WHERE campaign_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_id
), wallets AS (
    SELECT user_id, count(*) AS held, count(redeemed_at) AS redeemed
    FROM (SELECT DISTINCT * FROM voucher) WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, first_seen, last_seen, coalesce(sessions, 0) AS sessions,
       coalesce(days, 0) AS active_days, coalesce(views, 0) AS views, top_campaign_id,
       coalesce(held, 0) AS vouchers, coalesce(redeemed, 0) AS vouchers_redeemed
FROM visits LEFT JOIN favourites USING (user_id) FULL JOIN wallets USING (user_id)
"""

REWARD_SCORECARD = """
SELECT reward_id, reward_name, count(*) AS vouchers, count(DISTINCT user_id) AS holders,
       count(redeemed_at) AS redeemed,
       count(*) FILTER (redeemed_at IS NULL AND expires_at <= '2019-09-11 06:00:00') AS expired,
       count(redeemed_at) / count(*) AS redemption_rate,
       median(epoch(redeemed_at - issued_at)) FILTER (redeemed_at >= issued_at)
           AS median_seconds_to_redeem
FROM (SELECT DISTINCT * FROM voucher) LEFT JOIN reward_campaign ON id = reward_id
WHERE reward_id IS NOT NULL GROUP BY reward_id, reward_name
"""

VOUCHER_DASHBOARD_TOTALS = """
SELECT grouping(user_tier, reward_category, issue_month)::INT AS rolled_up,
       user_tier, reward_category, issue_month, count(*) AS vouchers,
       count(DISTINCT user_id) AS holders, count(redeemed_at) AS redeemed,
       coalesce(sum(value_cents) FILTER (redeemed_at IS NOT NULL), 0)::BIGINT AS redeemed_cents
FROM (SELECT DISTINCT *, date_trunc('month', issued_at + INTERVAL 8 HOUR)::DATE AS issue_month
      FROM voucher)
GROUP BY CUBE (user_tier, reward_category, issue_month) HAVING count(*) > 0
"""

OUTSTANDING_VOUCHERS_DAILY = """
WITH issued AS (
    SELECT DISTINCT * FROM voucher WHERE reward_id IS NOT NULL AND issued_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(issued_at)::DATE, max(issued_at)::DATE, INTERVAL 1 DAY))::DATE
               AS report_date
    FROM issued
)
SELECT report_date, reward_id, count(*) AS open_vouchers,
       coalesce(sum(value_cents), 0)::BIGINT AS open_cents
FROM calendar JOIN issued ON issued_at::DATE <= report_date
WHERE (redeemed_at::DATE <= report_date OR expires_at::DATE <= report_date) IS NOT TRUE
GROUP BY ALL
"""

CAMPAIGN_FUNNEL = f"""
WITH {build_sessions_sql()}, viewers AS (
    SELECT campaign_id, user_id, min(viewed_at) AS first_view FROM views GROUP BY ALL
), claims AS (
    SELECT DISTINCT campaign_id, user_id, reward_id, issued_at
    FROM issues JOIN campaign_reward_mapping USING (reward_id)
    JOIN viewers USING (campaign_id, user_id)
    WHERE issued_at >= first_view
), redemptions AS (
    FROM claims c SEMI JOIN voucher v
        ON v.user_id = c.user_id AND v.reward_id = c.reward_id AND v.redeemed_at >= c.issued_at
)
SELECT id AS campaign_id,
       (SELECT count(*) FROM viewers WHERE campaign_id = id) AS viewers,
       (SELECT count(DISTINCT user_id) FROM claims WHERE campaign_id = id) AS claimers,
       (SELECT count(DISTINCT user_id) FROM redemptions WHERE campaign_id = id) AS redeemers
FROM campaign
"""

CAMPAIGN_AUDIENCE_OVERLAP = f"""
WITH {build_requests_sql()}, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS users
    FROM (SELECT DISTINCT id, user_id FROM requests JOIN campaign ON id = campaign_id
          WHERE user_id IS NOT NULL)
)
SELECT a.id AS campaign_a, b.id AS campaign_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.id < b.id GROUP BY 1, 2, 3, 4
"""

CAMPAIGN_FAMILIES = f"""
WITH RECURSIVE {build_requests_sql()}, pairs AS (
    SELECT DISTINCT * FROM campaign_reward_mapping
    WHERE campaign_id IS NOT NULL AND reward_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.campaign_id AS one, b.campaign_id AS other
    FROM pairs a JOIN pairs b USING (reward_id)
), reachable AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reachable r JOIN links l ON l.one = r.other
), members AS (
    SELECT one AS campaign_id, min(other) AS family_id FROM reachable GROUP BY one
), stock AS (
    SELECT family_id, count(DISTINCT reward_id) AS family_rewards,
           count(http_path) AS family_issues
    FROM (SELECT DISTINCT family_id, reward_id FROM members JOIN pairs USING (campaign_id))
    LEFT JOIN requests USING (reward_id) GROUP BY family_id
)
SELECT campaign_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_campaigns,
       family_rewards, family_issues
FROM members JOIN stock USING (family_id)
"""
