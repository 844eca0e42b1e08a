"""DuckDB reference queries that tests use to verify the recommendation jobs with exact results."""

HOLDINGS = """
holdings AS (
    SELECT *, count(*) OVER (PARTITION BY reward_id) AS holders,
           count(*) OVER (PARTITION BY user_id) AS basket
    FROM (SELECT DISTINCT user_id, reward_id FROM voucher
          WHERE user_id IS NOT NULL AND reward_id IS NOT NULL)
)"""

PARTNERS = f"""{HOLDINGS}, partners AS (
    SELECT a.reward_id,
           row_number() OVER (PARTITION BY a.reward_id ORDER BY count(*) DESC, b.reward_id)::INT
               AS place,
           b.reward_id AS similar_reward_id, count(*) AS shared_users,
           count(*) / sqrt(a.holders * b.holders) AS cosine
    FROM holdings a JOIN holdings b ON a.user_id = b.user_id AND a.reward_id <> b.reward_id
    GROUP BY a.reward_id, b.reward_id, a.holders, b.holders
)"""

REWARD_SIMILARITY_TOPK = f"WITH {PARTNERS} SELECT * FROM partners WHERE place <= 10"

ITEM_BASED_RECOMMENDATIONS = f"""
WITH {PARTNERS}, candidates AS (
    SELECT user_id, similar_reward_id AS reward_id, sum(shared_users)::BIGINT AS score
    FROM holdings JOIN partners USING (reward_id) WHERE place <= 20 GROUP BY 1, 2
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, reward_id)::INT AS place,
       reward_id, score
FROM candidates ANTI JOIN holdings USING (user_id, reward_id) QUALIFY place <= 10
"""

RELATED_REWARDS_WALK = f"""
WITH RECURSIVE {HOLDINGS}, rewards AS (
    SELECT *, is_start::INT / sum(is_start::INT) OVER () AS jump
    FROM (SELECT DISTINCT reward_id,
                 EXISTS (FROM campaign_reward_mapping m
                         WHERE campaign_id = 1 AND m.reward_id = h.reward_id) AS is_start
          FROM holdings h)
    QUALIFY bool_or(is_start) OVER ()
), moves AS MATERIALIZED (
    SELECT a.reward_id AS origin, b.reward_id AS target, sum(1 / a.holders / a.basket) AS chance
    FROM holdings a JOIN holdings b USING (user_id) GROUP BY ALL
), walk AS (
    SELECT 0 AS step, reward_id, is_start, jump AS score FROM rewards
    UNION ALL
    SELECT step + 1, r.reward_id, r.is_start, 0.3 * jump + 0.7 * sum(score * chance)
    FROM walk w JOIN moves ON origin = w.reward_id JOIN rewards r ON r.reward_id = target
    WHERE step < 15 GROUP BY step, r.reward_id, r.is_start, jump
)
SELECT reward_id, is_start, score FROM walk WHERE step = 15
"""

REWARD_BUNDLE_RULES = f"""
WITH RECURSIVE {HOLDINGS}, population AS (
    SELECT count(DISTINCT user_id) AS n FROM holdings
), held_sets AS (
    SELECT user_id, [reward_id] AS items, holders AS users FROM holdings
    WHERE holders >= 5 AND holders * 100 >= (SELECT n FROM population)
    UNION ALL
    SELECT user_id, list_append(items, reward_id),
           count(*) OVER (PARTITION BY items, reward_id) AS support
    FROM held_sets JOIN holdings USING (user_id) WHERE reward_id > items[-1]
    QUALIFY support >= 5 AND support * 100 >= (SELECT n FROM population)
), frequent AS (
    SELECT DISTINCT items, users FROM held_sets
), rules AS (
    SELECT *, [item FOR item IN items IF item <> reward_id] AS given
    FROM (SELECT *, unnest(items) AS reward_id FROM frequent)
)
SELECT array_to_string(given, ',') AS given_rewards, reward_id, r.users,
       r.users / g.users AS confidence,
       confidence / (s.users / (SELECT n FROM population)) AS lift
FROM rules r JOIN frequent g ON g.items = given JOIN frequent s ON s.items = [reward_id]
WHERE 2 * r.users >= g.users
"""

POPULAR_REWARDS_BACKTEST = """
WITH dated AS (
    SELECT * FROM voucher WHERE user_id IS NOT NULL AND reward_id IS NOT NULL
), held AS (
    SELECT DISTINCT user_id, reward_id FROM dated WHERE issued_at < '2019-08-26'
), later AS (
    SELECT user_id, reward_id FROM dated SEMI JOIN held USING (user_id)
    WHERE issued_at >= '2019-08-26'
    EXCEPT FROM held
), chart AS (
    SELECT reward_id, row_number() OVER (ORDER BY count(*) DESC, reward_id) AS rank
    FROM held GROUP BY reward_id
), lists AS (
    SELECT user_id, reward_id, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS place
    FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS rank FROM held GROUP BY user_id)
    JOIN chart USING (rank) ANTI JOIN held USING (user_id, reward_id)
), outcomes AS (
    SELECT k, user_id, count(*) FILTER (place <= k) AS found, count(*) AS wanted
    FROM (SELECT *, unnest([1, 5, 10]) AS k FROM later LEFT JOIN lists USING (user_id, reward_id))
    GROUP BY k, user_id
)
SELECT k, count(user_id) AS test_users, coalesce(sum(found), 0)::BIGINT AS hits,
       count(*) FILTER (found > 0) AS users_hit, avg((found > 0)::INT) AS hit_rate,
       avg(found / wanted) AS mean_recall
FROM unnest([1, 5, 10]) lengths (k) LEFT JOIN outcomes USING (k) GROUP BY k
"""
