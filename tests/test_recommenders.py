"""Evaluate models on held-out data and check their rankings against brute force on edge cases."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from stampcard.plans.duckdb_sql import build_sessions_sql
from stampcard.recommend import jobs
from stampcard.recommend.duckdb_sql import (
    POPULAR_REWARDS_BACKTEST,
    RELATED_REWARDS_WALK,
)
from stampcard.recommend.holdings import holdings
from stampcard.recommend.lookalikes import (
    ORDERS,
    _find_neighbour_candidates,
    find_lookalike_users,
)
from stampcard.recommend.ratings import RatingModel
from stampcard.recommend.registry import ModelRegistry
from stampcard.recommend.segments import assign_segments
from stampcard.recommend.taste_versions import TasteModelRegistry
from stampcard.recommend.walk import compute_random_walk_scores
from stampcard.session import temporary_settings
from stampcard.sources.scratch import materialize
from stampcard.sources.warehouse import Warehouse
from tests.brute_force import group_by_key
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    inject_failure,
    create_df,
    collect_sorted_rows,
    get_sample_warehouse_path,
    measure_shuffle_bytes,
    fetch_sql_rows,
)

USER_REWARDS_SQL = """
SELECT DISTINCT user_id, reward_id FROM voucher WHERE user_id IS NOT NULL AND reward_id IS NOT NULL
"""
CAMPAIGN_REWARDS_FROM_CLAUSE = (
    "FROM campaign_reward_mapping WHERE campaign_id IS NOT NULL"
)
DEDUPLICATED_RATINGS_CTE = """
WITH kept AS (
    SELECT *, rated_at < '2019-08-26' AS trains FROM reward_rating
    QUALIFY row_number() OVER (
        PARTITION BY user_id, reward_id ORDER BY rated_at DESC, rating DESC) = 1
)
"""
TEST_RATINGS_SQL = f"""{DEDUPLICATED_RATINGS_CTE}
SELECT user_id, reward_id, rating,
       user_id NOT IN (SELECT user_id FROM kept WHERE trains)
       OR reward_id NOT IN (SELECT reward_id FROM kept WHERE trains)
FROM kept WHERE NOT trains
"""
USER_BEHAVIOUR_SQL = f"""
WITH {build_sessions_sql()}
SELECT user_id, max(session_id), count(*), count(campaign_text) / count(*),
       count(reward_text) / count(*)
FROM tagged GROUP BY user_id
"""


def split_user_rewards_at_cutoff(data_dir):
    """Split each user's rewards into train (before the cutoff) and test (on or after it) sets."""
    return (
        group_by_key(
            fetch_sql_rows(
                data_dir, f"{USER_REWARDS_SQL} AND issued_at {op} '{jobs.CUTOFF}'"
            )
        )
        for op in ("<", ">=")
    )


def collect_and_validate_rankings(rankings_df):
    """Return ranked items per key, asserting unique items, consecutive ranks and sorted scores."""
    rankings = defaultdict(list)
    previous_scores = defaultdict(lambda: math.inf)
    for key, rank, item, score in collect_sorted_rows(rankings_df):
        assert item not in rankings[key] and rank == len(rankings[key]) + 1
        assert math.isfinite(score) and score <= previous_scores[key]
        rankings[key].append(item)
        previous_scores[key] = score
    return rankings


def assert_top_k_complete(rankings, candidates, k):
    """Assert that each key's ranking has ``k`` of its candidates, or all if there are fewer."""
    assert rankings.keys() <= candidates.keys()
    for key, eligible_items in candidates.items():
        assert set(rankings[key]) <= eligible_items
        assert len(rankings[key]) == min(k, len(eligible_items))


def get_audience_candidates(data_dir):
    """Map each campaign to the users who hold none of its rewards before the cutoff.

    Campaigns whose rewards have no holders are omitted.
    """
    train, _ = split_user_rewards_at_cutoff(data_dir)
    candidates = {
        campaign: {user for user in train if not train[user] & rewards}
        for campaign, rewards in group_by_key(
            fetch_sql_rows(data_dir, CAMPAIGN_REWARDS_FROM_CLAUSE)
        ).items()
    }
    return {
        campaign: users
        for campaign, users in candidates.items()
        if len(users) < len(train)
    }


def test_recommends_ten_unseen_rewards_per_user(spark, data_dir):
    train, _ = split_user_rewards_at_cutoff(data_dir)
    catalog = set().union(*train.values())
    rankings = collect_and_validate_rankings(jobs.recommend_rewards(spark, data_dir))
    assert_top_k_complete(
        rankings, {user: catalog - basket for user, basket in train.items()}, 10
    )


def test_recommendations_match_brute_force_scoring_of_saved_model(
    spark, awkward, tmp_path
):
    stored_df = jobs.recommend_rewards(spark, awkward, top=3, output_dir=str(tmp_path))
    model = TasteModelRegistry(spark, str(tmp_path / "taste_model")).model()
    train, _ = split_user_rewards_at_cutoff(awkward)
    scores = defaultdict(lambda: defaultdict(float))
    for row in model.users.join(model.rewards, "shelf").collect():
        if row.reward_id not in train[row.user_id]:
            score = row.own_weight * row.share + row.general_weight * row.general_share
            scores[row.user_id][row.reward_id] = max(
                score, scores[row.user_id][row.reward_id]
            )
    expected = [
        (user, rank, reward, user_scores[reward])
        for user, user_scores in scores.items()
        for rank, reward in enumerate(
            sorted(sorted(user_scores), key=user_scores.get, reverse=True)[:3], 1
        )
    ]
    assert_rows_equal(stored_df, expected)
    single_user_df = jobs.recommendations_for_user(spark, str(tmp_path), "ann")
    assert_rows_equal(single_user_df, [row for row in expected if row[0] == "ann"])


def test_failed_retraining_keeps_previous_recommendations(
    spark, awkward, tmp_path, monkeypatch
):
    def retrain(cutoff):
        return jobs.taste_model_retrain(spark, awkward, str(tmp_path), cutoff)

    def fail_after_partial_write(registry, store, recommendations_df):
        store.append("lists", recommendations_df.limit(5))
        raise InterruptedError

    v1_rows = collect_sorted_rows(retrain("2019-08-01").drop("version"))
    user = v1_rows[0][0]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TasteModelRegistry, "store_lists", fail_after_partial_write)
        retrain(jobs.CUTOFF)
    served_df = jobs.recommendations_for_user(spark, str(tmp_path), user)
    assert_rows_equal(served_df, [row for row in v1_rows if row[0] == user])
    v2_rows = [
        (*row, 2) for row in collect_sorted_rows(jobs.recommend_rewards(spark, awkward))
    ]
    for _ in range(2):
        assert_rows_equal(retrain(jobs.CUTOFF), v2_rows)


def get_cold_start_recommendations(spark, data_dir):
    """Return rankings for users with no voucher before the cutoff, asserting each is complete."""
    train, _ = split_user_rewards_at_cutoff(data_dir)
    active_users_sql = (
        f"SELECT DISTINCT user_id FROM http_log WHERE event_time < '{jobs.CUTOFF}'"
    )
    cold_users = {user for (user,) in fetch_sql_rows(data_dir, active_users_sql)} - {
        None,
        *train,
    }
    rankings = collect_and_validate_rankings(
        jobs.first_reward_recommendations(spark, data_dir)
    )
    assert_top_k_complete(
        rankings, dict.fromkeys(cold_users, set().union(*train.values())), 10
    )
    return rankings


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_recommends_ten_rewards_per_cold_start_user(spark, data_dir):
    get_cold_start_recommendations(spark, data_dir)


def test_cold_start_recommendations_beat_popularity_baseline(spark):
    data_dir = get_sample_warehouse_path("sf0.1")
    rankings, (train, test) = get_cold_start_recommendations(
        spark, data_dir
    ), split_user_rewards_at_cutoff(data_dir)
    holder_counts = Counter(reward for rewards in train.values() for reward in rewards)
    top_rewards = set(
        sorted(sorted(holder_counts), key=holder_counts.get, reverse=True)[:10]
    )
    users = rankings.keys() & test.keys()
    hits = sum(bool(test[user] & set(rankings[user])) for user in users)
    assert len(users) >= 200 and hits >= 1.1 * sum(
        bool(test[user] & top_rewards) for user in users
    )


def test_random_walk_matches_sql_without_broadcasting_scores(spark, awkward):
    warehouse = Warehouse(spark, awkward)
    seeds_df = warehouse.read("campaign_reward_mapping").where("campaign_id = 1")
    holdings_df = holdings(warehouse.read("voucher"))
    scores_df = compute_random_walk_scores(
        holdings_df, seeds_df, 0.3, 15, max_broadcast_rewards=0
    )
    assert_matches_sql(scores_df, awkward, RELATED_REWARDS_WALK)


def test_post_cutoff_vouchers_do_not_leak_into_taste_model(spark, awkward, tmp_path):
    train_df = (
        Warehouse(spark, awkward)
        .read("voucher")
        .where("date(issued_at) < '2019-08-26'")
    )
    Warehouse(spark, str(tmp_path)).append("voucher", train_df)
    expected = collect_sorted_rows(jobs.recommend_rewards(spark, awkward))
    assert_rows_equal(jobs.recommend_rewards(spark, str(tmp_path)), expected)


def test_taste_model_beats_popularity_baseline(spark, sample):
    _, test_user_count, _, hits, *_ = collect_sorted_rows(
        jobs.taste_model_backtest(spark, sample)
    )[-1]
    _, baseline_user_count, _, baseline_hits, *_ = fetch_sql_rows(
        sample, POPULAR_REWARDS_BACKTEST
    )[-1]
    _, test = split_user_rewards_at_cutoff(sample)
    rankings = collect_and_validate_rankings(jobs.recommend_rewards(spark, sample))
    assert test_user_count == baseline_user_count
    assert hits == sum(
        bool(rewards & set(rankings[user])) for user, rewards in test.items()
    )
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_audiences_exclude_users_holding_campaign_rewards(spark, data_dir):
    audiences = collect_and_validate_rankings(
        jobs.campaign_target_audience(spark, data_dir, size=4)
    )
    assert_top_k_complete(audiences, get_audience_candidates(data_dir), 4)


@pytest.mark.parametrize(("name", "size"), [("sf0.01", 10), ("sf0.1", 100)])
def test_audience_conversions_beat_random_baseline(spark, name, size):
    sample = get_sample_warehouse_path(name)
    audiences = collect_and_validate_rankings(
        jobs.campaign_target_audience(spark, sample, size=size)
    )
    candidates, (_, test) = get_audience_candidates(
        sample
    ), split_user_rewards_at_cutoff(sample)
    assert_top_k_complete(audiences, candidates, size)
    campaign_rewards = group_by_key(
        fetch_sql_rows(sample, CAMPAIGN_REWARDS_FROM_CLAUSE)
    )
    hits = baseline_hits = 0
    for campaign, users in candidates.items():
        converted_users = {
            user
            for user in users & test.keys()
            if test[user] & campaign_rewards[campaign]
        }
        hits += len(converted_users.intersection(audiences[campaign]))
        baseline_hits += len(converted_users) * len(audiences[campaign]) / len(users)
    assert hits >= 6 * baseline_hits


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_held_out_rating_has_prediction_in_range(spark, data_dir):
    predictions_df = jobs.rating_predictions(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("predicted"), fetch_sql_rows(data_dir, TEST_RATINGS_SQL)
    )
    assert all(1 <= row.predicted <= 5 for row in predictions_df.collect())


def test_predictions_beat_mean_rating_baseline(spark, sample):
    rows = jobs.rating_predictions(spark, sample).collect()
    [(mean,)] = fetch_sql_rows(
        sample, f"{DEDUPLICATED_RATINGS_CTE} SELECT avg(rating) FROM kept WHERE trains"
    )
    model_rmse = (
        statistics.fmean((row.rating - row.predicted) ** 2 for row in rows) ** 0.5
    )
    baseline_rmse = statistics.fmean((row.rating - mean) ** 2 for row in rows) ** 0.5
    assert model_rmse <= 0.85 * baseline_rmse


def test_latest_version_beats_baseline_with_one_vector_per_reward(
    spark, sample, tmp_path
):
    versions_df = jobs.recommender_retrain_and_publish(
        spark, sample, ["2019-09-01"], str(tmp_path)
    )
    (latest,) = versions_df.collect()
    assert (
        latest.train_rows >= 5000 and latest.model_rmse <= 0.95 * latest.baseline_rmse
    )
    rewards_df = (
        ModelRegistry(spark, str(tmp_path / "recommender")).current_model().rewards
    )
    assert rewards_df.count() == rewards_df.select("reward_id").distinct().count()


def test_training_does_not_shuffle_ratings_every_iteration(spark, tmp_path):
    columns = "string(id % 3000) AS user_id", "id DIV 3000 AS reward_id"
    ratings_df = materialize(
        spark.range(60_000).selectExpr(*columns, "pmod(hash(id), 5) + 1 AS rating")
    )
    store = Warehouse(spark, str(tmp_path))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert (
            measure_shuffle_bytes(spark, lambda: RatingModel.train(ratings_df, store))
            < 100 * 60_000
        )
    assert RatingModel.load(store).users.count() == 3000


def test_registry_records_metrics_for_each_version(spark, awkward):
    cutoffs = ["2019-01-01", "2019-08-01"]
    metrics_sql = """
        WITH training AS (
            FROM reward_rating WHERE rated_at < '{cutoff}'
            QUALIFY row_number() OVER (
                PARTITION BY user_id, reward_id ORDER BY rated_at DESC, rating DESC) = 1
        ), test AS (
            SELECT rating - (SELECT avg(rating) FROM training) AS miss
            FROM reward_rating WHERE rated_at >= '2019-08-01'
        )
        SELECT {version}, DATE '{cutoff}', count(*), count(DISTINCT user_id),
               count(DISTINCT reward_id), (SELECT count(*) FROM test),
               (SELECT sqrt(avg(miss * miss)) FROM test), {version} = 2
        FROM training"""
    versions_df = jobs.recommender_retrain_and_publish(spark, awkward, cutoffs)
    expected = [
        fetch_sql_rows(awkward, metrics_sql.format(version=version, cutoff=cutoff))[0]
        for version, cutoff in enumerate(cutoffs, 1)
    ]
    assert_rows_equal(versions_df.drop("model_rmse"), expected)
    assert_rows_equal(
        versions_df.selectExpr("version", "model_rmse IS NULL"), [(1, True), (2, False)]
    )


def test_failed_retraining_keeps_previous_model(spark, awkward, tmp_path):
    def open_registry():
        return ModelRegistry(spark, str(tmp_path / "recommender"))

    ratings_df = Warehouse(spark, awkward).read("reward_rating")
    july, august = date(2019, 7, 1), date(2019, 8, 1)
    open_registry().retrain(ratings_df, [july], ratings_df)
    initial_model_files = open_registry().current_model().users.inputFiles()
    with pytest.raises(Exception, match="stopped for the test"):
        open_registry().retrain(ratings_df, [july, august], inject_failure(ratings_df))
    assert open_registry().current_model().users.inputFiles() == initial_model_files

    open_registry().retrain(ratings_df, [july, august], ratings_df)
    open_registry().retrain(inject_failure(ratings_df), [july, august], ratings_df)
    versions_df = open_registry().versions().select("cutoff", "is_current")
    assert_rows_equal(versions_df, [(july, False), (august, True)])
    top_rated_df = jobs.top_rated_for_user(spark, str(tmp_path), "a")
    recommended = {row.reward_id for row in top_rated_df.collect()}
    train_rows = ratings_df.where(
        "user_id = 'a' AND date(rated_at) < '2019-08-01'"
    ).collect()
    assert len(recommended) == 10 and recommended.isdisjoint(
        row.reward_id for row in train_rows
    )


def test_lookalikes_have_exact_similarity_and_high_recall(spark, data_dir):
    baskets = group_by_key(fetch_sql_rows(data_dir, USER_REWARDS_SQL))
    baskets = {user: rewards for user, rewards in baskets.items() if len(rewards) >= 3}
    similar_pairs = {
        (user, lookalike, len(left & right), len(left & right) / len(left | right))
        for user, left in baskets.items()
        for lookalike, right in baskets.items()
        if lookalike != user and 2 * len(left & right) >= len(left | right)
    }
    actual = collect_sorted_rows(jobs.approx_lookalike_users(spark, data_dir))
    assert set(actual) <= similar_pairs
    assert (
        len(actual)
        == len({row[0] for row in actual})
        >= 0.9 * len({row[0] for row in similar_pairs})
    )


def find_users_with_lookalikes(baskets):
    """Return the users whose Jaccard similarity to another user is at least 0.5.

    Compares all pairs by multiplying the user-reward matrix by its transpose.
    """
    users = list(baskets)
    rewards = sorted(set().union(*baskets.values()))
    matrix = np.zeros((len(users), len(rewards)), np.float32)
    for row, user in zip(matrix, users, strict=True):
        row[np.searchsorted(rewards, list(baskets[user]))] = 1
    sizes = matrix.sum(axis=1)
    match_counts = [
        (3 * chunk @ matrix.T >= chunk.sum(axis=1, keepdims=True) + sizes).sum(axis=1)
        - 1
        for chunk in np.array_split(matrix, 20)
    ]
    return {
        user
        for user, count in zip(users, np.concatenate(match_counts), strict=True)
        if count
    }


def assert_high_lookalike_recall(spark, baskets):
    """Assert at least 90% recall, both overall and for users with more than seven rewards."""
    pairs = [(user, reward) for user, rewards in baskets.items() for reward in rewards]
    lookalikes_df = find_lookalike_users(
        create_df(spark, pairs, "user_id string, reward_id bigint"), min_rewards=3
    )
    matched = {row.user_id for row in lookalikes_df.collect()}
    expected = find_users_with_lookalikes(baskets)
    assert matched <= expected
    for users in (expected, {user for user in expected if len(baskets[user]) > 7}):
        assert len(users & matched) >= 0.9 * len(users) > 0


@pytest.mark.parametrize(("catalog", "shared"), [(30, 12), (30, 8), (80, 8), (300, 8)])
def test_high_recall_for_large_baskets_among_many_small_ones(spark, catalog, shared):
    rng = Random(catalog)
    baskets = {f"small {n}": set(rng.sample(range(catalog), 4)) for n in range(10_000)}
    for n in range(1500):
        rewards = rng.sample(range(catalog), 24 - shared)
        baskets[f"one {n}"], baskets[f"other {n}"] = set(rewards[:12]), set(
            rewards[-12:]
        )
    assert_high_lookalike_recall(spark, baskets)


def test_high_recall_for_large_baskets_in_larger_sample(spark):
    baskets = group_by_key(
        fetch_sql_rows(get_sample_warehouse_path("sf0.1"), USER_REWARDS_SQL)
    )
    assert_high_lookalike_recall(
        spark, {user: basket for user, basket in baskets.items() if len(basket) >= 3}
    )


def assert_full_lookalike_recall(spark, baskets):
    pairs = [(user, reward) for user, rewards in baskets.items() for reward in rewards]
    holdings_df = create_df(spark, pairs, "user_id string, reward_id bigint")
    matches = find_lookalike_users(holdings_df, min_rewards=3).collect()
    assert (
        len(find_users_with_lookalikes(baskets) ^ {row.user_id for row in matches}) == 0
    )
    for user, lookalike, shared_count, similarity in matches:
        left, right = baskets[user], baskets[lookalike]
        assert user != lookalike and shared_count == len(left & right)
        assert similarity == shared_count / len(left | right) >= 0.5


def test_full_recall_among_many_equally_large_baskets(spark):
    rng = Random(1)
    baskets = {f"crowd {n}": set(rng.sample(range(100), 30)) for n in range(8000)}
    for n in range(1000):
        rewards = rng.sample(range(100), 40)
        baskets[f"one {n}"], baskets[f"other {n}"] = set(rewards[:30]), set(
            rewards[-30:]
        )
    assert_full_lookalike_recall(spark, baskets)


def test_full_recall_for_non_neighbouring_baskets_of_any_size(spark, monkeypatch):
    monkeypatch.setattr("stampcard.recommend.lookalikes.ORDERS", 1)
    monkeypatch.setattr("stampcard.recommend.lookalikes.HEAVY_KEY_ROWS", 20)
    rng, baskets = Random(2), {}
    for n in range(600):
        shared_count = rng.randint(3, 40)
        rewards = rng.sample(range(-150, 150), 2 * shared_count + n % 2)
        offset = rng.randint(0, shared_count)
        baskets[f"one {n}"], baskets[f"other {n}"] = set(
            rewards[: offset + shared_count]
        ), {*rewards[offset:]}
    assert_full_lookalike_recall(spark, baskets)


def test_neighbour_search_scales_partitions_and_drops_dissimilar_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr("stampcard.operators.skew.ROWS_PER_TASK", 25 * ORDERS)
    baskets = [
        (f"user {n:03}", [0, *range(10 * n + 1, 10 * n + 10)]) for n in range(499)
    ]
    baskets.append(("partner", list(range(9))))
    pairs_df = _find_neighbour_candidates(
        spark.createDataFrame(baskets, "user_id string, rewards array<bigint>")
    )
    candidates = collect_sorted_rows(pairs_df)
    assert ("partner", "user 000") in candidates and len(candidates) < 10
    assert pairs_df.rdd.getNumPartitions() == 20


def test_identical_baskets_are_matched_without_pairwise_comparison(spark):
    identical_baskets_df = spark.range(5000).selectExpr(
        "string(id)", "explode(sequence(1L, 9L))"
    )
    outlier_df = create_df(
        spark, [("loner", n) for n in (1, 20, 21)], "user_id string, reward_id bigint"
    )
    lookalikes_df = find_lookalike_users(
        outlier_df.union(identical_baskets_df), min_rewards=3
    )
    assert_rows_equal(
        lookalikes_df.groupBy("shared_rewards", "similarity").count(), [(9, 1.0, 5000)]
    )


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_user_with_a_session_gets_a_segment(spark, data_dir):
    segments_df = jobs.user_behaviour_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_rows_equal(
        segments_df.drop("segment"), fetch_sql_rows(data_dir, USER_BEHAVIOUR_SQL)
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, sample, tmp_path
):
    segments_df = jobs.user_behaviour_segments(spark, sample, output_dir=str(tmp_path))
    users_pdf = segments_df.toPandas()
    log_features = np.log(users_pdf.sessions), np.log(
        users_pdf.requests / users_pdf.sessions
    )
    features = np.column_stack(
        [*log_features, users_pdf.view_share, users_pdf.issue_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert ((features - centroids[users_pdf.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()

    saved_model = PipelineModel.load(str(tmp_path / "segment_model"))
    assert_rows_equal(
        assign_segments(segments_df.drop("segment"), saved_model),
        collect_sorted_rows(segments_df),
    )
