"""Recommendation jobs that run against the warehouse in ``data_dir``.

Models and output tables are written to ``output_dir``, or to a scratch directory if none is given.
A ``cutoff`` is a UTC date: models are trained only on data before it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampcard.functions.times import utc_literal
from stampcard.operators.sessions import filter_sessionizable
from stampcard.recommend import (
    backtest,
    bundles,
    lookalikes,
    segments,
    similarity,
    walk,
)
from stampcard.recommend.holdings import holdings
from stampcard.recommend.ratings import RatingModel, get_latest_ratings
from stampcard.recommend.registry import ModelRegistry
from stampcard.recommend.taste_versions import TasteModelRegistry
from stampcard.recommend.tastes import TasteModel
from stampcard.sources.scratch import materialize
from stampcard.sources.warehouse import Warehouse, read_tables

CUTOFF = "2019-08-26"


def _read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings(Warehouse(spark, data_dir).read("voucher"))


def _open_taste_registry(
    spark: SparkSession, output_dir: str | None
) -> TasteModelRegistry:
    return TasteModelRegistry(
        spark, Warehouse.for_output(spark, output_dir).folder("taste_model")
    )


def _write_ranked_lists(
    output: Warehouse, name: str, ranked_lists: DataFrame, lookup_key: str
) -> DataFrame:
    """Write ranked lists sorted by ``lookup_key`` so that lookups can skip most of each file."""
    return output.replace(name, ranked_lists.sortWithinPartitions(lookup_key, "place"))


def reward_similarity_topk(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Find the most similar rewards for each reward, ranked by the number of shared users."""
    return similarity.find_similar_rewards(_read_holdings(spark, data_dir), top)


def item_based_recommendations(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 20,
    top: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Write recommendations for each user based on co-occurrence with the rewards they hold."""
    recommendations = similarity.recommend_by_neighbours(
        _read_holdings(spark, data_dir), neighbours, top
    )
    output = Warehouse.for_output(spark, output_dir)
    return _write_ranked_lists(
        output, "item_based_recommendations", recommendations, "user_id"
    )


def approx_lookalike_users(
    spark: SparkSession, data_dir: str, min_rewards: int = 3
) -> DataFrame:
    """Match each user to another user who holds a similar set of rewards."""
    return lookalikes.find_lookalike_users(_read_holdings(spark, data_dir), min_rewards)


def related_rewards_walk(
    spark: SparkSession,
    data_dir: str,
    campaign_id: int = 1,
    restart: float = 0.3,
    steps: int = 15,
) -> DataFrame:
    """Score rewards with a user-reward random walk that restarts at one campaign's rewards."""
    mapping = Warehouse(spark, data_dir).read("campaign_reward_mapping")
    seed_rewards = mapping.filter(F.col("campaign_id") == campaign_id)
    return walk.compute_random_walk_scores(
        _read_holdings(spark, data_dir), seed_rewards, restart, steps
    )


def reward_bundle_rules(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.01,
    min_users: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules between rewards to identify bundles to offer."""
    return bundles.mine_association_rules(
        _read_holdings(spark, data_dir), min_share, min_users, min_confidence
    )


def popular_rewards_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    lengths: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Backtest the baseline of recommending the most popular rewards."""
    return backtest.backtest_popularity_baseline(
        Warehouse(spark, data_dir).read("voucher"), cutoff, lengths
    )


def recommend_rewards(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    top: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the taste model on vouchers and publish new reward recommendations for each user."""
    registry = _open_taste_registry(spark, output_dir)
    registry.publish(Warehouse(spark, data_dir).read("voucher"), cutoff, top)
    return registry.lists().drop("version")


def taste_model_retrain(
    spark: SparkSession, data_dir: str, output_dir: str, cutoff: str, top: int = 10
) -> DataFrame:
    """Add newer vouchers to the taste model's training data, retrain and publish recommendations.

    Lookups return the previous version until the run completes. A completed cutoff is skipped.
    """
    registry = _open_taste_registry(spark, output_dir)
    registry.retrain(
        Warehouse(spark, data_dir).read("voucher"), date.fromisoformat(cutoff), top
    )
    return registry.lists()


def first_reward_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    top: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Write cold-start recommendations for users with no rewards, based on their campaign views."""
    log, vouchers, mapping = read_tables(
        spark, data_dir, "http_log", "voucher", "campaign_reward_mapping"
    )
    output = Warehouse.for_output(spark, output_dir)
    model = TasteModel.train(
        vouchers, cutoff, Warehouse(spark, output.folder("newcomer_model"))
    )
    requests_before_cutoff = filter_sessionizable(log).filter(
        F.col("event_time") < utc_literal(cutoff)
    )
    recommendations = model.recommend_to_newcomers(requests_before_cutoff, mapping, top)
    return _write_ranked_lists(
        output, "first_reward_recommendations", recommendations, "user_id"
    )


def taste_model_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    lengths: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Backtest ``recommend_rewards`` before rollout, using the popularity baseline's metrics."""
    recommendations = recommend_rewards(spark, data_dir, cutoff, top=max(lengths))
    vouchers = Warehouse(spark, data_dir).read("voucher")
    return backtest.backtest_recommendations(recommendations, vouchers, cutoff, lengths)


def recommendations_for_user(
    spark: SparkSession, output_dir: str, user_id: str, table: str | None = None
) -> DataFrame:
    """Look up a user's recommendations from the current taste model, or from ``table`` if given.

    ``table`` can be ``item_based_recommendations`` or ``first_reward_recommendations``.
    """
    if table:
        recommendations = Warehouse(spark, output_dir).read(table)
    else:
        recommendations = (
            _open_taste_registry(spark, output_dir).lists().drop("version")
        )
    return recommendations.filter(F.col("user_id") == user_id).orderBy("place")


def campaign_target_audience(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    size: int = 100,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each campaign's audience: the users most likely to claim their first reward from it."""
    vouchers, mapping = read_tables(
        spark, data_dir, "voucher", "campaign_reward_mapping"
    )
    output = Warehouse.for_output(spark, output_dir)
    model = TasteModel.train(
        vouchers, cutoff, Warehouse(spark, output.folder("audience_model"))
    )
    return _write_ranked_lists(
        output, "campaign_audiences", model.audiences(mapping, size), "campaign_id"
    )


def rating_predictions(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on ratings before the cutoff, then predict the held-out ratings."""
    ratings = materialize(
        get_latest_ratings(Warehouse(spark, data_dir).read("reward_rating"))
    )
    is_training = F.col("rated_at") < utc_literal(cutoff)
    model_store = Warehouse(
        spark, Warehouse.for_output(spark, output_dir).folder("rating_model")
    )
    RatingModel.train(ratings.filter(is_training), model_store)
    return RatingModel.load(model_store).predict(
        ratings.filter(~is_training).drop("rated_at")
    )


def recommender_retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("2019-07-01", "2019-08-01", "2019-09-01"),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and publish one rating model version per cutoff, and return the registered versions.

    New versions are evaluated on ratings on or after the latest cutoff. Completed ones are skipped.
    """
    ratings = Warehouse(spark, data_dir).read("reward_rating")
    cutoff_dates = [date.fromisoformat(cutoff) for cutoff in cutoffs]
    test_ratings = ratings.filter(F.col("rated_at") >= utc_literal(max(cutoff_dates)))
    registry = ModelRegistry(
        spark, Warehouse.for_output(spark, output_dir).folder("recommender")
    )
    registry.retrain(ratings, cutoff_dates, test_ratings)
    return registry.versions()


def top_rated_for_user(
    spark: SparkSession, output_dir: str, user_id: str, top: int = 10
) -> DataFrame:
    """Return a user's top unrated rewards, ranked by the latest published model's predictions."""
    registry = ModelRegistry(spark, Warehouse(spark, output_dir).folder("recommender"))
    return registry.current_model().recommend(
        user_id, registry.training_data.read(), top
    )


def user_behaviour_segments(
    spark: SparkSession, data_dir: str, count: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Segment users by visit frequency and activity, and save the model."""
    behaviour = materialize(
        segments.aggregate_user_behaviour(Warehouse(spark, data_dir).read("http_log"))
    )
    if behaviour.isEmpty():
        return behaviour.withColumn("segment", F.lit(0))
    model = segments.fit_segments(behaviour, count)
    model.write().overwrite().save(
        Warehouse.for_output(spark, output_dir).folder("segment_model")
    )
    return segments.assign_segments(behaviour, model)
