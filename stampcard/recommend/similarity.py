"""Item-based collaborative filtering using reward co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.operators.cooccurrence import find_top_partners
from stampcard.operators.ranking import top_k
from stampcard.operators.skew import repartition_for_fanout
from stampcard.sources.scratch import materialize


def _materialize_user_items(holdings: DataFrame) -> DataFrame:
    return materialize(holdings.selectExpr("user_id", "reward_id AS item"))


def find_similar_rewards(holdings: DataFrame, k: int) -> DataFrame:
    """Return each reward's top ``k`` neighbours by shared holders, with their cosine similarity."""
    return find_top_partners(_materialize_user_items(holdings), k).selectExpr(
        "item AS reward_id",
        "place",
        "partner AS similar_reward_id",
        "shared_users",
        "shared_users / sqrt(double(holders) * partner_holders) AS cosine",
    )


def recommend_by_neighbours(
    holdings: DataFrame, num_neighbours: int, k: int
) -> DataFrame:
    """Recommend to each user the ``k`` unheld rewards most similar to those they hold.

    Each held reward adds its co-occurrence counts to the scores of its ``num_neighbours`` nearest
    neighbours.
    """
    user_items = _materialize_user_items(holdings)
    neighbours = materialize(
        find_top_partners(user_items, num_neighbours).select(
            "item", "partner", "shared_users"
        )
    )
    # Pair each reward with itself using a null count, to flag held rewards without an anti-join.
    item_pairs = neighbours.unionByName(
        neighbours.selectExpr("item", "item AS partner").distinct(),
        allowMissingColumns=True,
    )
    candidates = (
        repartition_for_fanout(user_items, "user_id")
        .join(item_pairs, "item")
        .groupBy("user_id", F.col("partner").alias("reward_id"))
        .agg(
            F.sum("shared_users").alias("score"),
            F.expr("bool_or(shared_users IS NULL) AS held"),
        )
        .filter("NOT held")
    )
    top_candidates = top_k(candidates, k, ["user_id"], [F.desc("score"), "reward_id"])
    return top_candidates.select("user_id", "place", "reward_id", "score")
