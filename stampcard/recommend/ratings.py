"""Rating prediction from a global mean, reward and user biases, and latent factors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampcard.concurrency import run_concurrently
from stampcard.operators.ranking import max_row_per_group
from stampcard.operators.skew import estimate_num_partitions
from stampcard.sources.scratch import materialize, measured
from stampcard.sources.warehouse import Warehouse, create_literal_df

LOWEST_RATING, HIGHEST_RATING = 1, 5

# Shrink each bias towards zero as if there were this many additional average ratings.
BIAS_DAMPING = 3

NUM_FACTORS = 8
NUM_ITERATIONS = 5
REGULARIZATION = 0.12


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and reward, breaking ties by highest rating."""
    return max_row_per_group(ratings, ["user_id", "reward_id"], ["rated_at", "rating"])


def _solve_least_squares(fixed: Column, target: Column) -> Column:
    """Return an aggregate that fits a ridge regression of ``target`` on the ``fixed`` factors.

    The normal equations are plain sums, so popular rewards benefit from partial aggregation.
    """
    rows, columns = np.triu_indices(NUM_FACTORS)

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array, counts: pa.Array) -> pa.Array:
        sums = sums.flatten().to_numpy().reshape(len(counts), -1)
        gram = np.empty((len(counts), NUM_FACTORS, NUM_FACTORS))
        gram[:, rows, columns] = gram[:, columns, rows] = sums[:, NUM_FACTORS:]
        gram += REGULARIZATION * counts.to_numpy()[:, None, None] * np.eye(NUM_FACTORS)
        factors = np.linalg.solve(gram, sums[:, :NUM_FACTORS, None]).ravel()
        return pa.FixedSizeListArray.from_arrays(factors, NUM_FACTORS).cast(
            pa.list_(pa.float64())
        )

    moments = [F.sum(fixed[i] * target) for i in range(NUM_FACTORS)]
    moments += [
        F.sum(fixed[int(i)] * fixed[int(j)]) for i, j in zip(rows, columns, strict=True)
    ]
    return solve(F.array(*moments), F.count("*"))


def _factorize(
    residuals: DataFrame, rewards: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and reward ``factors`` with alternating least squares (ALS).

    A set of normal equations is much larger than a rating. Ratings are therefore partitioned by
    user once, so the per-user equations are summed locally and never shuffled.
    """
    factors_agg = _solve_least_squares(F.col("factors"), F.col("rating")).alias(
        "factors"
    )
    initial_factors = [
        F.xxhash64("reward_id", F.lit(i)) / 2.0**64 for i in range(NUM_FACTORS)
    ]
    rewards = rewards.select("reward_id", F.array(*initial_factors).alias("factors"))
    with measured(
        residuals.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")
    ) as by_user:
        for _ in range(NUM_ITERATIONS):
            # Spark skips this repartition unless the reward factors are too large to broadcast.
            joined = by_user.join(rewards, "reward_id").repartition(
                num_partitions, "user_id"
            )
            users = materialize(joined.groupBy("user_id").agg(factors_agg))
            rewards = materialize(
                by_user.join(users, "user_id").groupBy("reward_id").agg(factors_agg)
            )
    return users, rewards


def _remove_bias(ratings: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the ``bias`` (damped mean rating) per ``key`` and the residual ratings."""
    bias = F.sum("rating") / (F.count("*") + BIAS_DAMPING)
    biases = materialize(ratings.groupBy(key).agg(bias.alias("bias")))
    residuals = ratings.join(biases, key).withColumn(
        "rating", F.col("rating") - F.col("bias")
    )
    return biases, residuals.drop("bias")


@dataclass(frozen=True)
class RatingModel:
    """Matrix factorization model with a global mean and per-user and per-reward biases."""

    mean: float
    users: DataFrame
    rewards: DataFrame

    @classmethod
    def train(cls, ratings: DataFrame, store: Warehouse) -> "RatingModel":
        """Fit on materialized ``ratings``, save to ``store``, and return the saved model."""
        spark = store.spark
        count, mean = ratings.agg(F.count("*"), F.avg("rating")).first()
        mean = mean if count else (LOWEST_RATING + HIGHEST_RATING) / 2
        ratings = ratings.select(
            "user_id", "reward_id", (F.col("rating") - mean).alias("rating")
        )
        reward_biases, ratings = _remove_bias(ratings, "reward_id")
        user_biases, ratings = _remove_bias(ratings, "user_id")
        num_partitions = estimate_num_partitions(
            count, at_least=spark.sparkContext.defaultParallelism
        )
        users, rewards = _factorize(ratings, reward_biases, num_partitions)
        users = user_biases.join(users, "user_id").toDF(
            "user_id", "user_bias", "user_factors"
        )
        rewards = reward_biases.join(rewards, "reward_id").toDF(
            "reward_id", "reward_bias", "reward_factors"
        )
        write_jobs = {
            "users": lambda: store.replace("users", users),
            "rewards": lambda: store.replace("rewards", rewards),
            "mean": lambda: store.replace(
                "mean", create_literal_df(spark, [(mean,)], "mean double")
            ),
        }
        saved_tables = run_concurrently(spark, write_jobs)
        return cls(mean, saved_tables["users"], saved_tables["rewards"])

    @classmethod
    def load(cls, store: Warehouse) -> "RatingModel":
        return cls(
            store.read("mean").first()["mean"],
            store.read("users"),
            store.read("rewards"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to user-reward pairs, and flag unseen users or rewards as ``is_cold``.

        Missing biases and factors of a cold-start pair count as zero, so predictions are never null.
        """
        dot_product = " + ".join(
            f"user_factors[{i}] * reward_factors[{i}]" for i in range(NUM_FACTORS)
        )
        terms = (
            F.expr(f"coalesce({term}, 0)")
            for term in ("user_bias", "reward_bias", dot_product)
        )
        estimate = sum(terms, F.lit(self.mean))
        return (
            pairs.join(self.rewards, "reward_id", "left")
            .join(self.users, "user_id", "left")
            .select(
                *pairs.columns,
                F.expr("user_bias IS NULL OR reward_bias IS NULL AS is_cold"),
                F.least(
                    F.greatest(estimate, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
                ).alias("predicted"),
            )
        )

    def recommend(self, user_id: str, ratings: DataFrame, k: int) -> DataFrame:
        """Return a user's top ``k`` predicted rewards, excluding those they have in ``ratings``."""
        user_ratings = ratings.filter(F.col("user_id") == user_id)
        unrated = self.rewards.join(user_ratings, "reward_id", "left_anti")
        predictions = self.predict(
            unrated.select(F.lit(user_id).alias("user_id"), "reward_id")
        )
        return predictions.orderBy(F.desc("predicted"), "reward_id").limit(k)
