"""Score proximity to a set of rewards using a random walk with restart on the user-reward graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.sources.scratch import cached, materialize

# Each score takes 16 bytes, so scores are broadcast for up to this many rewards.
MAX_BROADCAST_REWARDS = 1_000_000
STEPS_PER_PASS = 5


def compute_random_walk_scores(
    holdings: DataFrame,
    start_rewards: DataFrame,
    restart_prob: float,
    num_steps: int,
    max_broadcast_rewards: int = MAX_BROADCAST_REWARDS,
) -> DataFrame:
    """Score each held reward by the probability that a walk of ``num_steps`` steps ends on it.

    The walk begins at one of the held ``start_rewards``. At each step it restarts with probability
    ``restart_prob``. Otherwise it moves to a holder of the current reward, then to one of that
    holder's rewards. The result is empty if no start reward is held.

    Holdings are partitioned by user once. Each step then shuffles only partial sums per reward, as
    long as the scores are small enough to broadcast.
    """
    start_flags = (
        start_rewards.select("reward_id").distinct().withColumn("is_start", F.lit(True))
    )
    rewards = materialize(
        holdings.groupBy("reward_id")
        .agg(F.count("*").alias("holders"))
        .join(start_flags, "reward_id", "left")
        .fillna(False, "is_start")
    )
    reward_count, start_count = rewards.agg(
        F.count("*"), F.count_if("is_start")
    ).first()
    initial_score = F.when(F.col("is_start"), 1 / max(start_count, 1)).otherwise(0.0)
    scores = rewards.select("reward_id", "is_start", initial_score.alias("score"))
    if not start_count:
        return scores.limit(0)

    join_hint = "broadcast" if reward_count <= max_broadcast_rewards else "merge"
    contribution = F.avg(F.col("score") / F.col("holders")).over(
        Window.partitionBy("user_id")
    )
    new_score = (
        (1 - restart_prob) * F.sum("passed_on") + restart_prob * initial_score
    ).alias("score")
    by_user = holdings.join(rewards, "reward_id").repartition("user_id")
    with cached(by_user.sortWithinPartitions("user_id")) as edges:
        for step in range(1, num_steps + 1):
            scores = (
                edges.join(
                    scores.select("reward_id", "score").hint(join_hint), "reward_id"
                )
                .withColumn("passed_on", contribution)
                .groupBy("reward_id", "is_start")
                .agg(new_score)
            )
            if step % STEPS_PER_PASS == 0 or step == num_steps:
                scores = materialize(scores)
    return scores
