"""Absorption probabilities for an absorbing Markov chain.

Each iteration has two phases. State elimination bypasses states with a low out-degree, which
shortens long, sparse paths by a constant factor. Value iteration then propagates probabilities for
a few steps, which converges on the well-connected remainder. The number of iterations is therefore
logarithmic in the length of the longest path.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.sources.scratch import materialize

TOLERANCE = 1e-11
STEPS_PER_PASS = 4
LOW_OUT_DEGREE = 3


def _compute_transition_probabilities(transitions: DataFrame, seed: int) -> DataFrame:
    """Return each transition's probability (``share``) and a ``bypass`` flag for its source state.

    A state with several successors is bypassed only if its seeded hash is lower than all of theirs,
    so that eliminating adjacent states does not multiply their transitions.
    """
    successor_hash = F.when(
        F.isnotnull("next_state"), F.xxhash64("next_state", F.lit(seed))
    )
    has_min_hash = F.xxhash64("state", F.lit(seed)) < F.min(successor_hash)
    bypass = (F.count(successor_hash) <= 1) | (
        (F.count(successor_hash) <= LOW_OUT_DEGREE) & has_min_hash
    )
    states = transitions.groupBy("state").agg(
        F.sum("moves").alias("total"), bypass.alias("bypass")
    )
    return materialize(
        transitions.join(states, "state").selectExpr(
            "state", "next_state", "success", "moves / total AS share", "bypass"
        )
    )


def _eliminate_states(transition_probs: DataFrame) -> DataFrame:
    """Redirect transitions into bypassed states to their successors, preserving the outcomes."""
    bypassed = transition_probs.filter("bypass").selectExpr(
        "state AS next_state", "struct(*) AS beyond"
    )
    return (
        transition_probs.join(bypassed, "next_state", "left")
        .selectExpr(
            "state",
            "IF(beyond IS NULL, next_state, beyond.next_state) AS next_state",
            "coalesce(beyond.success, success) AS success",
            "share * coalesce(beyond.share, 1) AS moves",
        )
        .filter("next_state IS DISTINCT FROM state AND moves > 0")
        .groupBy("state", "next_state", "success")
        .agg(F.sum("moves").alias("moves"))
    )


def _propagate_probabilities(
    state_probs: DataFrame, transition_probs: DataFrame
) -> DataFrame:
    return (
        transition_probs.join(
            state_probs.withColumnRenamed("state", "next_state"), "next_state", "left"
        )
        .groupBy("state")
        .agg(
            F.expr("sum(share * coalesce(chance, IF(success, 1D, 0D))) AS chance"),
            F.expr("sum(share * coalesce(under_way, 0D)) AS under_way"),
        )
    )


def compute_success_probability(transitions: DataFrame) -> DataFrame:
    """Return the probability (``chance``) that a random walk from each ``state`` ends in success.

    ``transitions`` is a materialized table of ``state``, ``next_state``, ``success`` and ``moves``,
    the observed transition count. A null ``next_state`` marks absorption, with ``success`` as the
    outcome. Absorption must be reachable from every state. The error is bounded by the unabsorbed
    probability mass (``under_way``), which is reduced to within ``TOLERANCE``.
    """
    state_probs = transitions.selectExpr(
        "state", "0D AS chance", "1D AS under_way"
    ).distinct()
    for seed in count():
        transition_probs = _compute_transition_probabilities(transitions, seed)
        for _ in range(STEPS_PER_PASS):
            state_probs = _propagate_probabilities(state_probs, transition_probs)
        state_probs = materialize(state_probs)
        if state_probs.filter(F.col("under_way") > TOLERANCE).isEmpty():
            return state_probs.select(
                "state", F.least("chance", F.lit(1.0)).alias("chance")
            )
        transitions = _eliminate_states(transition_probs)
