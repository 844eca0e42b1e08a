"""Backtest recommendations made at a cutoff against the vouchers issued after it.

Test users hold a reward before the cutoff and get a new one after it. A hit is a new reward that
appears in the user's top ``k`` recommendations.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stampcard.operators.ranking import rank_all
from stampcard.recommend.holdings import HOLDING_KEYS, label_training_vouchers


def _label_holdings_by_cutoff(vouchers: DataFrame, cutoff: str | date) -> DataFrame:
    """Return distinct user-reward pairs, flagged as ``held`` if issued before the cutoff."""
    labelled_vouchers = label_training_vouchers(vouchers, cutoff)
    return labelled_vouchers.groupBy(*HOLDING_KEYS).agg(
        F.bool_or("is_training").alias("held")
    )


def _compute_hit_metrics(
    ranked_holdings: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute hit rate and recall, with one row per ``k``.

    Expects the output of ``_label_holdings_by_cutoff`` with the recommendation rank in ``place``.
    """
    k_values = sorted(set(k_values))
    metrics = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("test_users"),
            F.expr(f"coalesce(sum(hits_{k}), 0) AS hits"),
            F.expr(f"count_if(hits_{k} > 0) AS users_hit"),
            F.expr(f"avg(int(hits_{k} > 0)) AS hit_rate"),
            F.expr(f"avg(hits_{k} / new_rewards) AS mean_recall"),
        )
        for k in k_values
    ]
    return (
        ranked_holdings.groupBy("user_id")
        .agg(
            F.bool_or("held").alias("holds_any"),
            F.expr("count_if(NOT held) AS new_rewards"),
            *[
                F.expr(f"count_if(NOT held AND place <= {k}) AS hits_{k}")
                for k in k_values
            ],
        )
        .filter("holds_any AND new_rewards > 0")
        .agg(F.array(*metrics).alias("figures"))
        .select(F.inline("figures"))
    )


def backtest_recommendations(
    recommendations: DataFrame,
    vouchers: DataFrame,
    cutoff: str | date,
    k_values: Sequence[int],
) -> DataFrame:
    """Compute hit rate and recall for any model's ``user_id``, ``place``, ``reward_id`` rows."""
    return _compute_hit_metrics(
        _label_holdings_by_cutoff(vouchers, cutoff).join(
            recommendations, list(HOLDING_KEYS), "left"
        ),
        k_values,
    )


def backtest_popularity_baseline(
    vouchers: DataFrame, cutoff: str | date, k_values: Sequence[int]
) -> DataFrame:
    """Compute baseline hit rate and recall for recommending the most popular rewards not yet held.

    Per-user lists are never materialized. A reward's rank for a user is its global rank minus the
    number of higher-ranked rewards the user already holds.
    """
    labelled_holdings = _label_holdings_by_cutoff(vouchers, cutoff)
    popularity = labelled_holdings.filter("held").groupBy("held", "reward_id").count()
    global_ranks = rank_all(popularity, ["held"], [F.desc("count"), "reward_id"])
    running_held_count = F.count_if("held").over(
        Window.partitionBy("user_id").orderBy("rank")
    )
    ranked_holdings = labelled_holdings.join(
        global_ranks.select("reward_id", "rank"), "reward_id", "left"
    )
    return _compute_hit_metrics(
        ranked_holdings.withColumn("place", F.col("rank") - running_held_count),
        k_values,
    )
