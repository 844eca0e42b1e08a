"""An unsupervised mixture model of user preferences, trained on vouchers.

Users are assumed to draw each reward from a category (the ``shelf`` column): either one they have
shown a preference for, or the general category of all rewards. Within a category, a reward's
probability is its share of the holdings. The fewer rewards a user holds, the more weight the
general category gets (a Dirichlet prior).

The ranking within a category is the same for everyone. Only the top of each ranking is therefore
scored, and users are never scored against the whole catalog or against all campaigns.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.concurrency import run_concurrently
from stampcard.functions.requests import viewed_campaign_id
from stampcard.functions.times import DAY, seconds_between, utc_literal
from stampcard.operators.ranking import max_row_per_group, rank_all, top_k
from stampcard.operators.skew import get_shuffle_partitions, repartition_for_fanout
from stampcard.plans.requests import deduplicate_mapping
from stampcard.plans.vouchers import deduplicate_vouchers
from stampcard.recommend.holdings import HOLDING_KEYS, label_training_vouchers
from stampcard.sources.scratch import materialize
from stampcard.sources.warehouse import Warehouse

GENERAL_CATEGORY = "general"

# Prior pseudo-count: the general category has the weight of this many of a user's own rewards.
PRIOR_REWARDS = 3

# Half-life of a voucher's contribution to a user's activity score.
ACTIVITY_HALF_LIFE = 14 * DAY


def _assign_reward_categories(vouchers: DataFrame) -> DataFrame:
    """Set each reward's ``shelf`` to the most frequent non-null category of its vouchers, if any."""
    category_counts = vouchers.groupBy("reward_id", "reward_category").agg(
        F.count("reward_category").alias("vouchers")
    )
    return max_row_per_group(
        category_counts, ["reward_id"], ["vouchers", "reward_category"]
    ).selectExpr("reward_id", "concat_ws(':', 'category', reward_category) AS shelf")


def _with_general_category(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(GENERAL_CATEGORY)))
    )


def _rank_rewards_by_category(rewards: DataFrame) -> DataFrame:
    """Compute each reward's ``rank`` and ``share`` in its own category and in the general one."""
    categorized = _with_general_category(rewards)
    totals = categorized.groupBy("shelf").agg(F.sum("holders").alias("on_shelf"))
    shares = categorized.join(totals, "shelf").select(
        "shelf",
        "reward_id",
        (F.col("holders") / F.col("on_shelf")).alias("share"),
        (F.col("holders") / rewards.select(F.sum("holders")).scalar()).alias(
            "general_share"
        ),
    )
    return rank_all(shares, ["shelf"], [F.desc("share"), "reward_id"])


def _compute_user_category_weights(
    holdings: DataFrame, rewards: DataFrame
) -> DataFrame:
    """Compute each user's category weights. The general category's row holds the user's totals."""
    user_window = Window.partitionBy("user_id")
    smoothed_total = F.max("held").over(user_window) + PRIOR_REWARDS
    return (
        _with_general_category(holdings.join(rewards, "reward_id"))
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("held"), F.sum("activity").alias("activity"))
        .select(
            "user_id",
            "shelf",
            "held",
            (
                F.expr(f"IF(shelf = '{GENERAL_CATEGORY}', 0, held)") / smoothed_total
            ).alias("own_weight"),
            (PRIOR_REWARDS / smoothed_total).alias("general_weight"),
            F.max("activity").over(user_window).alias("activity"),
        )
    )


def _join_top_ranked_entries(
    queries: DataFrame, rankings: DataFrame, page_size: int
) -> DataFrame:
    """Join each query to the top ``depth`` entries of its category, using an equi-join on pages.

    Every query needs the first page, so it is salted with one copy per shuffle partition.
    """
    num_salts = F.when(F.col("page") == 0, get_shuffle_partitions(queries)).otherwise(1)
    pages = queries.selectExpr(
        "*", f"explode(sequence(0, (depth - 1) DIV {page_size})) AS page"
    )
    pages = pages.withColumn("copy", F.pmod(F.hash(queries[0]), num_salts))
    entries = rankings.selectExpr("*", f"(rank - 1) DIV {page_size} AS page")
    entries = entries.withColumn("copy", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return pages.join(entries, ["shelf", "page", "copy"]).filter("rank <= depth")


def _select_top_k_unseen(
    candidates: DataFrame,
    score: Column,
    seen: DataFrame,
    query_col: str,
    match_col: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` candidates per ``query_col``, excluding the pairs in ``seen``.

    Candidates are already partitioned by user. Co-partitioning ``seen`` avoids shuffling them all.
    """
    unseen = (
        candidates.select(query_col, match_col, score.alias("score"))
        .unionByName(
            repartition_for_fanout(seen.select(query_col, match_col), "user_id"),
            allowMissingColumns=True,
        )
        .groupBy(query_col, match_col)
        .agg(
            F.max("score").alias("score"), F.expr("bool_or(score IS NULL) AS is_known")
        )
        .filter("NOT is_known")
    )
    top_candidates = top_k(unseen, k, [query_col], [F.desc("score"), match_col])
    return top_candidates.select(query_col, "place", match_col, "score")


@dataclass(frozen=True)
class TasteModel:
    """Training holdings, per-user category weights, and per-category reward rankings."""

    holdings: DataFrame
    users: DataFrame
    rewards: DataFrame

    @classmethod
    def train(
        cls, vouchers: DataFrame, cutoff: str | date, store: Warehouse
    ) -> "TasteModel":
        """Train on the vouchers issued before ``cutoff`` and save the model to ``store``."""
        age = seconds_between("issued_at", utc_literal(cutoff))
        train_df = label_training_vouchers(vouchers, cutoff).filter("is_training")
        holdings = store.replace(
            "holdings",
            deduplicate_vouchers(train_df, *HOLDING_KEYS, "issued_at")
            .groupBy(*HOLDING_KEYS)
            .agg(F.sum(F.pow(0.5, age / ACTIVITY_HALF_LIFE)).alias("activity")),
        )
        holder_counts = holdings.groupBy("reward_id").agg(F.count("*").alias("holders"))
        rewards = materialize(
            holder_counts.join(_assign_reward_categories(train_df), "reward_id")
        )
        write_jobs = {
            "users": lambda: store.replace(
                "users", _compute_user_category_weights(holdings, rewards)
            ),
            "rewards": lambda: store.replace(
                "rewards", _rank_rewards_by_category(rewards)
            ),
        }
        return cls(holdings, **run_concurrently(store.spark, write_jobs))

    @classmethod
    def load(cls, store: Warehouse) -> "TasteModel":
        return cls(store.read("holdings"), store.read("users"), store.read("rewards"))

    def recommend(self, k: int) -> DataFrame:
        """Return each user's top ``k`` unheld rewards. ``score`` is the next-pick probability.

        A category's first ``held + k`` entries always include its top ``k`` unheld rewards.
        """
        queries = repartition_for_fanout(self.users, "user_id").withColumn(
            "depth", F.col("held") + k
        )
        candidates = _join_top_ranked_entries(queries, self.rewards, page_size=16)
        score = F.expr("own_weight * share + general_weight * general_share")
        return _select_top_k_unseen(
            candidates, score, self.holdings, "user_id", "reward_id", k
        )

    def recommend_to_newcomers(
        self, requests: DataFrame, mapping: DataFrame, k: int
    ) -> DataFrame:
        """Return the top ``k`` rewards for cold-start users, who have ``requests`` but no holdings.

        Each campaign a user viewed counts as one held reward in the campaign's main category.
        """
        user_window = Window.partitionBy("user_id")
        smoothed_total = F.sum("viewed").over(user_window) + PRIOR_REWARDS
        cold_start_users = (
            requests.select("user_id", viewed_campaign_id().alias("campaign_id"))
            .distinct()
            .join(self.users, "user_id", "left_anti")
            .join(
                self._main_shelves(deduplicate_mapping(mapping)), "campaign_id", "left"
            )
            .transform(_with_general_category)
            .filter("shelf IS NOT NULL")
            .groupBy("user_id", "shelf")
            .agg(
                F.count_if(F.col("shelf") != GENERAL_CATEGORY).alias("viewed"),
                F.lit(0).alias("held"),
            )
            .withColumn("own_weight", F.col("viewed") / smoothed_total)
            .withColumn("general_weight", PRIOR_REWARDS / smoothed_total)
        )
        return TasteModel(
            self.holdings.limit(0), cold_start_users, self.rewards
        ).recommend(k)

    def _main_shelves(self, campaign_rewards: DataFrame) -> DataFrame:
        """Return each campaign's most held category and the total shares of its rewards in it."""
        category_shares = (
            campaign_rewards.join(
                self.rewards.filter(F.col("shelf") != GENERAL_CATEGORY), "reward_id"
            )
            .groupBy("campaign_id", "shelf")
            .agg(
                F.sum("share").alias("share"),
                F.sum("general_share").alias("general_share"),
            )
        )
        return top_k(
            category_shares, 1, ["campaign_id"], [F.desc("general_share"), "shelf"]
        )

    def audiences(self, mapping: DataFrame, size: int) -> DataFrame:
        """Return each campaign's top ``size`` users among those who hold none of its rewards.

        Only campaigns with a held reward are included, each represented by its main category.
        ``score`` is a user's recent activity times the probability that they pick one of the
        campaign's rewards in that category.
        """
        campaign_rewards = deduplicate_mapping(mapping)
        customers = self.holdings.join(campaign_rewards, "reward_id")
        category_shares = self.rewards.groupBy("shelf").agg(
            F.sum("general_share").alias("shelf_share")
        )
        propensities = self.users.join(category_shares, "shelf").selectExpr(
            "shelf",
            "user_id",
            "activity * (own_weight + general_weight * shelf_share) AS appetite",
        )
        ranked_users = rank_all(
            propensities, ["shelf"], [F.desc("appetite"), "user_id"]
        )

        depths = customers.groupBy("campaign_id").agg(
            (F.count_distinct("user_id") + size).alias("depth")
        )
        queries = materialize(
            self._main_shelves(campaign_rewards)
            .join(depths, "campaign_id")
            .selectExpr(
                "campaign_id",
                "depth",
                f"stack(2, shelf, share, '{GENERAL_CATEGORY}', general_share) AS (shelf, share)",
            )
        )
        candidates = _join_top_ranked_entries(
            queries, repartition_for_fanout(ranked_users, "user_id"), page_size=256
        )
        score = F.expr("appetite * share")
        return _select_top_k_unseen(
            candidates, score, customers, "campaign_id", "user_id", size
        )
