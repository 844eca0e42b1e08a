"""Association rule mining for rewards that are frequently held together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.operators.skew import get_shuffle_partitions
from stampcard.sources.scratch import materialize
from stampcard.sources.warehouse import create_empty_df

RULE_SCHEMA = "given_rewards string, reward_id bigint, users bigint, confidence double, lift double"


def mine_association_rules(
    holdings: DataFrame, min_support: float, min_users: int, min_confidence: float
) -> DataFrame:
    """Mine association rules from frequent reward itemsets of any size.

    An itemset is frequent if held by at least a ``min_support`` fraction of all holders and at
    least ``min_users`` users. FP-growth uses prefix trees to avoid enumerating basket subsets.
    """
    baskets = materialize(
        holdings.groupBy("user_id")
        .agg(F.collect_list("reward_id").alias("items"))
        .drop("user_id")
    )
    basket_count = baskets.count()
    min_support_count = max(
        min_users, math.ceil(Fraction(str(min_support)) * basket_count), 1
    )
    if min_support_count > basket_count:
        return create_empty_df(holdings.sparkSession, RULE_SCHEMA)

    # Spark uses ceil(minSupport * basket_count). Subtract 0.5 so float error cannot raise it by 1.
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(baskets),
    )
    frequent_itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.selectExpr(
            "sort_array(items) AS items", "freq AS users"
        )
    )
    single_item_counts = frequent_itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS reward_id", "users AS alone"
    )
    return (
        frequent_itemsets.filter("size(items) > 1")
        .selectExpr("*", "explode(items) AS reward_id")
        .withColumn("given", F.array_remove("items", F.col("reward_id")))
        .join(frequent_itemsets.toDF("given", "given_users"), "given")
        .join(single_item_counts, "reward_id")
        .selectExpr(
            "array_join(CAST(given AS array<string>), ',') AS given_rewards",
            "reward_id",
            "users",
            "users / given_users AS confidence",
            f"(users / given_users) / (alone / {basket_count}) AS lift",
        )
        .filter(F.col("confidence") >= min_confidence)
    )
