"""Find a lookalike for each user: another user whose rewards have a Jaccard similarity >= 0.5.

Users with identical baskets match each other. The distinct baskets are then sorted in multiple
orders, each by size class and then by MinHash signature (an LSH forest: Bawa et al., 2005). Each
basket is first compared with its neighbours, which share the longest signature prefix. This pass
is linear, but its recall drops as the number of baskets grows.

Baskets that remain unmatched are therefore searched against all baskets with an exact prefix
filter (Xiao et al., 2008). Every user who has a lookalike gets one, and all similarities are exact.
The cost becomes quadratic when many unmatched baskets contain only popular rewards.

Both passes explode the baskets, so they scale their partition count with the row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stampcard.operators.ranking import max_row_per_group, rank_all
from stampcard.operators.skew import (
    HEAVY_KEY_ROWS,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from stampcard.sources.scratch import materialize

MIN_SIMILARITY = 0.5

ORDERS = 64
SIGNATURE_LENGTH = 8
NUM_NEIGHBOURS = 5

# Width of a size class on a log2 scale. Class boundaries are offset for each sort order.
SIZE_CLASS_WIDTH = 2.5

SORT_KEY = ("order", "size_class", "signature", "user_id")

# Number of 64-bit words in a basket's bitmap. The bitmap only prunes pairs that cannot match.
BITMAP_WORDS = 2


def _aggregate_bitmap(index_expr: str) -> list[Column]:
    """Return one XOR aggregate per bitmap word. Each row flips the bit for its ``index_expr``."""
    word = f"{index_expr} DIV 64 % {BITMAP_WORDS}"
    bit = f"shiftleft(1L, {index_expr} % 64)"
    return [
        F.expr(f"bit_xor(IF({word} = {n}, {bit}, 0)) AS bits{n}")
        for n in range(BITMAP_WORDS)
    ]


def _meets_min_similarity(overlap: Column, total_size: Column) -> Column:
    return overlap >= MIN_SIMILARITY * (total_size - overlap)


def _passes_bitmap_filter() -> Column:
    """True for all similar pairs: bitmap distance never exceeds the symmetric difference size."""
    total_size = F.col("size") + F.col("their_size")
    distance = sum(
        F.expr(f"bit_count(bits{n} ^ their_bits{n})") for n in range(BITMAP_WORDS)
    )
    return _meets_min_similarity(total_size - distance, 2 * total_size)


def _explode_sort_orders(baskets: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each basket's sort key for every order. The aggregation needs no extra shuffle."""
    hashes = (
        F.hash(F.xxhash64("reward", "order", F.lit(i))) for i in range(SIGNATURE_LENGTH)
    )
    size_class = F.floor(
        F.log2(F.count("*")) / SIZE_CLASS_WIDTH + F.col("order") / ORDERS
    )
    return (
        baskets.repartition(num_partitions, "user_id")
        .withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
        .select("user_id", "order", F.explode("rewards").alias("reward"))
        .groupBy("user_id", "order")
        .agg(
            size_class.alias("size_class"),
            F.array(*map(F.min, hashes)).alias("signature"),
            F.count("*").alias("size"),
            *_aggregate_bitmap("shiftrightunsigned(xxhash64(reward), 1)"),
        )
    )


def _find_neighbour_candidates(baskets: DataFrame) -> DataFrame:
    """Return pairs that are neighbours in some sort order and pass the bitmap filter.

    Range partitioning splits large buckets across partitions.
    """
    num_partitions = estimate_num_partitions(
        baskets.count() * ORDERS, at_least=get_shuffle_partitions(baskets)
    )
    bucket_keys = ["piece", "order", "least_hash"]
    sketch_cols = ["user_id", "size", *(f"bits{n}" for n in range(BITMAP_WORDS))]
    window = Window.partitionBy(bucket_keys).orderBy(*SORT_KEY)
    neighbours = [
        F.lead("theirs", offset + 1).over(window) for offset in range(NUM_NEIGHBOURS)
    ]
    return (
        _explode_sort_orders(baskets, num_partitions)
        .repartitionByRange(num_partitions, *SORT_KEY)
        .withColumns(
            {"piece": F.spark_partition_id(), "least_hash": F.col("signature")[0]}
        )
        .repartition(num_partitions, *bucket_keys)
        .withColumn(
            "theirs", F.struct(*(F.col(c).alias(f"their_{c}") for c in sketch_cols))
        )
        .select(*sketch_cols, F.array(*neighbours).alias("others"))
        .select(*sketch_cols, F.inline("others"))
        .filter(_passes_bitmap_filter())
        .select(
            F.least("user_id", "their_user_id").alias("user_id"),
            F.greatest("user_id", "their_user_id").alias("other"),
        )
        .repartition(num_partitions, "user_id")
        .distinct()
    )


def _build_prefix_index(baskets: DataFrame) -> DataFrame:
    """Explode each basket into its prefix: its rarest rewards, one of which any match must share.

    ``rank`` orders rewards from rarest to most common. ``rest`` is the number of rewards in the
    basket from the current one onwards.
    """
    holdings = baskets.select(
        "user_id", "unmatched", F.explode("rewards").alias("reward")
    )
    ranks = rank_all(holdings.groupBy("reward").count(), [], ["count", "reward"])
    return (
        holdings.join(ranks, "reward")
        .groupBy("user_id", "unmatched")
        .agg(
            F.sort_array(F.collect_list("rank")).alias("ranks"),
            *_aggregate_bitmap("rank"),
        )
        .selectExpr("*", "size(ranks) AS size", "posexplode(ranks) AS (place, rank)")
        .withColumn("rest", F.col("size") - F.col("place"))
        .filter(F.col("rest") >= MIN_SIMILARITY * F.col("size"))
        .drop("ranks", "place")
    )


def _find_prefix_candidates(baskets: DataFrame) -> DataFrame:
    """Return all candidate pairs that include an ``unmatched`` basket.

    Two baskets are joined on the rarest reward they share. Popular rewards are salted into blocks
    to spread their comparisons across tasks.
    """
    prefixes = materialize(_build_prefix_index(baskets))
    smaller = prefixes.filter(_meets_min_similarity(F.col("rest"), 2 * F.col("size")))
    smaller = smaller.toDF(
        *(c if c == "rank" else f"their_{c}" for c in smaller.columns)
    )
    bucket_keys = ["rank", "their_unmatched"]
    block_counts = materialize(
        smaller.groupBy(bucket_keys).agg(
            F.ceil(F.count("*") / HEAVY_KEY_ROWS).alias("blocks")
        )
    )
    smaller = smaller.join(block_counts, bucket_keys).withColumn(
        "block", F.pmod(F.xxhash64("their_user_id"), F.col("blocks"))
    )
    larger = (
        prefixes.join(block_counts, "rank")
        .filter("unmatched OR their_unmatched")
        .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
    )
    join_keys = [*bucket_keys, "block"]
    total_size = F.col("size") + F.col("their_size")
    num_partitions = estimate_num_partitions(
        larger.count(), at_least=get_shuffle_partitions(baskets)
    )
    return (
        larger.repartition(num_partitions, *join_keys)
        .join(smaller.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter(_passes_bitmap_filter())
        .filter(_meets_min_similarity(F.least("rest", "their_rest"), total_size))
        .filter("(their_size, their_user_id) < (size, user_id)")
        .selectExpr("user_id", "their_user_id AS other")
        .distinct()
    )


def _filter_similar_pairs(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the pairs that meet ``MIN_SIMILARITY``, with one row for each direction."""
    return (
        pairs.join(baskets, "user_id")
        .join(baskets.toDF("other", "theirs"), "other")
        .selectExpr(
            "*", "bigint(size(array_intersect(rewards, theirs))) AS shared_rewards"
        )
        .selectExpr(
            "stack(2, user_id, other, other, user_id) AS (user_id, lookalike_user_id)",
            "shared_rewards",
            "shared_rewards / (size(rewards) + size(theirs) - shared_rewards) AS similarity",
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )


def find_lookalike_users(holdings: DataFrame, min_rewards: int) -> DataFrame:
    """Return one lookalike per user, if any, among users with at least ``min_rewards`` rewards."""
    baskets = materialize(
        holdings.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("reward_id")).alias("rewards"))
        .filter(F.size("rewards") >= min_rewards)
    )
    basket_owners = materialize(
        baskets.groupBy("rewards").agg(
            F.min("user_id").alias("first"), F.max("user_id").alias("last")
        )
    )
    identical_pairs = baskets.join(
        basket_owners.filter("first <> last"), "rewards"
    ).selectExpr(
        "user_id",
        "IF(user_id = first, last, first) AS lookalike_user_id",
        "bigint(size(rewards)) AS shared_rewards",
        "1D AS similarity",
    )
    unique_baskets = basket_owners.selectExpr("first AS user_id", "rewards")
    initial_pairs = materialize(
        identical_pairs.unionByName(
            _filter_similar_pairs(
                _find_neighbour_candidates(unique_baskets), unique_baskets
            )
        )
    )
    matched_users = initial_pairs.select(
        "user_id", F.lit(False).alias("unmatched")
    ).distinct()
    flagged_baskets = unique_baskets.join(matched_users, "user_id", "left").fillna(
        {"unmatched": True}
    )
    prefix_pairs = _filter_similar_pairs(
        _find_prefix_candidates(flagged_baskets), unique_baskets
    )
    order_cols = ["similarity", "shared_rewards", "lookalike_user_id"]
    return max_row_per_group(
        initial_pairs.unionByName(prefix_pairs), ["user_id"], order_cols
    ).select(identical_pairs.columns)
