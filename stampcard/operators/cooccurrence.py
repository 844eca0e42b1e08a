"""Exact item co-occurrence counts: the number of users that two items have in common.

Both operators take ``user_items``: distinct rows of ``user_id`` and ``item``. Items are bounded by
a catalog, while users grow with the data. Users are never paired with each other, so the cost is
linear in the number of users, and a popular item costs no more per user than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.operators.ranking import top_k
from stampcard.operators.skew import repartition_for_fanout
from stampcard.sources.scratch import materialize

TILE_WIDTH = 256
MASK_BITS = 63


def count_shared_users(
    user_items: DataFrame, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Count ``shared_users`` for each pair ``item_a <= item_b`` with at least one user in common.

    An item paired with itself gets its total user count. This is a tiled sparse matrix product:
    each user's items are split into chunks of ``tile_width``, and each pair of chunks is one unit
    of work, so a large basket is spread across tasks. Counts are aggregated within each task, and
    only the partial sums are shuffled.
    """
    tiles = (
        user_items.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("*", f"explode(sequence(1, size(items), {tile_width})) AS start_b")
        .selectExpr("*", f"explode(sequence(1, start_b, {tile_width})) AS start_a")
        .selectExpr(
            "xxhash64(user_id, start_a, start_b) AS tile",
            f"slice(items, start_a, {tile_width}) AS items_a",
            f"slice(items, start_b, {tile_width}) AS items_b",
        )
    )
    return (
        repartition_for_fanout(tiles, "tile")
        .selectExpr("explode(items_a) AS item_a", "items_b")
        .selectExpr("item_a", "explode(items_b) AS item_b")
        .filter("item_a <= item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("shared_users"))
    )


def find_top_partners(
    user_items: DataFrame, k: int, tile_width: int = TILE_WIDTH
) -> DataFrame:
    """Return the top ``k`` co-occurring items for each ``item``, breaking ties by smaller id.

    The columns are ``item``, ``place``, ``partner``, ``shared_users``, ``holders`` and
    ``partner_holders``. ``user_items`` is read several times, so it should be materialized.

    The largest baskets, such as a shared kiosk's, are never expanded into pairs. Each of these
    heavy users is assigned one bit in a per-item bitmask, and the bits set in both items' masks
    are added to the pair's count. The result is exact.
    """
    largest_baskets = (
        user_items.groupBy("user_id").count().filter(F.col("count") > tile_width)
    )
    largest_baskets = largest_baskets.orderBy(F.desc("count"), "user_id").limit(
        MASK_BITS
    )
    heavy_users = [row.user_id for row in largest_baskets.collect()]

    bit = (
        F.array_position(F.lit(heavy_users).cast("array<string>"), F.col("user_id")) - 1
    )
    with_bit = user_items.withColumn("bit", bit.cast("int"))
    items = with_bit.groupBy("item").agg(
        F.count("*").alias("holders"),
        F.expr("bit_or(IF(bit >= 0, shiftleft(1L, bit), 0L)) AS mask"),
    )
    pair_counts = (
        count_shared_users(with_bit.filter("bit < 0").drop("bit"), tile_width)
        .filter("item_a < item_b")
        .selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)",
            "shared_users",
        )
    )
    order = [F.desc("shared_users"), "partner"]
    if heavy_users:
        items = materialize(items)
        pair_counts = _add_heavy_users(pair_counts, items, k)
    return (
        top_k(pair_counts, k, ["item"], order)
        .join(items.select("item", "holders"), "item")
        .join(
            items.selectExpr("item AS partner", "holders AS partner_holders"), "partner"
        )
        .select(
            "item", "place", "partner", "shared_users", "holders", "partner_holders"
        )
    )


def _add_heavy_users(pair_counts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Add heavy users to the regular users' counts, for every pair that could be in a top ``k``.

    The rank of a pair with no regular users depends only on the two masks and the partner's id.
    So only the ``k + 1`` smallest items per mask are candidates, and all items with the same mask
    share the same top ``k + 1`` candidates. The extra candidate allows for dropping the item itself.
    """
    item_masks = items.filter("mask <> 0").select("item", "mask")
    bits = F.expr(
        f"explode(filter(sequence(0, {MASK_BITS - 1}), b -> getbit(mask, b) = 1)) AS bit"
    )
    candidates = top_k(item_masks, k + 1, ["mask"], ["item"]).select(
        F.col("item").alias("partner"), bits
    )
    overlaps = (
        repartition_for_fanout(item_masks.select("mask").distinct(), "mask")
        .select("mask", bits)
        .join(materialize(candidates), "bit")
        .groupBy("mask", "partner")
        .count()
    )
    candidate_pairs = (
        item_masks.join(
            top_k(overlaps, k + 1, ["mask"], [F.desc("count"), "partner"]), "mask"
        )
        .filter("item <> partner")
        .selectExpr("item", "partner", "0L AS shared_users")
    )
    return (
        pair_counts.unionByName(candidate_pairs)
        .groupBy("item", "partner")
        .agg(F.sum("shared_users").alias("ordinary"))
        .join(items.select("item", "mask"), "item")
        .join(items.selectExpr("item AS partner", "mask AS partner_mask"), "partner")
        .selectExpr(
            "item",
            "partner",
            "ordinary + bit_count(mask & partner_mask) AS shared_users",
        )
    )
