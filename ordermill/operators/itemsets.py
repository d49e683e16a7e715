"""Frequent itemset mining with exact support counts.

The input must have `basket` and `item` columns, with no nulls or duplicate rows. It is scanned
several times, so it should be materialized.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ordermill.operators.joins import skew_aware_join, stack
from ordermill.sources.scratch import materialize

# Approximate maximum number of a basket's items that are paired within a single row.
BLOCK_SIZE = 256


def frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the items in at least `min_baskets` baskets, with the basket count as `support`."""
    support = items.groupBy("item").agg(count("*").alias("support"))
    return materialize(support.filter(col("support") >= min_baskets), "frequent-items")


def frequent_pairs(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    Each row includes the pair's `support` and that of its items, `support_a` and `support_b`.

    Infrequent items are pruned first. Baskets of up to `block_size` items generate candidate pairs
    directly, which are aggregated before the shuffle. Larger baskets are never collected in one
    task and mostly just verify existing candidates; see `_count_with_large_baskets`.
    """
    frequent = frequent_items(items, min_baskets)
    filtered = skew_aware_join(items, frequent.select("item"), "item", "semi")
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(
        basket_sizes.filter(col("size") > block_size), "large-baskets"
    )
    small_basket_items = skew_aware_join(
        filtered, large_baskets.select("basket"), "basket", "anti", skew_from=items
    )
    candidates = _generate_pairs_within_blocks(
        small_basket_items.groupBy("basket").agg(collect_list("item").alias("items"))
    )
    if large_baskets.isEmpty():
        pair_counts = _sum_support(candidates)
    else:
        large_basket_items = skew_aware_join(
            filtered, large_baskets, "basket", skew_from=items
        )
        pair_counts = _count_with_large_baskets(
            candidates, large_basket_items, min_baskets, block_size
        )

    pairs = materialize(
        pair_counts.filter(col("support") >= min_baskets), "frequent-pairs"
    )
    result = pairs
    for side in ("a", "b"):
        item_support = frequent.toDF(f"item_{side}", f"support_{side}")
        result = skew_aware_join(result, item_support, f"item_{side}", skew_from=pairs)
    return result.select("item_a", "item_b", "support", "support_a", "support_b")


def frequent_sets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_baskets` baskets.

    Each result row has a sorted `items` array and its `support`.

    Itemsets grow by one item per iteration (pattern growth). Each row of the projected database
    holds a frequent `prefix`, the basket suffix that can extend it (`rest`) and the number of
    matching baskets. Suffixes are sorted by ascending support and pruned to frequent extensions,
    so they shrink quickly. Counting uses plain aggregation, so hot items cause no task skew.

    A row holds at most all frequent items. If `min_baskets` is a fixed fraction of the baskets,
    their number is bounded by the mean basket size divided by that fraction, for any input size.
    """
    items_by_support = sort_array(collect_list(struct("support", "item")))["item"]
    projected = (
        skew_aware_join(items, frequent_items(items, min_baskets), "item")
        .groupBy("basket")
        .agg(items_by_support.alias("rest"))
        .select(
            lit(None).cast("string").alias("prefix"), "rest", lit(1).alias("support")
        )
    )
    levels = []
    while True:
        grouped = projected.filter(size("rest") > 1).groupBy("prefix", "rest")
        suffixes = materialize(
            grouped.agg(F.sum("support").alias("support")), "basket-rests"
        )
        if levels and suffixes.isEmpty():
            break
        extended = suffixes.select("*", posexplode("rest").alias("at", "item")).select(
            concat_ws(",", "prefix", "item").alias("prefix"),
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
            "support",
        )
        level = materialize(
            extended.select("prefix", explode("rest").alias("item"), "support")
            .groupBy("prefix", "item")
            .agg(F.sum("support").alias("support"))
            .filter(col("support") >= min_baskets),
            "frequent-sets",
        )
        levels.append(level)
        extensions = level.groupBy("prefix").agg(
            collect_list("item").alias("extensions")
        )
        projected = skew_aware_join(extended, extensions, "prefix").withColumn(
            "rest", array_intersect("rest", "extensions")
        )

    itemset = split(concat_ws(",", "prefix", "item"), ",")
    itemset = itemset.cast(ArrayType(items.schema["item"].dataType))
    return stack(levels).select(sort_array(itemset).alias("items"), "support")


def _count_with_large_baskets(
    candidates: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    """Complete the pair counts using prefix filtering, without expanding the largest baskets.

    Each item's `min_baskets - 1` largest baskets are excluded from candidate generation. Every
    frequent pair is still generated, because the smallest basket containing it is excluded for
    neither item. Candidates are then checked against the few excluded baskets for exact counts.
    """
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    large_basket_items = materialize(large_basket_items, "large-basket-items")
    ranked = large_basket_items.withColumn("nth", row_number().over(size_window))
    excluded = materialize(
        ranked.filter(col("nth") < min_baskets).select("basket", "item"), "aside"
    )
    remaining = materialize(
        large_basket_items.drop("size").join(excluded, ["basket", "item"], "anti"),
        "not-aside",
    )
    pair_counts = materialize(
        _sum_support(
            stack([candidates, _generate_pairs_by_block(remaining, block_size)])
        ),
        "pairs",
    )

    def verify_candidates(
        item_column: str, other_column: str, other_items: DataFrame
    ) -> DataFrame:
        probes = skew_aware_join(
            pair_counts.drop("support"),
            excluded.withColumnRenamed("item", item_column),
            item_column,
        )
        basket_items = other_items.select("basket", col("item").alias(other_column))
        matches = probes.join(basket_items, ["basket", other_column], "semi")
        return matches.select("item_a", "item_b", lit(1).alias("support"))

    # To avoid double counting, a basket excluded for both items is counted only for `item_a`.
    matches_a = verify_candidates("item_a", "item_b", large_basket_items)
    matches_b = verify_candidates("item_b", "item_a", remaining)
    return _sum_support(stack([pair_counts, matches_a, matches_b]))


def _generate_pairs_by_block(items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for large baskets in blocks to distribute the work across tasks."""
    block_counts = items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        skew_aware_join(items, block_counts, "basket")
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    block = col("block")
    low_blocks = blocks.filter(block < col("blocks") - 1).select(
        "basket",
        block.alias("low"),
        explode(sequence(block + 1, col("blocks") - 1)).alias("high"),
        col("items").alias("low_items"),
    )
    high_blocks = blocks.filter(block > 0).select(
        "basket",
        explode(sequence(lit(0), block - 1)).alias("low"),
        block.alias("high"),
        col("items").alias("high_items"),
    )
    cross_block_pairs = (
        low_blocks.join(high_blocks.hint("merge"), ["basket", "low", "high"])
        .select(explode("low_items").alias("one"), "high_items")
        .select("one", explode("high_items").alias("other"))
    )
    return stack(
        [_generate_pairs_within_blocks(blocks), _normalize_pairs(cross_block_pairs)]
    )


def _generate_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    suffix = F.slice("items", col("at") + 2, size("items"))
    exploded = blocks.select("items", posexplode("items").alias("at", "one"))
    return _normalize_pairs(exploded.select("one", explode(suffix).alias("other")))


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("one", "other").alias("item_a"),
        greatest("one", "other").alias("item_b"),
        lit(1).alias("support"),
    )


def _sum_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("support").alias("support"))
