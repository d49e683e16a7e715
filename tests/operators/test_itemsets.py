"""Tests that compare frequent pair and itemset mining with brute-force counts."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from ordermill.operators.itemsets import frequent_pairs, frequent_sets
from ordermill.sources.scratch import materialize
from tests.support import to_multiset


def random_baskets(seed):
    rng = Random(seed)
    sizes = [rng.choice([1, 2, 3, 3, 4, 9, 12]) for _ in range(50)]
    baskets = [sorted(rng.sample(range(-3, 15), size)) for size in sizes]
    return baskets + baskets[:8]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return materialize(
        spark.createDataFrame(rows, "basket long, item long").coalesce(2), "items"
    )


def support(baskets, sizes):
    return Counter(
        itemset
        for basket in baskets
        for n in sizes
        for itemset in combinations(basket, n)
    )


@pytest.mark.parametrize("block_size, min_baskets", [(256, 5), (3, 8), (3, 1), (1, 5)])
def test_pair_counts_are_exact_for_any_block_size(spark, block_size, min_baskets):
    baskets = random_baskets(seed=block_size + min_baskets)
    item_counts = support(baskets, [1])
    pair_counts = support(baskets, [2])
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert expected
    assert to_multiset(
        frequent_pairs(create_basket_items_df(spark, baskets), min_baskets, block_size)
    ) == to_multiset(expected)


def test_large_baskets_add_support_without_pair_explosion(spark):
    """Two baskets contain all 100,000 items, so a full self-join would yield ten billion pairs."""
    item_col = col("id").alias("item")
    pair_basket_id = floor(col("id") / 2)
    basket_col = explode(array(pair_basket_id, lit(-1), lit(-2))).alias("basket")
    items_df = materialize(spark.range(100_000).select(basket_col, item_col), "items")
    expected = [(a, a + 1, 3, 3, 3) for a in range(0, 100_000, 2)]
    assert to_multiset(frequent_pairs(items_df, min_baskets=3)) == to_multiset(expected)


@pytest.mark.parametrize(
    "session, min_baskets", [("spark", 4), ("cluster", 8), ("spark", 99)]
)
def test_finds_frequent_itemsets_of_all_sizes(request, session, min_baskets):
    baskets = random_baskets(seed=1)
    expected = {
        itemset: n
        for itemset, n in support(baskets, range(2, 13)).items()
        if n >= min_baskets
    }
    itemsets_df = frequent_sets(
        create_basket_items_df(request.getfixturevalue(session), baskets), min_baskets
    )
    assert to_multiset(
        (tuple(items), n) for items, n in itemsets_df.collect()
    ) == to_multiset(expected.items())
