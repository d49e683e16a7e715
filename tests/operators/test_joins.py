"""Tests that salted joins match plain joins while distributing hot keys across tasks."""

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    when,
)

from ordermill.errors import AmbiguousMatchError
from ordermill.operators.joins import (
    flag_matches,
    filter_groups_with_match,
    skew_aware_join,
    with_lookup_value,
    prefilter_by_keys,
    prepare_repeated_join,
    get_single_value,
    skew_split_join,
    with_child_count,
)
from ordermill.operators.skew import hot_keys
from tests.support import to_multiset, largest_task_share, physical_plan


def create_skewed_df(spark, hot_key=7):
    """Build a DataFrame with `hot_key` in half its rows; other keys are rare, unmatched or null."""
    rare_key = nullif(col("id") % 500, lit(1))
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(rare_key)
    return spark.range(0, 8000, numPartitions=16).select(join_key.alias("key"))


def parents(spark):
    return spark.range(400).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [7, 999, None], ids=["known", "unknown", "null"])
def test_salted_and_split_joins_match_plain_join(spread, how, hot):
    skewed_df = create_skewed_df(spread, hot)
    parent_df = parents(spread)
    salted_df = skew_aware_join(skewed_df, parent_df, "key", how)
    plain_df = skewed_df.join(parent_df, "key", how)
    drops_nulls = how in ("inner", "semi")
    assert ("_salt" in physical_plan(salted_df)) == (hot is not None or not drops_nulls)
    assert salted_df.columns == plain_df.columns
    assert (
        to_multiset(salted_df)
        == to_multiset(plain_df)
        == to_multiset(skew_split_join(skewed_df, parent_df, "key", how))
    )


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_distributed_across_tasks(spread, hot):
    skewed_df = create_skewed_df(spread, hot)
    parent_df = parents(spread)
    assert largest_task_share(skewed_df.join(parent_df, "key", "left")) > 0.5
    assert (
        largest_task_share(skew_aware_join(skewed_df, parent_df, "key", "left")) < 0.3
    )
    assert (
        largest_task_share(skew_split_join(skewed_df, parent_df, "key", "left")) < 0.15
    )


def test_repeated_join_shuffles_only_parent_side(spread):
    skewed_df = create_skewed_df(spread).withColumn("id", monotonically_increasing_id())
    joined_df = prepare_repeated_join(skewed_df, "key", spread_by="id")(parents(spread))
    assert physical_plan(joined_df).count("Exchange") == 1
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(parents(spread), "key"))
    assert largest_task_share(joined_df) < 0.3


def test_small_table_is_broadcast_without_salting(spark):
    plan = physical_plan(
        skew_aware_join(create_skewed_df(spark), parents(spark), "key")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_prefilter_by_small_key_set_avoids_shuffle(spark):
    large_df = spark.range(10_000_000)
    filtered_df = prefilter_by_keys(large_df, spark.range(-1, 2), "id")
    assert "hashpartitioning" not in physical_plan(filtered_df)
    assert to_multiset(filtered_df) == to_multiset([(0,), (1,)])
    assert "Join" not in physical_plan(prefilter_by_keys(large_df, large_df, "id"))


def test_hot_key_can_be_salted_by_column(spread):
    skewed_df = spread.range(0, 8000, numPartitions=1).withColumn(
        "key", expr("id % 2 * id")
    )
    joined_df = skew_aware_join(
        skewed_df, parents(spread), "key", "left", spread_by="id"
    )
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(parents(spread), "key", "left")
    )
    assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("hot", [7, None], ids=["by join", "by window"])
def test_keeps_entire_group_when_any_row_matches(spread, hot):
    df = create_skewed_df(spread, hot).withColumn("part", spark_partition_id())
    condition = (col("part") == 3) & ~(col("key") > 100).eqNullSafe(True)
    filtered_df = filter_groups_with_match(df, "key", condition, df)
    assert ("Window" in physical_plan(filtered_df)) == (hot is None)
    assert to_multiset(filtered_df) == to_multiset(
        row for row in df.collect() if row.key and row.key <= 100
    )


def test_only_hot_keys_are_reported(spread):
    assert hot_keys(create_skewed_df(spread), "key") == [7]
    assert hot_keys(parents(spread), "key") == []
    assert hot_keys(parents(spread).limit(0), "key") == []


def test_duplicate_lookup_key_raises_only_when_referenced(spark):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "c")], "id int, text string"
    )

    def run_lookup(*keys):
        df = spark.createDataFrame([(key,) for key in keys], "ref int")
        return to_multiset(
            with_lookup_value(df, "ref", lookup_df, "id", "text", "found")
        )

    assert run_lookup(1, 3, None) == to_multiset([(1, "a"), (3, None), (None, None)])
    with pytest.raises(Exception, match="several lookup rows have id 2"):
        run_lookup(2)


def test_match_flags_and_child_counts_are_never_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    child_df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    flagged_df = flag_matches(df, spark.range(2), "id", "known")
    assert to_multiset(flagged_df) == to_multiset(
        [(1, True), (2, False), (None, False)]
    )
    assert to_multiset(with_child_count(df, child_df, "id", "n")) == to_multiset(
        [(1, 2), (2, 0), (None, 0)]
    )


def test_get_single_value_allows_no_match_but_rejects_multiple(spark):
    assert get_single_value(spark.range(4, 5), "id", "row") == 4
    assert get_single_value(spark.range(0), "id", "row") is None
    with pytest.raises(AmbiguousMatchError, match="expected one row.*id 0 and 1"):
        get_single_value(spark.range(9), "id", "row")
