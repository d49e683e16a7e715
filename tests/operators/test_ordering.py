"""Tests that compare rankings, sequential IDs and running metrics with plain Python results."""

from itertools import accumulate, groupby

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, least, lit

from ordermill.operators.numbering import add_sequential_ids
from ordermill.operators.ranking import (
    get_latest_per_key,
    get_top_n_per_group,
    get_top_with_ties,
)
from ordermill.operators.running import with_running_metrics
from tests.support import to_multiset, largest_task_share, physical_plan

nullable_small_ints = st.none() | st.integers(-2, 3)
pairs = st.lists(
    st.tuples(nullable_small_ints, nullable_small_ints), min_size=20, max_size=60
)


def placed(rows):
    """Rank rows by descending score within each group, as SQL RANK does, dropping null scores."""
    scored_rows = [(group, score) for group, score in rows if score is not None]
    return [
        (g, s, 1 + sum(g2 == g and s2 > s for g2, s2 in scored_rows))
        for g, s in scored_rows
    ]


@given(pairs)
@example([(1, 5), (1, 5), (1, 4), (1, 4), (1, 3), (None, 1), (2, None)])
def test_top_rows_keep_all_ties(spark, rows):
    df = spark.createDataFrame(rows, "team int, score int")
    expected = placed(rows)
    assert to_multiset(get_top_n_per_group(df, "score", ["team"], 3)) == to_multiset(
        r for r in expected if r[2] <= 3
    )
    assert to_multiset(get_top_with_ties(df, "score", ["team"])) == to_multiset(
        r[:2] for r in expected if r[2] == 1
    )
    max_score = max((score for _, score, _ in expected), default=0)
    assert to_multiset(get_top_with_ties(df, "score")) == to_multiset(
        r for r in rows if r[1] == max_score
    )


def test_top_n_limit_is_applied_before_window_shuffle(spark):
    df = spark.range(100).select((col("id") % 2).alias("team"), "id")
    assert "row_number(), 3, Partial" in physical_plan(
        get_top_n_per_group(df, "id", ["team"], 3)
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("old", 1, 1), (None, 1, 9), (None, 1, 9), ("only", None, 2)]
    df = spark.createDataFrame(rows, "text string, id int, version int")
    assert to_multiset(get_latest_per_key(df, ["id"], "version")) == to_multiset(
        [(None, 1, 9), ("only", None, 2)]
    )


@given(pairs, st.integers(1, 9))
@example([], 1)
def test_sequential_ids_follow_sort_order_regardless_of_partitioning(
    spread, rows, num_partitions
):
    df = spread.createDataFrame(rows, "a int, b int").repartition(num_partitions)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    expected = [(row_id, *row) for row_id, row in enumerate(sorted_rows, start=10)]
    assert to_multiset(
        add_sequential_ids(df, "id", ["a", "b"], start=10)
    ) == to_multiset(expected)


def test_large_duplicate_group_is_numbered_across_multiple_tasks(spread):
    skewed_df = spread.range(0, 8000, numPartitions=16).select(
        least("id", lit(1000)).alias("a")
    )
    numbered_df = add_sequential_ids(skewed_df, "id", ["a"])
    assert to_multiset(numbered_df) == to_multiset(
        (n + 1, min(n, 1000)) for n in range(8000)
    )
    assert largest_task_share(numbered_df) < 0.3


@given(pairs)
@example([])
def test_running_metrics_carry_across_partitions(spread, key_day_pairs):
    rows = [
        (max(key or 0, 1), day, n, n % 7 - 3)
        for n, (key, day) in enumerate(key_day_pairs * 5)
    ]
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is not None, row[1], row[2])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group)
        totals, previous_days = accumulate(row[3] for row in group_rows), [None] + [
            row[1] for row in group_rows
        ]
        expected += [
            (*r, n + 1, t, p)
            for n, (r, t, p) in enumerate(zip(group_rows, totals, previous_days))
        ]

    df = spread.createDataFrame(rows, "key long, day int, id int, amount int")
    metrics_df = with_running_metrics(df, "key", ["day", "id"], total_of="amount")
    assert to_multiset(metrics_df) == to_multiset(expected)


@pytest.mark.parametrize("tasks", [8, 300])
def test_running_metrics_distribute_hot_key_with_identical_timestamps(spark, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamp = lit("2024-03-10 02:30:00.123456").cast("timestamp_ntz")
    df = session.range(0, 6000, numPartitions=2).select(
        greatest("id", lit(4000)).alias("key"), timestamp.alias("time"), "id"
    )
    metrics_df = with_running_metrics(df, "key", ["time", "id"], total_of="id")
    assert largest_task_share(metrics_df) < 2.5 / tasks
    hot_key_df = metrics_df.filter("key = 4000").select("position", "running_total")
    assert to_multiset(hot_key_df) == to_multiset(
        enumerate(accumulate(range(4001)), start=1)
    )
