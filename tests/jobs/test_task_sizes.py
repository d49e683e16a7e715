"""Rows stay spread across tasks when Spark would coalesce a shuffle into few partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nullif, when

from ordermill.operators import skew
from ordermill.operators.constraints import offending_rows
from ordermill.operators.joins import skew_aware_join
from ordermill.plans import baskets, deliveries, integrity, rules, sales
from ordermill.recipes import joins
from ordermill.sources import open_store, open_tables
from ordermill.streaming import jobs
from tests.support import (
    CATEGORIES,
    to_multiset,
    count_first_aggregate_tasks,
    largest_task_share,
    order_line,
    order,
    person,
    physical_plan,
    product,
    write_source,
)

ORDER_COUNT = 1200


@pytest.fixture
def merging(spark, monkeypatch):
    """A session that disables auto-broadcast and coalesces small shuffles into one partition."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Orders that each have the same spicy pizza and a unique drink; half have a known courier."""
    ids = range(ORDER_COUNT)
    return write_source(
        tmp_path_factory.mktemp("shop"),
        categories=CATEGORIES,
        products=[product(1, hot="1")] + [product(2 + n, category_id=3) for n in ids],
        customers=[person(cust_id=n) for n in ids],
        employees=[person(emp_id=n) for n in ids[::2]],
        delivery_orders=[order(n, cust_id=n, emp_id=n) for n in ids],
        order_details=[
            order_line(n, product_id) for n in ids for product_id in (1, 2 + n)
        ],
    )


def open_with_broadcast_people(session, source_dir: str):
    """Open tables with customers and employees broadcast, so the order join is the last shuffle."""
    db = open_tables(session, source_dir)
    return {**db} | {
        table: broadcast(db[table]) for table in ("customers", "employees")
    }


def largest_file_share(stored_df) -> float:
    """Return the largest fraction of a stored table's rows written to a single file."""
    row_counts = [
        row["count"]
        for row in stored_df.groupBy("_metadata.file_path").count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def test_write_validation_is_spread_across_tasks(merging, shop):
    db = open_tables(merging, shop)
    remaining_orders = db["delivery_orders"].filter(col("order_id") % 2 == 0)
    updated_tables = {
        "order_details": db["order_details"],
        "delivery_orders": remaining_orders,
    }
    orphans = offending_rows(updated_tables, [rules.LINE_ORDER_FK])["order_details"]
    assert orphans.count() == ORDER_COUNT
    assert largest_task_share(orphans) < 0.2


def test_line_publishing_is_spread_across_tasks(merging, shop, tmp_path):
    store = open_store(merging, tmp_path)
    integrity.publish_valid_rows(merging, shop, store)
    assert store["order_details"].count() == 2 * ORDER_COUNT
    assert largest_file_share(store["order_details"]) < 0.6


def test_foreign_key_counting_is_spread_across_tasks(merging, shop):
    db = open_tables(merging, shop)
    remaining_orders = db["delivery_orders"].filter(col("order_id") % 2 == 0)
    updated_tables = {
        "order_details": db["order_details"],
        "delivery_orders": remaining_orders,
    }
    missing_keys = rules.LINE_ORDER_FK.offending_keys(updated_tables)
    assert count_first_aggregate_tasks(missing_keys, "order_id") == 12
    assert physical_plan(missing_keys).count("Exchange") == 2
    assert to_multiset(missing_keys) == to_multiset(
        (n, 2) for n in range(1, ORDER_COUNT, 2)
    )


@pytest.mark.parametrize("known, scans", [([1, 2], 1), ([1, 1, None], 2), ([], 2)])
def test_hot_foreign_keys_are_counted_only_if_one_is_orphaned(
    merging, tmp_path, known, scans
):
    line_counts = {1: 400, 2: 400, None: 400, 3: 2}
    lines = [
        order_line(1, product_id)
        for product_id, count in line_counts.items()
        for _ in range(count)
    ]
    source = write_source(
        tmp_path, products=[product(n) for n in known], order_details=lines
    )
    missing_keys = rules.LINE_PRODUCT_FK.offending_keys(open_tables(merging, source))
    assert physical_plan(missing_keys).count("order_details.parquet") == scans
    assert count_first_aggregate_tasks(missing_keys, "product_id") == 7
    assert to_multiset(missing_keys) == to_multiset(
        (key, line_counts[key]) for key in (1, 2, 3) if key not in known
    )


@pytest.mark.parametrize("configured", [2, 12], ids=["fewer tasks", "as many tasks"])
@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_aggregated_without_repartitioning(merging, hot, configured):
    merging.conf.set("spark.sql.shuffle.partitions", configured)
    key = when(col("id") % 2 == 0, hot).otherwise(nullif(col("id") % 500, lit(1)))
    df = merging.range(2400).withColumn("key", key)
    actual = skew.aggregate_by_key(df, "key", F.sum("id"), like=df)
    expected = df.groupBy("key").sum("id")
    assert (
        "Union" in physical_plan(actual)
        and count_first_aggregate_tasks(actual, "key") >= 12
    )
    assert to_multiset(actual) == to_multiset(expected)
    keys = merging.range(400).toDF("key")
    assert to_multiset(actual.join(keys, "key", "full")) == to_multiset(
        expected.join(keys, "key", "full")
    )


def test_addon_spend_is_spread_across_tasks(merging, shop):
    costs = baskets.addon_spend(merging, shop)
    assert to_multiset(costs) == {(100,): ORDER_COUNT}
    assert largest_task_share(costs) < 0.2


def test_addon_spend_exact_is_spread_across_tasks(merging, shop):
    costs = baskets.addon_spend_exact(merging, shop)
    assert to_multiset(costs) == to_multiset((n, 100) for n in range(ORDER_COUNT))
    assert largest_task_share(costs) < 0.2


def test_assigned_delivery_report_join_is_spread_across_tasks(merging, shop):
    report = deliveries.delivery_report_assigned(
        merging, open_with_broadcast_people(merging, shop)
    )
    assert to_multiset(report.select("order_id", "total")) == to_multiset(
        (n, 200) for n in range(0, ORDER_COUNT, 2)
    )
    assert largest_task_share(report) < 0.3


@pytest.mark.parametrize("configured", [2, 12], ids=["fewer tasks", "as many tasks"])
def test_basket_join_partitions_are_not_coalesced(merging, shop, configured):
    merging.conf.set("spark.sql.shuffle.partitions", configured)
    units = joins.bought_with_product(merging, shop)
    assert to_multiset(units) == to_multiset((2 + n, 1) for n in range(ORDER_COUNT))
    final_plan = physical_plan(units).partition("Initial Plan")[0]
    uncoalesced_sort_pattern = (
        r"Sort \[order_id.*\n.*ShuffleQueryStage.*\n.*\(order_id#\d+L, 1[23]\)"
    )
    assert len(re.findall(uncoalesced_sort_pattern, final_plan)) == 2


def test_order_lookup_by_product_is_spread_across_tasks(merging, tmp_path):
    lines = [
        order_line(n, product_id)
        for n in (None, *range(ORDER_COUNT))
        for product_id in (1, 1, 2)
    ]
    units = joins.bought_with_product(
        merging, write_source(tmp_path, order_details=lines)
    )
    assert count_first_aggregate_tasks(units, "order_id") == 13
    assert to_multiset(units) == to_multiset([(2, ORDER_COUNT)])


def test_delivery_report_join_is_spread_across_tasks(merging, shop):
    report = deliveries.delivery_report(
        merging, open_with_broadcast_people(merging, shop)
    )
    assert to_multiset(report.select("order_id", "total")) == to_multiset(
        (n, 200) for n in range(ORDER_COUNT)
    )
    assert largest_task_share(report) < 0.3


@pytest.mark.parametrize("job", [deliveries.delivery_report, sales.order_totals])
def test_lines_are_repartitioned_before_aggregating_by_order(merging, shop, job):
    report = job(merging, shop)
    assert count_first_aggregate_tasks(report, "order_id") == 12
    assert physical_plan(report).count("hashpartitioning(order_id") <= 2
    assert report.count() == ORDER_COUNT


def test_large_batch_validation_is_spread_across_tasks(merging, shop, tmp_path):
    store = open_store(merging, tmp_path)
    jobs.stream_line_validation(merging, shop, store)
    assert store["accepted_lines"].count() == 2 * ORDER_COUNT
    assert largest_file_share(store["accepted_lines"]) < 0.6


def test_popular_products_do_not_skew_batch_partitions(merging, tmp_path):
    """The hot key has 20% of the lines: under half of one of two partitions, but 4x ROWS_PER_TASK."""
    ids = range(4000)
    source = write_source(
        tmp_path / "in",
        products=[product(n) for n in ids],
        delivery_orders=[order(n) for n in ids],
        order_details=[order_line(n, n if n % 5 else 0) for n in ids],
    )
    store = open_store(merging, tmp_path / "out")
    assert to_multiset(jobs.stream_line_validation(merging, source, store)) == {
        ("accepted", 4000, 4000): 1
    }
    assert largest_file_share(store["accepted_lines"]) < 0.12


def test_skew_aware_join_spreads_hot_key_across_tasks(merging):
    df = merging.range(8000).withColumn("key", col("id") % 1)
    joined = skew_aware_join(df, merging.range(5).toDF("key"), "key", spread_by="id")
    assert to_multiset(joined) == to_multiset((0, n) for n in range(8000))
    assert largest_task_share(joined) < 0.1
