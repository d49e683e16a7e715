"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import date
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from ordermill import snapshot
from ordermill.functions.dates import start_of_day
from ordermill.operators.skew import hot_keys
from ordermill.plans import (
    baskets,
    customers,
    deliveries,
    duplicates,
    estimates,
    menu,
    model,
    sales,
    updates,
    views,
)
from ordermill.sources import open_store, open_tables
from tests.support import physical_plan


def test_filters_and_projections_are_pushed_down(cluster, small_source):
    plan = physical_plan(menu.bulk_ordered_products(cluster, small_source))
    assert "GreaterThan(quantity,9)" in plan
    assert "struct<product_id:bigint,quantity:int>" in plan


def test_salted_joins_preserve_column_pruning(cluster, small_source):
    plan = physical_plan(deliveries.top_courier_by_area_month(cluster, small_source))
    assert "_salt" in plan
    assert not re.search("order_state|cust_id|street|birthday", plan)


def test_lines_are_aggregated_before_joining_orders(cluster, small_source):
    plan = physical_plan(sales.monthly_summary(cluster, small_source))
    assert plan.index("SortMergeJoin [order_id") < plan.index(
        "HashAggregate(keys=[order_id"
    )


@pytest.mark.parametrize(
    "job",
    [
        baskets.addon_spend,
        baskets.copurchased_in_season,
        deliveries.delivery_report,
        sales.area_category_revenue,
        sales.top_products_by_category,
    ],
)
def test_only_hot_products_are_broadcast_above_threshold(
    cluster, small_source, job, capsys
):
    db = open_tables(cluster, small_source)
    result = job(cluster, db)
    result.collect()
    result.explain("formatted")
    plan = capsys.readouterr().out
    row_counts = [
        int(count)
        for count in re.findall(r"BroadcastQueryStage.*rowCount=(\S+)\)", plan)
    ]
    assert bool(row_counts) == ("Broadcast" in plan)
    assert (
        max(row_counts, default=0)
        <= len(hot_keys(db["order_details"], "product_id"))
        < 10
    )


@pytest.mark.parametrize(
    "job",
    [
        customers.customer_order_history,
        sales.monthly_top_orders,
        updates.number_order_lines,
    ],
)
def test_ordered_results_avoid_single_partition_shuffle(cluster, small_source, job):
    assert "SinglePartition" not in physical_plan(job(cluster, small_source))


def get_order_line_shuffle_keys(plan: str) -> list[str]:
    """Return the first partition key of each shuffle over unaggregated order lines."""
    keys, plan_lines = [], plan.splitlines()
    for i, plan_line in enumerate(plan_lines):
        if shuffle := re.search(r"Exchange hashpartitioning\((\w+)", plan_line):
            subtree_lines = takewhile(
                lambda text: "-" not in text[: shuffle.start()], plan_lines[i + 1 :]
            )
            subtree = "\n".join(subtree_lines)
            if re.search(r"FileScan parquet \[order_id#\d+L,product_id", subtree):
                keys += [shuffle[1]] * ("Aggregate" not in subtree)
    return keys


@pytest.mark.parametrize(
    "job",
    [
        sales.large_orders,
        sales.large_orders_by_category,
        sales.large_orders_placed,
        baskets.copurchased_in_season,
        baskets.copurchased_without_anchors,
        snapshot.copurchased_this_month,
    ],
)
def test_lines_are_shuffled_once_by_product_and_once_by_order(
    cluster, small_source, job
):
    plan = physical_plan(job(cluster, small_source))
    assert get_order_line_shuffle_keys(plan) == ["order_id", "product_id"]
    assert (
        len(re.findall(r"hashpartitioning\(order_id", plan)) == 2
        and "Expand" not in plan
    )


def test_downstream_filter_is_pushed_through_salted_join(cluster, small_source):
    plan = physical_plan(
        deliveries.delivery_report(cluster, small_source).filter("order_id = 77")
    )
    scans = re.findall(r"FileScan parquet \[order_id.*", plan)
    assert "_salt" in plan and all(
        re.search(r"order_id#\d+L = 77", scan) for scan in scans
    )


def test_runtime_bloom_filter_prunes_lines_when_no_key_is_hot(cluster, small_source):
    session = cluster.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", 0
    )
    db = open_tables(session, small_source)
    cancelled_df = model.filter_lines_by_orders(
        db, db["delivery_orders"].filter("order_state = 'CANCEL'")
    )
    assert "_salt" not in physical_plan(cancelled_df)
    for df in (cancelled_df, customers.customers_by_area_season(session, db)):
        assert re.search(r"might_contain\(.*xxhash64\(order_id", physical_plan(df))


def test_large_orders_view_filters_before_aggregating(cluster, small_source):
    plan = physical_plan(views.view_large_orders(cluster, small_source))
    assert plan.rindex("HashAggregate") < plan.index("LeftSemi") < plan.index("month(")


def test_plans_avoid_redundant_sorts_aggregations_and_scans(cluster, small_source):
    assert "SortAggregate" not in physical_plan(
        baskets.addon_spend(cluster, small_source)
    )
    duplicates_plan = physical_plan(
        duplicates.find_double_orders(cluster, small_source)
    )
    assert duplicates_plan.rindex("HashAggregate") < duplicates_plan.rindex(
        "Join [order_id"
    )
    assert (
        physical_plan(estimates.approx_best_sellers(cluster, small_source)).count(
            "Scan"
        )
        == 1
    )


def test_products_with_strings_of_unknown_size_get_no_broadcast_hint(
    spark, small_source
):
    db = open_tables(spark, small_source)
    categories_df = spark.range(10**7).select(
        col("id").alias("category_id"), F.hex("id").alias("x")
    )
    products_df = db["products"].join(categories_df, "category_id")
    joined_df = model.with_products(db, db["order_details"].dropna(), products_df)
    assert "ResolvedHint" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_aqe_splits_skewed_product_join_in_every_view(spark, small_source):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    db = open_tables(session, small_source)
    tables = {name: db[name] for name in ("products", "customers", "delivery_orders")}
    hot_lines_df = session.range(0, 50_000, numPartitions=4).select(
        xxhash64("id").alias("order_id"),
        lit(1).alias("product_id"),
        lit(1).alias("quantity"),
    )
    tables["order_details"] = db["order_details"].unionByName(hot_lines_df)
    orders_df = hot_lines_df.select(
        "order_id", start_of_day(date(2024, 8, 1)).alias("delivery_date")
    )
    tables["delivery_orders"] = db["delivery_orders"].unionByName(
        orders_df, allowMissingColumns=True
    )
    database = open_store(session, None).publish(tables).name_tables(tables)
    views.define_views(database)
    for name in views.VIEWS:
        view = database.table(name)
        view.collect()
        assert re.search(r"Join\(skew=true\) \[product_id", physical_plan(view)), name
