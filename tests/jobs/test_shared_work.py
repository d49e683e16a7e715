"""Tests that reports reuse shared joins and return the same rows as standalone runs."""

from decimal import Decimal
from pathlib import Path

import pytest

from ordermill import snapshot
from ordermill.operators import skew
from ordermill.plans import (
    baskets,
    batch,
    batch_sql,
    customers,
    deliveries,
    model,
    sales,
)
from ordermill.sources import open_tables
from ordermill.sources.store import TableStore
from tests.support import (
    to_multiset,
    order_line,
    physical_plan,
    product,
    run_sql,
    write_source,
)


@pytest.fixture
def staged_plans(monkeypatch):
    """Capture the physical plan of each staged table, keyed by table name."""
    plans, original_stage = {}, TableStore.stage

    def stage_spy(store, name, df, *args):
        plans[name] = physical_plan(df)
        return original_stage(store, name, df, *args)

    monkeypatch.setattr(TableStore, "stage", stage_spy)
    return plans


@pytest.fixture
def sampled_columns(monkeypatch):
    """Capture the columns of each table sampled for hot keys, once per scan."""
    columns, original_sample_of = [], skew.sample_of

    def sample_spy(df, size):
        columns.extend(df.columns)
        return original_sample_of(df, size)

    monkeypatch.setattr(skew, "sample_of", sample_spy)
    return columns


def category_broadcast_session(spark, source: str):
    """Return a session with a broadcast threshold just above the categories table size."""
    session = spark.newSession()
    size_bytes = Path(source, "categories.parquet").stat().st_size
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", size_bytes + 500)
    return session


def test_stored_reports_join_lines_and_names_once(cluster, small_source, monkeypatch):
    plans, original_stage = {}, TableStore.stage

    def stage_spy(store, name, df, *args):
        plans[name] = physical_plan(df)
        return original_stage(store, name, df, *args)

    monkeypatch.setattr(TableStore, "stage", stage_spy)
    control_totals_df = snapshot.migrate_then_report(cluster, small_source)
    assert to_multiset(control_totals_df) == to_multiset(
        run_sql(small_source, batch_sql.MIGRATE_THEN_REPORT)[1]
    )
    for name in ("order_totals", "delivery_report", "delivery_report_assigned"):
        assert "Exchange" not in plans[name], name
    for name in (
        "large_orders",
        "monthly_summary",
        "big_line_customers",
        "addon_spend",
    ):
        assert "hashpartitioning(product_id" not in plans[name], name


def test_shared_lines_preserve_report_output(cluster, odd_source, monkeypatch):
    monkeypatch.setattr(model, "hot_keys", lambda *_: [])
    monkeypatch.setattr(model, "is_null_hot", lambda *_: False)
    db = open_tables(cluster, odd_source)
    tables_before = cluster.catalog.listTables()
    shared_db = model.with_shared_lines(db)
    assert shared_db is not db and cluster.catalog.listTables() == tables_before
    for report in (
        baskets.addon_spend,
        customers.big_line_customers,
        deliveries.delivery_report,
        sales.large_orders_by_category,
        sales.order_totals,
    ):
        assert to_multiset(report(cluster, shared_db)) == to_multiset(
            report(cluster, db)
        ), report.__name__


@pytest.mark.parametrize("hot", [7, None])
def test_bucketing_is_skipped_when_order_id_is_skewed(cluster, tmp_path, hot):
    db = open_tables(
        cluster, write_source(tmp_path, order_details=[order_line(hot, 1)] * 100)
    )
    assert model.with_shared_lines(db) is db


def test_stored_reports_aggregate_and_sample_lines_once(
    spark, small_source, staged_plans, sampled_columns
):
    session = category_broadcast_session(spark, small_source)
    control_totals_df = snapshot.migrate_then_report(session, small_source)
    assert to_multiset(control_totals_df) == to_multiset(
        run_sql(small_source, batch_sql.MIGRATE_THEN_REPORT)[1]
    )
    reports_scanning_lines = {
        name for name, plan in staged_plans.items() if "joined-lines" in plan
    }
    assert reports_scanning_lines == {
        "big_line_customers",
        "addon_spend",
        "copurchased_in_season",
    }
    assert staged_plans["copurchased_in_season"].count("joined-lines") == 1
    assert sampled_columns.count("quantity") == 2, "before and after the migration"
    assert sampled_columns.count("order_state") == 1


@pytest.mark.parametrize("source", ["odd_source", "empty_source"])
def test_shared_large_orders_preserve_report_output(
    spark, source, request, monkeypatch
):
    db = open_tables(spark, request.getfixturevalue(source))
    monkeypatch.setattr(
        model, "fits_broadcast", lambda df: df is not db["order_details"]
    )
    monkeypatch.setattr(model, "hot_keys", lambda *_: [])
    monkeypatch.setattr(model, "is_null_hot", lambda *_: False)
    shared_db = sales.with_shared_large_orders(model.with_shared_lines(db))
    for report, options in (
        (baskets.copurchased_in_season, {}),
        (baskets.copurchased_without_anchors, {}),
        (sales.large_orders, {}),
        (sales.large_orders, {"threshold": Decimal(1)}),
        (sales.large_orders_by_category, {}),
        (sales.large_orders_placed, {}),
    ):
        standalone_df = report(spark, db, **options)
        assert to_multiset(report(spark, shared_db, **options)) == to_multiset(
            standalone_df
        ), report.__name__


@pytest.mark.parametrize("bucketed", [True, False])
def test_shared_totals_preserve_null_duplicate_and_unmatched_ids(
    cluster, tmp_path, monkeypatch, bucketed
):
    monkeypatch.setattr(model, "hot_keys", lambda *_: [] if bucketed else [1])
    monkeypatch.setattr(model, "is_null_hot", lambda *_: False)
    lines = [
        order_line(1, 1),
        order_line(1, 1),
        order_line(1, 9),
        order_line(2, None),
        order_line(3, 2),
        order_line(None, 3),
    ]
    products = [product(1), product(2, None), product(3), product(3)]
    db = open_tables(
        cluster, write_source(tmp_path, products=products, order_details=lines)
    )
    shared_db = model.with_shared_order_totals(model.with_shared_lines(db))
    common_rows = [(3, 1, None), (None, 2, 200)]
    assert to_multiset(model.order_sums(shared_db)) == to_multiset(
        [(1, 2, 200), *common_rows]
    )
    assert to_multiset(model.order_sums(shared_db, how="left")) == to_multiset(
        [(1, 3, 200), (2, 1, None), *common_rows]
    )
    assert "Aggregate" not in physical_plan(model.order_sums(shared_db))


def test_shared_totals_are_empty_for_empty_source(cluster, empty_source):
    shared_db = model.with_shared_order_totals(
        model.with_shared_lines(open_tables(cluster, empty_source))
    )
    assert model.order_sums(shared_db, how="left").count() == 0


@pytest.mark.parametrize("source", ["small_source", "odd_source"])
def test_export_samples_each_table_once(cluster, source, request, sampled_columns):
    source_path = request.getfixturevalue(source)
    facts_df = batch.export_order_facts(cluster, source_path)
    assert to_multiset(facts_df) == to_multiset(
        run_sql(source_path, batch_sql.EXPORT_ORDER_FACTS)[1]
    )
    assert sampled_columns.count("quantity") == 2, "before and after the migration"
    assert sampled_columns.count("order_state") == 1
