"""Tests that incremental validation of a valid store matches a full check but reads fewer rows."""

import pytest
from pyspark.sql.functions import col

from ordermill.operators import guard, skew
from ordermill.operators.constraints import (
    PrimaryKey,
    get_affected_rules,
    offending_rows,
)
from ordermill.plans import enforcement, enforcement_sql
from ordermill.plans.rules import PUBLISHING_RULES
from ordermill.sources import open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V1
from ordermill.sources.tables import overlay_tables
from tests.support import (
    to_multiset,
    order_line,
    order,
    physical_plan,
    product,
    run_sql,
    write_source,
)

ORDER_LINES_TABLE = "order_details"


@pytest.fixture
def store(cluster, tmp_path):
    """Return a valid store that contains duplicate order lines and null foreign keys."""
    source = write_source(
        tmp_path / "source",
        products=[product(1), product(2), product(3)],
        delivery_orders=[order(1), order(2)],
        order_details=[
            order_line(1, 1),
            order_line(2, 2),
            order_line(2, 2),
            order_line(None, 2),
            order_line(1, None, None),
        ],
    )
    store = open_store(cluster, tmp_path / "store")
    store.borrow(
        open_tables(cluster, source), ["products", "delivery_orders", ORDER_LINES_TABLE]
    )
    return store


@pytest.fixture
def judged(monkeypatch):
    """Capture the invalid-row DataFrames, keyed by table, with one entry per write."""
    captured = []

    def spy_offending_rows(*args):
        captured.append(offending_rows(*args))
        return captured[-1]

    monkeypatch.setattr(guard, "offending_rows", spy_offending_rows)
    return captured


def count_write_violations(store, staged, rules=PUBLISHING_RULES, shrunk=()) -> int:
    """Attempt a write, check its quarantine against full validation and count invalid rows."""
    tables_after_write = overlay_tables(
        store, {table: store.read(stored) for table, stored in staged.items()}
    )
    all_violations = offending_rows(
        tables_after_write, get_affected_rules(rules, staged)
    )
    expected = {
        f"write_{table}": to_multiset(df) for table, df in all_violations.items()
    }
    invalid_count = guard.try_write(
        store, rules, "write", staged, was_valid=True, shrunk=shrunk
    )
    quarantined = {
        name: to_multiset(df) for name, df in guard.get_quarantine_store(store).items()
    }
    assert quarantined == (expected if any(expected.values()) else {})
    return invalid_count


def stage_table_append(store, table, rows):
    staged = store.stage(table, store.spark.createDataFrame(rows, SCHEMAS_V1[table]))
    return {table: store.stored[table].plus(staged)}


def test_price_update_is_validated_without_scanning_order_lines(store, judged):
    zero_price_df = store["products"].withColumn("price", col("price") * 0)
    assert (
        count_write_violations(store, store.stage_all({"products": zero_price_df})) == 3
    )
    assert judged[0][ORDER_LINES_TABLE].inputFiles() == []


def test_append_validates_only_new_rows(store, judged):
    new_rows = [
        order_line(9, 9, 0),
        order_line(9, 9, 0),
        order_line(None, None, None),
        order_line(1, 3),
    ]
    assert (
        count_write_violations(
            store, stage_table_append(store, ORDER_LINES_TABLE, new_rows)
        )
        == 2
    )
    assert not set(judged[0][ORDER_LINES_TABLE].inputFiles()) & set(
        store[ORDER_LINES_TABLE].inputFiles()
    )


def test_append_checks_primary_key_against_existing_rows(store):
    primary_key = PrimaryKey("products", ("product_id",))
    assert (
        count_write_violations(
            store, stage_table_append(store, "products", [product(1)]), [primary_key]
        )
        == 2
    )


def test_key_update_reports_orphaned_order_lines(store):
    rekeyed_df = store["products"].replace(2, 4, "product_id")
    assert count_write_violations(store, store.stage_all({"products": rekeyed_df})) == 3


def test_delete_that_orphans_order_lines_is_rejected(store, judged):
    orders_df = store["delivery_orders"].filter("order_id = 1")
    lines_df = store[ORDER_LINES_TABLE].dropna()
    staged = store.stage_all(
        {"delivery_orders": orders_df, ORDER_LINES_TABLE: lines_df}
    )
    assert count_write_violations(store, staged, shrunk=staged) == 2
    assert "Join [product_id" not in physical_plan(judged[0][ORDER_LINES_TABLE])


@pytest.mark.parametrize(
    "flags, sizes", [([True, True, False, None, None], [2, 3]), ([], [0, 0])]
)
def test_stage_split_counts_rows_in_both_outputs(spark, flags, sizes):
    df = spark.createDataFrame([(flag,) for flag in flags], "flag boolean")
    outputs = open_store(spark, None).stage_split("flags", df, col("flag"), ["flag"])
    assert [output.rows for output in outputs] == sizes


@pytest.mark.parametrize("size", [0, 20_000])
def test_single_sample_detects_hot_keys_for_all_columns(cluster, monkeypatch, size):
    columns = (
        "if(id % 3 = 0, 7, id) AS a",
        "if(id % 2 = 0, NULL, id) AS b",
        "string(id) AS c",
    )
    df = cluster.range(size).selectExpr(*columns)
    skew.precompute_hot_keys(df, *df.columns)
    monkeypatch.delattr(skew, "sample_of")
    assert [skew.hot_keys(df, key) for key in df.columns] == [
        [7] if size else [],
        [],
        [],
    ]
    assert [skew.is_null_hot(df, key) for key in df.columns] == [False, size > 0, False]


def test_successive_writes_sample_only_new_order_lines(
    cluster, odd_source, monkeypatch
):
    sampled_dfs = []
    original_sample_of = skew.sample_of

    def spy_sample_of(df, size):
        if "quantity" in df.columns and df.inputFiles():
            sampled_dfs.append(df)
        return original_sample_of(df, size)

    monkeypatch.setattr(skew, "sample_of", spy_sample_of)
    outcomes_df = enforcement.enforce_rules_on_writes(cluster, odd_source)
    assert to_multiset(outcomes_df) == to_multiset(
        run_sql(odd_source, enforcement_sql.ENFORCE_RULES_ON_WRITES)[1]
    )
    assert len(sampled_dfs) == 2, "the source's lines and the appended ones"
