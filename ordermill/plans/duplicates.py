"""Handle duplicate products, addresses and orders that key checks miss because their ids differ."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.money import as_total, null_to_zero
from ordermill.operators.constraints import ForeignKey
from ordermill.operators.duplicates import find_duplicates, remap_foreign_keys
from ordermill.operators.joins import with_child_count
from ordermill.plans import model, rules
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.scratch import materialize
from ordermill.sources.store import TableStore


def merge_duplicate_products(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate products with a non-null name and remap their order lines to the retained id.

    Duplicates split a product's sales and distort rankings. They match on all non-key columns, so
    totals are unchanged. Returns each removed id, its replacement `first_id` and the number of
    remapped lines.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    return _merge_duplicates(
        db, store, rules.LINE_PRODUCT_FK, required=["product_name"]
    )


def merge_duplicate_locations(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Deduplicate locations and remap their orders to the retained id.

    Locations without a street or house number are ambiguous and are not merged. Returns each
    removed id, its replacement `first_id` and the number of remapped orders.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    return _merge_duplicates(
        db, store, rules.ORDER_LOCATION_FK, required=["street", "house_number"]
    )


def find_double_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders duplicating an earlier order's customer, location and timestamp, with totals.

    These were most likely submitted twice. Refunds need manual review, so no orders are removed.
    """
    db = open_tables(spark, source)
    match_columns = ["cust_id", "location_id", "order_date"]
    duplicates = find_duplicates(
        db["delivery_orders"].dropna(subset=match_columns), "order_id", match_columns
    )
    duplicates = materialize(duplicates, "double-orders")
    totals = model.order_sums(
        db, model.filter_lines_by_orders(db, duplicates), how="left"
    )
    return duplicates.join(totals, "order_id", "left").select(
        "order_id",
        "first_id",
        null_to_zero("line_count").alias("line_count"),
        as_total("order_total").alias("order_total"),
    )


def _merge_duplicates(
    db: Tables, store: TableStore, foreign_key: ForeignKey, required: Sequence[str]
) -> DataFrame:
    """Publish the deduplicated parent table, remapped child table and `<parent>_merged` log."""
    parents = db[foreign_key.parent]
    children = db[foreign_key.table]
    key = foreign_key.parent_key
    match_columns = [column for column in parents.columns if column != key]
    log_table = f"{foreign_key.parent}_merged"
    staged = store.stage(
        log_table, find_duplicates(parents.dropna(subset=required), key, match_columns)
    )
    duplicates = store.read(staged)
    updated_tables = {
        foreign_key.parent: parents.join(duplicates, key, "anti"),
        foreign_key.table: remap_foreign_keys(children, foreign_key.column, duplicates),
    }
    store.commit({log_table: staged, **store.stage_all(updated_tables)})
    return with_child_count(duplicates, children, key, "moved_rows")
