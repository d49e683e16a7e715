"""Bulk updates to products, orders and order lines.

Each change is a function that takes tables and returns their replacements, plus audit tables that
record what changed. The jobs publish these together to `target` and never modify the source. If
the updated tables would violate any of the given `rules`, the job fails without publishing.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ordermill import domain
from ordermill.functions.money import Rounding, decimal_lit, whole_units
from ordermill.functions.orders import has_state, is_delivered
from ordermill.functions.text import starts_with_ignore_case
from ordermill.operators.changes import delete_cascade, merge_change_log, update_where
from ordermill.operators.constraints import Rule
from ordermill.operators.guard import write_or_fail
from ordermill.operators.joins import flag_matches, skew_aware_join, with_child_count
from ordermill.operators.numbering import add_sequential_ids
from ordermill.plans import model
from ordermill.plans.rules import LINE_ORDER_FK
from ordermill.sources import Source, Tables, Target, open_store, open_tables

Change = Callable[[Tables], Tables]


def build_price_increase(
    db: Tables, category: str, factor: Decimal, rounding: Rounding = "nearest"
) -> tuple[Column, Column]:
    """Return a filter for the one category matching a name prefix, and the new whole-unit price."""
    description = f"category whose name starts with {category!r}"
    in_category = model.build_category_filter(
        db, starts_with_ignore_case("category_name", category), description
    )
    return in_category, whole_units(col("price") * decimal_lit(factor), rounding)


def reprice(
    db: Tables,
    category: str = domain.DESSERT,
    factor: Decimal = domain.DESSERT_MARKUP_FACTOR,
    rounding: Rounding = "nearest",
) -> Tables:
    """Raise one category's prices. `repriced_products` lists the new prices."""
    in_category, new_price = build_price_increase(db, category, factor, rounding)
    products, updated_rows = update_where(
        db["products"], in_category, {"price": new_price}
    )
    return {
        "products": products,
        "repriced_products": updated_rows.select("product_id", "price"),
    }


def backfill(db: Tables, state: str = domain.FINISHED) -> Tables:
    """Set every delivered order to the finished state. `backfilled_orders` lists the changes."""
    needs_update = is_delivered() & ~col("order_state").eqNullSafe(state)
    orders, updated_rows = update_where(
        db["delivery_orders"], needs_update, {"order_state": lit(state)}
    )
    new_states = updated_rows.select("order_id", "order_state")
    return {"delivery_orders": orders, "backfilled_orders": new_states}


def purge(db: Tables, state: str = domain.CANCELLED) -> Tables:
    """Delete the orders in the given state, cascading to their lines."""
    return delete_cascade(db, "delivery_orders", has_state(state), [LINE_ORDER_FK])


def merge(db: Tables, change_log: DataFrame) -> Tables:
    """Upsert or delete each order based on its latest log entry. Deletes cascade to its lines."""
    orders, deleted = merge_change_log(
        db["delivery_orders"], change_log, "order_id", "update_id", "is_deleted"
    )
    lines = skew_aware_join(db["order_details"], deleted, "order_id", "anti")
    return {"delivery_orders": orders, "order_details": lines}


def reprice_category(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    category: str = domain.DESSERT,
    factor: Decimal = domain.DESSERT_MARKUP_FACTOR,
    rounding: Rounding = "nearest",
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Raise one category's prices (desserts by default), round to whole units and publish them.

    If several category names match the prefix, or a new price overflows its column, the job fails
    and publishes nothing. Returns every stored price and whether the update matched it.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    staged = store.stage_all(reprice(db, category, factor, rounding))
    write_or_fail(store, rules, "reprice", staged, db)
    prices = store["products"].select("product_id", "price")
    return flag_matches(prices, store["repriced_products"], "product_id", "updated")


def backfill_order_state(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    state: str = domain.FINISHED,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Mark every order with a delivery time as finished, even if cancelled, and publish the orders.

    Returns every stored state and whether it was updated.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    write_or_fail(store, rules, "backfill", store.stage_all(backfill(db, state)), db)
    states = store["delivery_orders"].select("order_id", "order_state")
    return flag_matches(states, store["backfilled_orders"], "order_id", "updated")


def purge_cancelled_orders(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    state: str = domain.CANCELLED,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Delete cancelled orders and their lines, and publish both tables.

    Lines that were already orphaned are reported in `orphan_lines` and retained. Returns, for each
    order id in either stored table, whether the order exists, its line count and total quantity.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    orphans = store.stage_all({"orphan_lines": LINE_ORDER_FK.violations(db)})
    write_or_fail(
        store, rules, "purge", orphans | store.stage_all(purge(db, state)), db
    )
    line_stats = (
        store["order_details"]
        .groupBy("order_id")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("total_quantity"))
    )
    return (
        store["delivery_orders"]
        .select("order_id", lit(True).alias("has_order"), "order_state")
        .join(line_stats, "order_id", "full")
        .fillna({"has_order": False, "line_count": 0})
    )


def delete_unreferenced_products(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    category_id: int = domain.ROLL_ID,
) -> DataFrame:
    """Delete one category's products, except those still referenced by an order line.

    Returns the outcome for each product in the category, which is also stored as `withdrawals`.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    candidates = db["products"].filter(col("category_id") == category_id)
    line_counts = with_child_count(
        candidates, db["order_details"], "product_id", "line_count"
    )
    outcome = (
        when(col("line_count") == 0, "deleted").otherwise("blocked").alias("outcome")
    )
    staged_outcomes = store.stage(
        "withdrawals",
        line_counts.select("product_id", "product_name", "line_count", outcome),
    )
    deleted = store.read(staged_outcomes).filter(col("outcome") == "deleted")
    staged_products = store.stage(
        "products", db["products"].join(deleted, "product_id", "anti")
    )
    store.commit({"withdrawals": staged_outcomes, "products": staged_products})
    return store["withdrawals"]


def merge_order_updates(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    feed: str | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Merge the change log into the orders, and publish them with the remaining lines.

    Each order is upserted or deleted based on its latest log entry; deletes cascade to its lines.
    The merge is idempotent. The log is read from the `feed` directory if given, otherwise from the
    source. Returns the orders with their line counts.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    change_log = open_tables(spark, feed or db)["order_updates"]
    write_or_fail(store, rules, "merge", store.stage_all(merge(db, change_log)), db)
    return with_child_count(
        store["delivery_orders"], store["order_details"], "order_id", "line_count"
    )


def number_order_lines(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish the order lines with a deterministic, gap-free surrogate key, `line_id`."""
    lines = open_tables(spark, source)["order_details"]
    numbered = add_sequential_ids(
        lines, "line_id", ["order_id", "product_id", "quantity"]
    )
    return open_store(spark, target).publish({"numbered_lines": numbered})[
        "numbered_lines"
    ]
