"""Data cleanup jobs. Each publishes the updated tables to `target` without modifying the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, trim, upper

from ordermill.operators import changes
from ordermill.operators.numbering import add_sequential_ids
from ordermill.plans import rules
from ordermill.plans.summaries import count_rows_by_table
from ordermill.sources import Source, Target, open_store, open_tables


def standardize_order_states(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Normalize states such as 'end' and 'END ' by trimming and uppercasing them."""
    normalized_state = upper(trim("order_state"))
    orders = open_tables(spark, source)["delivery_orders"]
    needs_update = col("order_state") != normalized_state
    result = changes.update_where(
        orders, needs_update, {"order_state": normalized_state}
    )
    return _publish_table(spark, target, "delivery_orders", result.table)


def clear_unknown_couriers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Set each order's courier id to null if it has no matching employee."""
    db = open_tables(spark, source)
    orders = changes.update_from_lookup(
        db["delivery_orders"], "emp_id", db["employees"], key="emp_id", value="emp_id"
    )
    return _publish_table(spark, target, "delivery_orders", orders)


def clear_impossible_deliveries(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Null out delivery times earlier than the order time, and return only the updated orders."""
    orders = open_tables(spark, source)["delivery_orders"]
    is_invalid = col("exec_date") < col("order_date")
    table, cleared = changes.update_where(orders, is_invalid, {"exec_date": lit(None)})
    store = open_store(spark, target).publish(
        {"delivery_orders": table, "cleared_orders": cleared}
    )
    return store["cleared_orders"]


def drop_empty_lines(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete order lines with a quantity of zero or less. Lines with a null quantity are kept."""
    db = open_tables(spark, source)
    lines = changes.delete_where(db["order_details"], col("quantity") <= 0)
    return _publish_table(spark, target, "order_details", lines)


def erase_nameless_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete customers with a null or empty first name, cascading to their orders and lines."""
    db = open_tables(spark, source)
    is_name_missing = coalesce("name", lit("")) == ""
    updated_tables = changes.delete_cascade(
        db, "customers", is_name_missing, rules.SOURCE_FOREIGN_KEYS
    )
    store = open_store(spark, target).publish(updated_tables)
    return count_rows_by_table(
        rows_before={table: db[table] for table in updated_tables},
        rows_after={table: store[table] for table in updated_tables},
    )


def forget_birthdays(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Drop the `birthday` column from the employees table."""
    employees = changes.drop_column(open_tables(spark, source)["employees"], "birthday")
    return _publish_table(spark, target, "employees", employees)


def rename_deadline(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Rename the orders' `delivery_date` column to `deadline` to reflect its meaning."""
    orders = open_tables(spark, source)["delivery_orders"]
    renamed = changes.rename_column(orders, "delivery_date", "deadline")
    return _publish_table(spark, target, "delivery_orders", renamed)


def number_streets(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Assign gap-free sequential ids to the distinct streets, ordered by name."""
    streets = (
        open_tables(spark, source)["locations"].select("street").dropna().distinct()
    )
    return _publish_table(
        spark, target, "streets", add_sequential_ids(streets, "street_id", ["street"])
    )


def _publish_table(
    spark: SparkSession, target: Target, name: str, df: DataFrame
) -> DataFrame:
    return open_store(spark, target).publish({name: df})[name]
