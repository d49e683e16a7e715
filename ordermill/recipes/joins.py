"""Joins and subqueries. Many-to-one joins use `skew_aware_join` to redistribute hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill import domain
from ordermill.functions.money import above_mean, as_total
from ordermill.functions.orders import has_state, is_flagged, is_late
from ordermill.functions.text import full_name
from ordermill.operators.joins import (
    flag_matches,
    skew_aware_join,
    with_lookup_value,
    with_child_count,
)
from ordermill.operators.skew import aggregate_by_key
from ordermill.plans import model
from ordermill.plans.normalization import (
    denormalize_employees,
    get_employee_posts,
    with_post_tables,
)
from ordermill.sources import Source, open_tables


def order_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's delivery address, excluding orders with a null or unmatched location."""
    db = open_tables(spark, source)
    orders = skew_aware_join(db["delivery_orders"], db["locations"], "location_id")
    return orders.select("order_id", "street", "house_number", "apartment")


def sales_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line with its customer, area, product and category, joined from six tables."""
    db = open_tables(spark, source)
    orders = model.with_customer(
        db, model.with_area(db, db["delivery_orders"]), "customer"
    )
    lines = skew_aware_join(
        db["order_details"], orders.select("order_id", "customer", "area"), "order_id"
    )
    products = db["products"].select("product_id", "product_name", "category_id")
    return model.with_category(db, model.with_products(db, lines, products)).select(
        "order_id", "customer", "area", "category_name", "product_name", "quantity"
    )


def order_couriers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with its courier's name, or null if it has no matching courier."""
    db = open_tables(spark, source)
    couriers = db["employees"].select("emp_id", full_name().alias("courier"))
    orders = model.with_courier(db, db["delivery_orders"], couriers, "left")
    return orders.select("order_id", "emp_id", "courier")


def cancelled_vegan_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the vegan lines of cancelled orders. Each side is filtered before the join."""
    db = open_tables(spark, source)
    lines = model.filter_lines_by_orders(
        db, db["delivery_orders"].filter(has_state(domain.CANCELLED))
    )
    vegan_lines = model.with_prices(db, lines, "vegan").filter(is_flagged("vegan"))
    return vegan_lines.select(
        "order_id", "product_id", as_total("amount").alias("amount")
    )


def staff_posts(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees and their job positions, using the junction table of schema version 2."""
    db = with_post_tables(open_tables(spark, source))
    return (
        get_employee_posts(db)
        .join(db["employees"], "emp_id")
        .select("emp_id", "last_name", "post")
    )


def customer_order_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's order count. Orders are aggregated before the join."""
    db = open_tables(spark, source)
    customers = db["customers"].select("cust_id", full_name().alias("full_name"))
    return with_child_count(customers, db["delivery_orders"], "cust_id", "orders")


def dearer_than_average_pizza(spark: SparkSession, source: Source) -> DataFrame:
    """Return products priced above the mean pizza price, computed with a scalar subquery."""
    db = open_tables(spark, source)
    pizzas = model.get_products_in_categories(db, domain.PIZZA)
    products_above_mean = db["products"].filter(above_mean("price", among=pizzas))
    return products_above_mean.select("product_id", "product_name", "price")


def escalation_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return the phone of each employee's manager. Fails if a manager id matches multiple rows."""
    employees = denormalize_employees(open_tables(spark, source))
    employee_managers = employees.select("emp_id", "manager_id")
    return with_lookup_value(
        employee_managers, "manager_id", employees, "emp_id", "phone", "manager_phone"
    )


def products_ever_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product with a flag for whether any order line references it."""
    db = open_tables(spark, source)
    sold_product_ids = db["order_details"].select("product_id").distinct()
    products = db["products"].select("product_id", "product_name")
    return flag_matches(products, sold_product_ids, "product_id", "sold")


def customers_served_late(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with at least one late delivery, using a semi join to avoid duplicates."""
    db = open_tables(spark, source)
    late_customer_ids = (
        db["delivery_orders"].filter(is_late()).select("cust_id").distinct()
    )
    return db["customers"].join(late_customer_ids, "cust_id", "semi")


def bought_with_product(
    spark: SparkSession, source: Source, *, product_id: int = 1
) -> DataFrame:
    """Return the total units of each other product in orders that contain `product_id`."""
    db = open_tables(spark, source)
    order_ids = (
        db["order_details"].filter(col("product_id") == product_id).select("order_id")
    )
    orders = aggregate_by_key(order_ids, "order_id", like=order_ids)
    other_lines = model.filter_lines_by_orders(db, orders).filter(
        col("product_id") != product_id
    )
    return other_lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
