"""Aggregations. Map-side partial aggregation keeps hot keys from causing skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    try_divide,
    when,
)

from ordermill import domain
from ordermill.functions.money import as_total, mean_amount
from ordermill.functions.orders import has_state, is_late, is_on_time
from ordermill.operators.ranking import get_top_with_ties
from ordermill.plans import model
from ordermill.sources import Source, open_tables


def sales_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total line count, units and amount as one row, even if there are no lines."""
    db = open_tables(spark, source)
    return model.with_prices(db, db["order_details"]).agg(
        count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        as_total(F.sum("amount")).alias("amount"),
    )


def orders_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by raw state value. Null states form their own group."""
    orders = open_tables(spark, source)["delivery_orders"]
    return orders.groupBy("order_state").agg(count("*").alias("orders"))


def orders_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders placed in each hour of the day."""
    orders = open_tables(spark, source)["delivery_orders"]
    return orders.groupBy(hour("order_date").alias("hour")).agg(
        count("*").alias("orders")
    )


def product_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return units and amount per ordered product. A sum of only nulls is null, not 0."""
    db = open_tables(spark, source)
    units = (
        db["order_details"].groupBy("product_id").agg(F.sum("quantity").alias("units"))
    )
    amount = as_total(col("price") * col("units")).alias("amount")
    return units.join(db["products"], "product_id").select(
        "product_id", "units", amount
    )


def mean_order_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean order total per area, rounding only the final result."""
    db = open_tables(spark, source)
    orders = model.with_area(
        db, db["delivery_orders"].join(model.order_sums(db), "order_id")
    )
    return orders.groupBy("area").agg(mean_amount("order_total").alias("mean_total"))


def price_range_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's minimum and maximum price, and the product name that sorts last."""
    return (
        open_tables(spark, source)["products"]
        .groupBy("category_id")
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max("product_name").alias("last_product_name"),
        )
    )


def address_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the location count and the non-null count of each address column per area."""
    address_columns = ("street", "house_number", "apartment")
    non_null_counts = [
        count(column).alias(f"with_{column}") for column in address_columns
    ]
    locations = model.get_locations_with_area(open_tables(spark, source))
    return locations.groupBy("area").agg(
        count("*").alias("locations"), *non_null_counts
    )


def customers_per_courier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and exact distinct customer count per courier."""
    orders = open_tables(spark, source)["delivery_orders"].dropna(subset="emp_id")
    customer_count = count_distinct("cust_id").alias("customers")
    return orders.groupBy("emp_id").agg(count("*").alias("orders"), customer_count)


def punctuality_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Count on-time and late orders per area. If none are late, `late` is 0 and the amount null."""
    db = open_tables(spark, source)
    orders = db["delivery_orders"].join(model.order_sums(db), "order_id", "left")
    return (
        model.with_area(db, orders)
        .groupBy("area")
        .agg(
            count_if(is_on_time()).alias("on_time"),
            count_if(is_late()).alias("late"),
            as_total(F.sum(when(is_late(), col("order_total")))).alias("late_amount"),
        )
    )


def regular_customers(
    spark: SparkSession, source: Source, *, min_orders: int = 20
) -> DataFrame:
    """Return customers with at least `min_orders` orders, and their latest order date."""
    orders = open_tables(spark, source)["delivery_orders"].dropna(subset="cust_id")
    agg_exprs = count("*").alias("orders"), F.max("order_date").alias("last_order")
    return orders.groupBy("cust_id").agg(*agg_exprs).filter(col("orders") >= min_orders)


def cancellation_rate_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cancellation rate among each area's closed orders, or null if none are closed."""
    db = open_tables(spark, source)
    cancelled_count = count_if(has_state(domain.CANCELLED))
    rate = try_divide(
        cancelled_count, cancelled_count + count_if(has_state(domain.FINISHED))
    )
    orders = model.with_area(db, db["delivery_orders"])
    return orders.groupBy("area").agg(rate.alias("cancelled_share"))


def dearest_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the most expensive product in each category, including ties."""
    products = open_tables(spark, source)["products"]
    product_prices = products.select(
        "category_id", "product_id", "product_name", "price"
    )
    return get_top_with_ties(product_prices, "price", ["category_id"])
