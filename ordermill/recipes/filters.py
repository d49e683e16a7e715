"""Projections and filters. Rows are dropped when the predicate is false or null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill import domain
from ordermill.functions.orders import (
    delivery_status,
    has_state,
    is_delivered,
    is_flagged,
    is_late,
)
from ordermill.plans.normalization import denormalize_employees
from ordermill.sources import Source, open_tables


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's name and price, with its flags as booleans."""
    flags = [is_flagged(flag).alias(f"is_{flag}") for flag in ("hot", "vegan")]
    products = open_tables(spark, source)["products"]
    return products.select("product_id", "product_name", "price", *flags)


def late_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that were delivered after their deadline."""
    return open_tables(spark, source)["delivery_orders"].filter(is_late())


def contradictory_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that are finished but undelivered, or cancelled but delivered."""
    finished_undelivered = has_state(domain.FINISHED) & ~is_delivered()
    cancelled_delivered = has_state(domain.CANCELLED) & is_delivered()
    return open_tables(spark, source)["delivery_orders"].filter(
        finished_undelivered | cancelled_delivered
    )


def bulk_lines(
    spark: SparkSession, source: Source, *, low: int = 10, high: int = 100
) -> DataFrame:
    """Return order lines whose quantity is between `low` and `high`, inclusive."""
    return open_tables(spark, source)["order_details"].filter(
        col("quantity").between(low, high)
    )


def orders_in_progress(
    spark: SparkSession, source: Source, *, states: Sequence[str] = domain.IN_PROGRESS
) -> DataFrame:
    """Return orders in any of the given states (the pre-delivery states by default)."""
    return open_tables(spark, source)["delivery_orders"].filter(
        col("order_state").isin(*states)
    )


def unformatted_phones(spark: SparkSession, source: Source) -> DataFrame:
    """Return employee phone numbers that have the country code but not the standard format."""
    phone = col("phone")
    employees = denormalize_employees(open_tables(spark, source)).select(
        "emp_id", phone
    )
    return employees.filter(phone.like("+7%") & ~phone.like("+7 (___) ___-__-__"))


def locations_by_street(
    spark: SparkSession, source: Source, *, like: str = "%проспект%"
) -> DataFrame:
    """Return locations whose street matches a LIKE pattern (avenues by default), ignoring case."""
    return open_tables(spark, source)["locations"].filter(col("street").ilike(like))


def unassigned_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-cancelled orders without a courier. A null state counts as not cancelled."""
    needs_courier = col("emp_id").isNull() & ~col("order_state").eqNullSafe(
        domain.CANCELLED
    )
    return open_tables(spark, source)["delivery_orders"].filter(needs_courier)


def delivery_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's delivery status label, taken from the first matching CASE branch."""
    orders = open_tables(spark, source)["delivery_orders"]
    return orders.select("order_id", delivery_status().alias("delivery_status"))


def distinct_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated addresses, treating nulls as equal."""
    locations = open_tables(spark, source)["locations"]
    return locations.select("street", "house_number", "apartment").distinct()
