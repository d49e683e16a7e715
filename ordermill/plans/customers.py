"""Customer address, order and spend reports."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    datediff,
    lit,
    months_between,
    trunc,
)

from ordermill import domain
from ordermill.functions.dates import in_months
from ordermill.functions.money import as_total, decimal_lit, null_to_zero
from ordermill.functions.orders import has_state
from ordermill.functions.text import full_name, contains_ignore_case
from ordermill.operators.changes import delete_where
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.running import with_running_metrics
from ordermill.plans import model
from ordermill.sources import Source, open_tables


def street_addresses(
    spark: SparkSession,
    source: Source,
    *,
    streets: Sequence[str] = ("красноармейская", "кирова"),
) -> DataFrame:
    """Return formatted addresses whose street contains any search term, ignoring case.

    The address is null if the house or apartment number is missing.
    """
    street_filter = reduce(
        operator.or_,
        [contains_ignore_case("street", term) for term in streets],
        lit(False),
    )
    address = concat(
        "street",
        lit(domain.HOUSE_PREFIX),
        "house_number",
        lit(domain.APARTMENT_PREFIX),
        "apartment",
    )
    return (
        open_tables(spark, source)["locations"]
        .filter(street_filter)
        .select(address.alias("address"))
    )


def customers_by_area_season(
    spark: SparkSession,
    source: Source,
    *,
    category: str = domain.PIZZA_STEM,
    area: str = "Октябрьский",
    months: Sequence[int] = domain.EARLY_AUTUMN_MONTHS,
) -> DataFrame:
    """Return distinct names of customers with orders in the given category, area and months.

    `category` is matched as a substring of the category name. Multiple matches raise an error.
    """
    db = open_tables(spark, source)
    products = (
        db["products"]
        .filter(model.build_category_name_filter(db, category))
        .select("product_id")
    )
    locations = (
        model.get_locations_with_area(db)
        .filter(col("area") == area)
        .select("location_id")
    )

    season_orders = db["delivery_orders"].filter(in_months("order_date", months))
    orders = skew_aware_join(season_orders, locations, "location_id", "semi").select(
        "order_id", "cust_id"
    )
    lines = skew_aware_join(db["order_details"], orders, "order_id")
    buyer_ids = (
        model.with_products(db, lines, products, "semi").select("cust_id").distinct()
    )
    return (
        db["customers"]
        .join(buyer_ids, "cust_id")
        .select(full_name().alias("full_name"))
        .distinct()
    )


def big_line_customers(
    spark: SparkSession,
    source: Source,
    *,
    threshold: Decimal = domain.LARGE_LINE_THRESHOLD,
) -> DataFrame:
    """Return orders with a line amount of at least `threshold`, summing only those lines."""
    db = open_tables(spark, source)
    totals = (
        model.with_prices(db, db["order_details"])
        .filter(col("amount") >= decimal_lit(threshold))
        .groupBy("order_id")
        .agg(as_total(F.sum("amount")).alias("total"))
    )
    orders = model.with_customer(
        db, db["delivery_orders"].join(totals, "order_id"), "full_name"
    )
    return orders.select("full_name", col("order_id").cast("string"), "total")


def customer_order_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each customer's orders by date, with days since the previous order and a running total.

    Cancelled and undated orders are excluded. The guest account heavily skews `cust_id`, so
    running metrics are computed in slices instead of one window partition per customer.
    """
    db = open_tables(spark, source)
    dated_orders = db["delivery_orders"].dropna(subset=["cust_id", "order_date"])
    eligible_orders = delete_where(dated_orders, has_state(domain.CANCELLED))
    orders = (
        model.filter_by_known_customers(db, eligible_orders)
        .join(model.order_sums(db), "order_id", "left")
        .select(
            "order_id",
            "cust_id",
            "order_date",
            null_to_zero("order_total").alias("order_total"),
        )
    )
    history = with_running_metrics(
        orders,
        "cust_id",
        ["order_date", "order_id"],
        total_of="order_total",
        skew_from=eligible_orders,
    )
    gap_days = datediff(col("order_date").cast("date"), col("previous").cast("date"))
    return history.select(
        "order_id",
        "cust_id",
        col("position").alias("order_rank"),
        gap_days.alias("days_since_previous"),
        as_total("order_total").alias("order_total"),
        as_total("running_total").alias("running_total"),
    )


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month.

    Cancelled and undated orders are excluded. Orders are pre-aggregated by customer and month
    before the per-customer join and window to avoid skew from the guest account.
    """
    db = open_tables(spark, source)
    dated_orders = db["delivery_orders"].dropna(subset=["cust_id", "order_date"])
    active_months = (
        delete_where(dated_orders, has_state(domain.CANCELLED))
        .join(model.order_sums(db), "order_id", "left")
        .groupBy(
            "cust_id", trunc(col("order_date").cast("date"), "month").alias("month")
        )
        .agg(count("*").alias("orders"), F.sum("order_total").alias("amount"))
        .join(db["customers"], "cust_id", "semi")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("cust_id")))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_metrics = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        as_total(null_to_zero(F.sum("amount"))).alias("spend"),
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "order_count",
        "spend",
    )
