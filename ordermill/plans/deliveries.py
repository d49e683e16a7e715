"""Delivery reports and courier on-time performance."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from ordermill import domain
from ordermill.functions.dates import seconds_between, year_and_month
from ordermill.functions.money import as_total, decimal_lit, null_to_zero
from ordermill.functions.orders import (
    delivery_status,
    has_state,
    is_delivered,
    is_late,
    is_on_time,
)
from ordermill.functions.text import full_name
from ordermill.operators.ranking import get_top_with_ties
from ordermill.operators.skew import largest, repartition_by_row_count
from ordermill.plans import model
from ordermill.sources import Source, Tables, open_tables
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import overlay_tables

# Intermediate table that both delivery reports can share.
_DELIVERIES_TABLE = "_deliveries"


def delivery_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return courier, customer, total and status for orders with lines and a known customer."""
    return _deliveries(open_tables(spark, source)).drop("assigned")


def delivery_report_assigned(
    spark: SparkSession, source: Source, *, delivered_only: bool = False
) -> DataFrame:
    """Return the delivery report for assigned orders, including undelivered ones by default."""
    assigned_orders = (
        _deliveries(open_tables(spark, source)).filter("assigned").drop("assigned")
    )
    return assigned_orders.filter(is_delivered()) if delivered_only else assigned_orders


def with_shared_deliveries(db: Tables) -> Tables:
    """Add a materialized deliveries table so the joins run once for both delivery reports."""
    return overlay_tables(
        db, {_DELIVERIES_TABLE: materialize(_deliveries(db), "deliveries", "zstd")}
    )


def top_on_time_courier(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name of the courier with the most on-time deliveries, including ties."""
    db = open_tables(spark, source)
    counts = (
        db["delivery_orders"]
        .groupBy("emp_id")
        .agg(count_if(is_on_time()).alias("on_time"))
    )
    couriers = counts.join(_get_courier_names(db), "emp_id")
    return get_top_with_ties(couriers, "on_time").select("courier_name")


def top_courier_by_area_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the courier with the most on-time deliveries per area and month, including ties."""
    db = open_tables(spark, source)
    couriers = (
        model.with_area(
            db, db["delivery_orders"].filter(is_on_time()).dropna(subset="emp_id")
        )
        .groupBy("area", *year_and_month("delivery_date"), "emp_id")
        .agg(count("*").alias("on_time_orders"))
        .join(_get_courier_names(db), "emp_id")
        .select("area", "year", "month", "emp_id", "courier_name", "on_time_orders")
    )
    return get_top_with_ties(couriers, "on_time_orders", ["area", "year", "month"])


def courier_scorecard(
    spark: SparkSession,
    source: Source,
    *,
    late_factor: Decimal = domain.LATE_DISCOUNT_FACTOR
) -> DataFrame:
    """Return monthly delivery counts, average delay and late discount cost for each courier."""
    db = open_tables(spark, source)
    orders = db["delivery_orders"].dropna(subset=["emp_id", "order_date"])
    discounted_lines = model.filter_lines_by_orders(
        db, orders.filter(is_late() & has_state(domain.FINISHED))
    )
    delay = when(is_late(), seconds_between("delivery_date", "exec_date"))
    discount = null_to_zero(F.sum("order_total")) * (1 - decimal_lit(late_factor))
    return (
        orders.join(model.order_sums(db, discounted_lines), "order_id", "left")
        .groupBy("emp_id", *year_and_month("order_date"))
        .agg(
            count("*").alias("assigned"),
            count_if(is_on_time()).alias("on_time"),
            count_if(is_late()).alias("late"),
            count_if(~is_delivered()).alias("undelivered"),
            try_divide(F.sum(delay).cast("double"), count(delay)).alias(
                "avg_delay_seconds"
            ),
            as_total(discount).alias("late_discount"),
        )
        .join(db["employees"].select("emp_id"), "emp_id")
    )


def _get_courier_names(db: Tables) -> DataFrame:
    return db["employees"].select("emp_id", full_name().alias("courier_name"))


def _deliveries(db: Tables) -> DataFrame:
    """Return the delivery report rows, with `assigned` true for orders with a known courier."""
    if _DELIVERIES_TABLE in db:
        return db[_DELIVERIES_TABLE]
    orders = db["delivery_orders"]
    totals = model.order_sums(db, how="left")
    larger_table = largest(db["order_details"], orders)
    with_totals = orders.join(
        repartition_by_row_count(totals, "order_id", like=larger_table), "order_id"
    )
    # A courier whose name is incomplete is shown as null, not as unassigned.
    couriers = _get_courier_names(db).withColumn("assigned", lit(True))
    employee = when(col("assigned"), col("courier_name")).otherwise(domain.UNASSIGNED)
    with_customers = model.with_customer(db, with_totals, "customer")
    return model.with_courier(db, with_customers, couriers, "left").select(
        "order_id",
        employee.alias("employee"),
        "customer",
        as_total("order_total").alias("total"),
        "exec_date",
        delivery_status().alias("delivery_status"),
        "assigned",
    )
