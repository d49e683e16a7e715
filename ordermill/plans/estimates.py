"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle or sort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from ordermill.functions.dates import period_label, seconds_between
from ordermill.plans import model
from ordermill.sources import Source, open_tables

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_customers_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Return order counts and approximate distinct customers per area, monthly and all-time.

    The all-time estimate merges the monthly sketches, so the orders are scanned once.
    """
    db = open_tables(spark, source)
    orders = model.with_area(
        db, db["delivery_orders"].dropna(subset=["order_date", "cust_id"])
    )
    monthly_sketches = orders.groupBy(
        "area", period_label("order_date").alias("month")
    ).agg(
        count("*").alias("orders"),
        hll_sketch_agg("cust_id", HLL_REGISTER_BITS).alias("customers"),
    )
    rollup = monthly_sketches.groupingSets(
        [["area", "month"], ["area"]], "area", "month"
    ).agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
    period = coalesce("month", lit("all")).alias("period")
    return rollup.select("area", period, "order_count", "approx_customers")


def approx_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 order-to-delivery times per area to inform delivery SLAs."""
    db = open_tables(spark, source)
    delivered = db["delivery_orders"].filter(col("exec_date") >= col("order_date"))
    seconds = seconds_between("order_date", "exec_date").cast("double").alias("seconds")
    estimates = percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    area_stats = (
        model.with_area(db, delivered.select("location_id", seconds))
        .groupBy("area")
        .agg(count("*").alias("deliveries"), estimates.alias("estimates"))
    )
    quantile_columns = [
        col("estimates")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return area_stats.select("area", "deliveries", *quantile_columns)


def approx_best_sellers(
    spark: SparkSession, source: Source, *, percent: int = 1
) -> DataFrame:
    """Return products on at least `percent`% of order lines without grouping by every product.

    A Misra-Gries summary yields at most 200 / `percent` candidates with no false negatives.
    A second pass counts the candidates and groups all other products into one bucket, which
    removes false positives and produces exact counts.
    """
    product_id = col("product_id")
    lines = open_tables(spark, source)["order_details"].select(product_id).dropna()
    (candidates,) = lines.freqItems(["product_id"], support=percent / 200).first()
    counts = lines.groupBy(
        when(product_id.isin(candidates), product_id).alias("product_id")
    ).agg(count("*").alias("approx_lines"))
    meets_threshold = col("approx_lines") * 100 >= col("total_lines") * percent
    # The unpartitioned window holds only the candidates and one row for all other products.
    total = F.sum("approx_lines").over(Window.partitionBy())
    return counts.withColumn("total_lines", total).filter(
        meets_threshold & product_id.isNotNull()
    )
