"""Order total and revenue reports.

Order lines do not store a price, so all amounts are based on current product prices.
"""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    lit,
    row_number,
    when,
)

from ordermill import domain
from ordermill.functions.dates import in_months, month_name, year_and_month
from ordermill.functions.money import (
    as_total,
    decimal_lit,
    null_to_zero,
    sum_line_amounts,
    whole_percent,
)
from ordermill.functions.orders import earned, has_state, is_late, state_mentions
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.ranking import get_top_n_per_group, get_top_with_ties
from ordermill.plans import model
from ordermill.plans.updates import build_price_increase
from ordermill.sources import Source, Tables, open_tables
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import overlay_tables


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total for each order id that has a line with a known product."""
    return model.order_sums(open_tables(spark, source)).select(
        col("order_id").cast("string").alias("order_number"),
        as_total("order_total").alias("order_total"),
    )


def monthly_summary(
    spark: SparkSession,
    source: Source,
    *,
    late_factor: Decimal = domain.LATE_DISCOUNT_FACTOR,
    by_year: bool = False,
    count: Literal["lines", "orders"] = "lines",
    exact_states: bool = False,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Return monthly volume, finished and cancelled percentages, and revenue net of late discounts.

    The defaults preserve the report's established behavior, and each option overrides one rule:

    - Each month is aggregated across years and labelled with the latest year (`by_year`).
    - Volume and percentages count order lines (`count`).
    - States are matched by substring, so 'PENDING' counts as finished (`exact_states`).
    - Revenue is null unless a month has both on-time and late sales (`missing_as_zero`).
    """
    db = open_tables(spark, source)
    states = {"finished": domain.FINISHED, "cancelled": domain.CANCELLED}
    matches_state = (
        partial(has_state, ignore_case=True) if exact_states else state_mentions
    )
    # Project orders down to keys and flags before the join to reduce the shuffle size.
    orders = db["delivery_orders"].select(
        "order_id",
        *year_and_month("order_date"),
        *[matches_state(state).alias(name) for name, state in states.items()],
        is_late().alias("late"),
    )

    weight = {"lines": col("line_count"), "orders": lit(1)}[count]
    metrics = {"total_orders": F.sum(weight)}
    for name in states:
        percentage = whole_percent(
            F.sum(when(col(name), weight).otherwise(0)), F.sum(weight)
        )
        metrics[f"{name}_orders"] = concat(percentage, lit("%"))

    on_time_sales, late_sales = (
        F.sum(when(col("finished") & condition, col("order_total")))
        for condition in (~col("late"), col("late"))
    )
    if missing_as_zero:
        on_time_sales = null_to_zero(on_time_sales)
        late_sales = null_to_zero(late_sales)
    metrics["revenue"] = as_total(on_time_sales + late_sales * decimal_lit(late_factor))
    return _aggregate_by_month(
        orders.join(model.order_sums(db), "order_id"), metrics, by_year
    )


def monthly_summary_by_year(
    spark: SparkSession,
    source: Source,
    *,
    late_factor: Decimal = domain.LATE_DISCOUNT_FACTOR,
) -> DataFrame:
    """Return the order count, finished and cancelled percentages, and revenue by year and month.

    Unlike `monthly_summary`, this counts each order once, including orders without lines.
    """
    db = open_tables(spark, source)
    orders = db["delivery_orders"].join(model.order_sums(db), "order_id", "left")
    total_orders = col("total_orders")
    return summarize_orders(
        orders.groupBy(*year_and_month("order_date")), late_factor
    ).select(
        "year",
        "month",
        "total_orders",
        whole_percent(col("finished_orders"), total_orders).alias("finished_pct"),
        whole_percent(col("cancelled_orders"), total_orders).alias("cancelled_pct"),
        as_total("exact_revenue").alias("revenue"),
    )


def summarize_orders(
    grouped_orders: GroupedData, late_factor: Decimal = domain.LATE_DISCOUNT_FACTOR
) -> DataFrame:
    """Compute order counts and unrounded revenue per group. Requires an `order_total` column."""
    is_finished = has_state(domain.FINISHED, ignore_case=True)
    revenue = when(is_finished, earned(col("order_total"), is_late(), late_factor))
    return grouped_orders.agg(
        F.count("*").alias("total_orders"),
        count_if(is_finished).alias("finished_orders"),
        count_if(has_state(domain.CANCELLED, ignore_case=True)).alias(
            "cancelled_orders"
        ),
        null_to_zero(F.sum(revenue)).alias("exact_revenue"),
    )


def monthly_max_order(
    spark: SparkSession, source: Source, *, by_year: bool = False
) -> DataFrame:
    """Return the highest total among orders due in each month, across years unless `by_year`."""
    db = open_tables(spark, source)
    orders = db["delivery_orders"].select("order_id", *year_and_month("delivery_date"))
    metrics = {"max_total": as_total(F.max("order_total"))}
    return _aggregate_by_month(
        orders.join(model.order_sums(db), "order_id"), metrics, by_year
    )


def monthly_top_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest-value order due in each year and month, including ties."""
    db = open_tables(spark, source)
    orders = (
        db["delivery_orders"]
        .dropna(subset="delivery_date")
        .join(model.order_sums(db), "order_id")
        .select(*year_and_month("delivery_date"), "order_id", "cust_id", "order_total")
    )
    top_orders = get_top_with_ties(orders, "order_total", ["year", "month"])
    return top_orders.withColumn("order_total", as_total("order_total"))


def large_orders(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[int] = domain.LATE_SUMMER_MONTHS,
    threshold: Decimal = domain.LARGE_ORDER_THRESHOLD,
    date_column: str = "delivery_date",
) -> DataFrame:
    """Return the total, distinct product count and quantity of each large order due in `months`."""
    orders = _aggregate_large_orders(
        open_tables(spark, source), months, threshold, date_column
    )
    quantity = col("total_quantity").alias("total_quantity_of_products")
    return orders.select("order_total", "distinct_products", quantity)


def large_orders_by_category(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[int] = domain.LATE_SUMMER_MONTHS,
    threshold: Decimal = domain.LARGE_ORDER_THRESHOLD,
    date_column: str = "delivery_date",
) -> DataFrame:
    """Return the total, distinct category count and quantity of each large order due in `months`."""
    orders = _aggregate_large_orders(
        open_tables(spark, source), months, threshold, date_column
    )
    quantity = col("total_quantity").alias("total_quantity_of_products")
    return orders.select("order_total", "distinct_categories", quantity)


def large_orders_placed(
    spark: SparkSession,
    source: Source,
    *,
    months: Sequence[int] = domain.LATE_SUMMER_MONTHS,
    threshold: Decimal = domain.LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Return the id and metrics of each large order placed, rather than due, in `months`."""
    return _aggregate_large_orders(
        open_tables(spark, source), months, threshold, "order_date"
    )


def with_shared_large_orders(db: Tables) -> Tables:
    """Return the tables plus a materialized aggregate shared by both default large-order reports."""
    options = domain.LATE_SUMMER_MONTHS, domain.LARGE_ORDER_THRESHOLD, "delivery_date"
    order_metrics = materialize(_aggregate_large_orders(db, *options), "large-orders")
    return overlay_tables(db, {_get_large_orders_table_name(*options): order_metrics})


def top_products_by_category(
    spark: SparkSession, source: Source, *, places: int = 3
) -> DataFrame:
    """Return the top products by finished-order revenue per category and year, including ties."""
    db = open_tables(spark, source)
    finished_orders = (
        db["delivery_orders"]
        .filter(has_state(domain.FINISHED))
        .dropna(subset="order_date")
    )
    order_years = finished_orders.select("order_id", F.year("order_date").alias("year"))
    # Pre-aggregate units before the price join, reducing a skewed product key to one row per year.
    product_sales = (
        skew_aware_join(
            db["order_details"].dropna(subset="quantity"), order_years, "order_id"
        )
        .groupBy("product_id", "year")
        .agg(F.sum("quantity").alias("units"))
        .join(model.get_categorized_products(db).dropna(subset="price"), "product_id")
        .select(
            "year",
            "category_id",
            "category_name",
            "product_id",
            "product_name",
            "units",
            as_total(col("price") * col("units")).alias("revenue"),
        )
    )
    return get_top_n_per_group(
        product_sales, "revenue", ["year", "category_id"], places
    )


def area_category_revenue(
    spark: SparkSession,
    source: Source,
    *,
    late_factor: Decimal = domain.LATE_DISCOUNT_FACTOR,
) -> DataFrame:
    """Return order counts and revenue net of late discounts by area and category, with subtotals.

    An order has one area but may span several categories. Flagging its first category makes order
    counts additive for the subtotals. Distinct counts would instead duplicate every order line
    for each grouping set.
    """
    db = open_tables(spark, source)
    priced_lines = model.with_prices(db, db["order_details"], "category_id").dropna(
        subset=["price", "quantity"]
    )
    order_window = Window.partitionBy("order_id").orderBy("category_name")
    order_category_totals = (
        model.with_category(db, priced_lines, "left")
        .groupBy("order_id", "category_name")
        .agg(sum_line_amounts().alias("amount"))
        .withColumn("is_first", row_number().over(order_window) == 1)
    )
    finished_orders = db["delivery_orders"].filter(
        has_state(domain.FINISHED) & is_late().isNotNull()
    )
    orders = finished_orders.select("order_id", "location_id", is_late().alias("late"))
    area_category_totals = (
        order_category_totals.join(model.with_area(db, orders, "left"), "order_id")
        .groupBy("area", "category_name")
        .agg(
            F.count("*").alias("orders"),
            count_if("is_first").alias("firsts"),
            F.sum(earned(col("amount"), col("late"), late_factor)).alias("earned"),
        )
    )
    level = lit(["area_category", "area", "category", "total"])[grouping_id()]
    spans_all_categories = grouping("category_name") == 1
    return (
        area_category_totals.cube("area", "category_name")
        .agg(
            level.alias("level"),
            when(spans_all_categories, F.sum("firsts"))
            .otherwise(F.sum("orders"))
            .alias("order_count"),
            as_total(F.sum("earned")).alias("revenue"),
        )
        .select("level", "area", "category_name", "order_count", "revenue")
    )


def reprice_revenue_impact(
    spark: SparkSession,
    source: Source,
    *,
    category: str = domain.DESSERT,
    factor: Decimal = domain.DESSERT_MARKUP_FACTOR,
) -> DataFrame:
    """Return the monthly impact of a category price increase on historical revenue and orders."""
    db = open_tables(spark, source)
    is_affected, new_price = build_price_increase(db, category, factor)
    old_price = col("price")
    price_versions = {
        "before": old_price,
        "after": when(is_affected, new_price).otherwise(old_price),
    }
    prices = db["products"].dropna(subset="price").withColumns(price_versions)
    prices = prices.select("product_id", *price_versions)
    totals_by_order = (
        model.with_products(db, db["order_details"], prices)
        .dropna(subset="quantity")
        .groupBy("order_id")
        .agg(*[sum_line_amounts(version).alias(version) for version in price_versions])
    )
    finished_orders = (
        db["delivery_orders"]
        .filter(has_state(domain.FINISHED))
        .dropna(subset="order_date")
    )
    return (
        finished_orders.join(totals_by_order, "order_id")
        .groupBy(*year_and_month("order_date"))
        .agg(
            as_total(F.sum("before")).alias("revenue_before"),
            as_total(F.sum("after")).alias("revenue_after"),
            count_if(col("before") != col("after")).alias("orders_changed"),
        )
    )


def _aggregate_by_month(
    orders: DataFrame, metrics: dict[str, Column], by_year: bool
) -> DataFrame:
    """Aggregate `metrics` by month, labelling each group with its latest year and the month name."""
    totals = orders.groupBy(["year", "month"] if by_year else ["month"]).agg(
        F.max("year").alias("latest_year"),
        *[expr.alias(name) for name, expr in metrics.items()],
    )
    year = col("latest_year").cast("string").alias("year")
    return totals.select(year, month_name("month").alias("month_name"), *metrics)


def _get_large_orders_table_name(
    months: Sequence[int], threshold: Decimal, date_column: str
) -> str:
    """Return the name of the intermediate table that reports with these options can share."""
    return f"_orders_over_{threshold}_by_{date_column}_in_{sorted(months)}"


def _aggregate_large_orders(
    db: Tables, months: Sequence[int], threshold: Decimal, date_column: str
) -> DataFrame:
    """Compute all metrics for orders above `threshold` in `months`. Spark prunes unused metrics.

    Orders are joined last so that all aggregations reuse that join's shuffle on `order_id`.
    """
    if (
        shared_table := _get_large_orders_table_name(months, threshold, date_column)
    ) in db:
        return db[shared_table]
    orders = db["delivery_orders"].filter(in_months(date_column, months))
    return (
        model.filter_lines_by_orders(
            db, orders, model.with_prices(db, db["order_details"], "category_id")
        )
        .groupBy("order_id", "product_id", "category_id")
        .agg(sum_line_amounts().alias("amount"), F.sum("quantity").alias("units"))
        .groupBy("order_id")
        .agg(
            as_total(F.sum("amount")).alias("order_total"),
            F.count("*").alias("distinct_products"),
            count_distinct("category_id").alias("distinct_categories"),
            F.sum("units").alias("total_quantity"),
        )
        .filter(col("order_total") > decimal_lit(threshold))
    )
