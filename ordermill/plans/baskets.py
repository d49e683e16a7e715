"""Market basket analysis: products that are purchased together.

An *anchor* is a product whose co-purchases are analyzed, such as a hot pizza. A *basket* is the set
of distinct known products in one order.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    size,
    when,
)

from ordermill import domain
from ordermill.functions.dates import current_day, in_month_of, in_months
from ordermill.functions.money import as_total, null_to_zero, sum_line_amounts
from ordermill.functions.orders import is_flagged, is_hot_or_vegan
from ordermill.functions.text import contains_ignore_case, text_order
from ordermill.operators.itemsets import frequent_pairs, frequent_sets
from ordermill.operators.joins import filter_groups_with_match
from ordermill.plans import model
from ordermill.sources import Source, Tables, open_tables
from ordermill.sources.scratch import materialize


def copurchased_this_month(
    spark: SparkSession,
    source: Source,
    *,
    today: date | None = None,
    category: str = domain.PIZZA,
    include_anchors: bool = True,
) -> DataFrame:
    """Return the products in this month's orders containing a hot or vegan product in `category`.

    There is one row per product, so names may repeat. Fails if multiple categories match.
    """
    db = open_tables(spark, source)
    category_filter = model.build_category_name_filter(db, category)
    is_current_month = in_month_of(col("order_date"), today or current_day(spark))
    orders_df = db["delivery_orders"].filter(is_current_month)
    lines_df = _get_copurchased_lines(
        db,
        category_filter,
        model.get_lines_in_order_range(db, orders_df),
        orders_df,
        include_anchors,
    )
    return _get_products_for_lines(db, lines_df).select("product_name", "category_name")


def copurchased_in_season(
    spark: SparkSession,
    source: Source,
    *,
    category: str = domain.PIZZA_STEM,
    months: Sequence[int] = domain.SUMMER_MONTHS,
    date_column: str = "delivery_date",
    include_anchors: bool = True,
) -> DataFrame:
    """Return the products in a season's orders containing a hot or vegan product in `category`.

    Results are deduplicated by category name and product name.
    """
    db = open_tables(spark, source)
    category_filter = contains_ignore_case("category_name", category)
    orders_df = db["delivery_orders"].filter(in_months(date_column, months))
    lines_df = _get_copurchased_lines(
        db, category_filter, db["order_details"], orders_df, include_anchors
    )
    return (
        _get_products_for_lines(db, lines_df)
        .select("category_name", "product_name")
        .distinct()
    )


def copurchased_without_anchors(
    spark: SparkSession,
    source: Source,
    *,
    category: str = domain.PIZZA_STEM,
    months: Sequence[int] = domain.SUMMER_MONTHS,
) -> DataFrame:
    """For each non-anchor product, count a season's orders it shares with a hot or vegan pizza."""
    db = open_tables(spark, source)
    category_filter = contains_ignore_case("category_name", category)
    orders_df = db["delivery_orders"].filter(in_months("order_date", months))
    counts_df = (
        _get_copurchased_lines(
            db, category_filter, db["order_details"], orders_df, anchors_too=False
        )
        .distinct()
        .groupBy("product_id")
        .agg(count("*").alias("order_count"))
    )
    products_df = model.get_categorized_products(db)
    return products_df.select("product_id", "product_name", "category_name").join(
        counts_df, "product_id"
    )


def addon_spend(
    spark: SparkSession,
    source: Source,
    *,
    anchor: str = domain.PIZZA_STEM,
    addon: str = domain.DRINK_STEM,
) -> DataFrame:
    """Return the drink spend of each order with a hot pizza, using the report's established rule.

    The rule returns 0 unless the order's highest product id, compared as a string, is a drink.
    If so, drinks are counted once per hot pizza line. Use `addon_spend_exact` for actual spend.
    """
    is_last_product_addon = max_by("is_addon", "text_order")
    lines_df = _get_addon_lines(open_tables(spark, source), anchor, addon)
    orders_df = _aggregate_addon_orders(lines_df, is_last_product_addon.alias("counts"))
    cost = when(col("counts"), col("spend") * col("anchor_lines")).otherwise(0)
    return orders_df.select(as_total(cost).alias("drinks_cost"))


def addon_spend_exact(
    spark: SparkSession,
    source: Source,
    *,
    anchor: str = domain.PIZZA_STEM,
    addon: str = domain.DRINK_STEM,
) -> DataFrame:
    """Return the actual drink spend of each order with a hot pizza."""
    lines_df = _get_addon_lines(open_tables(spark, source), anchor, addon)
    orders_df = _aggregate_addon_orders(
        lines_df.filter(col("is_anchor") | col("is_addon"))
    )
    return orders_df.select(
        "order_id", as_total(null_to_zero("spend")).alias("drinks_cost")
    )


def product_pair_affinity(
    spark: SparkSession, source: Source, *, min_orders: int = 5
) -> DataFrame:
    """Return the product pairs that co-occur in at least `min_orders` baskets, with their lift.

    A lift above 1 means the products co-occur more often than expected if they were independent.
    """
    items_df, basket_count = _materialize_basket_items(open_tables(spark, source))
    pairs_df = frequent_pairs(items_df, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    numerator = col("pair_orders").cast("double") * basket_count
    denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs_df.withColumn("lift", numerator / denominator)


def frequent_baskets(
    spark: SparkSession,
    source: Source,
    *,
    min_orders: int = 10,
    min_share: Decimal = Decimal("0.001"),
) -> DataFrame:
    """Return all frequent product itemsets, as candidates for combo offers.

    An itemset must appear in at least `min_orders` baskets and at least `min_share` of all baskets.
    """
    items_df, basket_count = _materialize_basket_items(open_tables(spark, source))
    return frequent_sets(
        items_df, max(min_orders, ceil(min_share * basket_count))
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        col("support").alias("order_count"),
    )


def _get_copurchased_lines(
    db: Tables,
    category_filter: Column,
    lines_df: DataFrame,
    orders_df: DataFrame,
    anchors_too: bool,
) -> DataFrame:
    """Return `order_id` and `product_id` for the lines of the given orders that contain an anchor.

    Anchors are hot or vegan products in categories matching `category_filter`. They are flagged
    first so that the join and the anchor filter share a single shuffle on `order_id`.
    """
    lines_df = model.with_product_flag(
        db, lines_df, "is_anchor", category_filter, is_hot_or_vegan()
    )
    flagged_df = model.filter_lines_by_orders(db, orders_df, lines_df)
    matched_df = filter_groups_with_match(
        flagged_df, "order_id", col("is_anchor"), db["order_details"]
    )
    return matched_df.filter(lit(anchors_too) | isnull("is_anchor")).select(
        "order_id", "product_id"
    )


def _get_products_for_lines(db: Tables, lines_df: DataFrame) -> DataFrame:
    return model.get_categorized_products(db).join(
        lines_df.select("product_id").distinct(), "product_id"
    )


def _get_addon_lines(db: Tables, anchor: str, addon: str) -> DataFrame:
    """Return order lines with prices and flags for hot anchor and add-on products."""
    product_columns = {
        "price": col("price"),
        "text_order": text_order(col("product_id")),
        "is_anchor": is_flagged("hot") & contains_ignore_case("category_name", anchor),
        "is_addon": contains_ignore_case("category_name", addon),
    }
    return model.partition_lines_by_order(db, product_columns)


def _aggregate_addon_orders(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `anchor_lines` and add-on `spend` for each order with a hot anchor, in one pass."""
    return (
        lines_df.groupBy("order_id")
        .agg(
            count_if("is_anchor").alias("anchor_lines"),
            sum_line_amounts(when(col("is_addon"), col("price"))).alias("spend"),
            *extra_aggs,
        )
        .filter(col("anchor_lines") > 0)
    )


def _materialize_basket_items(db: Tables) -> tuple[DataFrame, int]:
    """Materialize the distinct (`basket`, `item`) pairs and return them with the basket count."""
    lines_df = model.get_lines_with_known_products(db).dropna(subset="order_id")
    items_df = lines_df.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    items_df = materialize(items_df.distinct(), "basket-items")
    return items_df, items_df.select("basket").distinct().count()
