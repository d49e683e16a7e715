"""Table relationships and joins shared across jobs. Both schema versions are supported."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, when
from pyspark.sql.types import BooleanType, NumericType

from ordermill.functions.money import line_amount, sum_line_amounts
from ordermill.functions.text import full_name, contains_ignore_case
from ordermill.operators.joins import (
    JoinType,
    build_key_range_filter,
    skew_aware_join,
    get_single_value,
    skew_split_join,
)
from ordermill.operators.skew import (
    get_bucket_count,
    fits_broadcast,
    hot_keys,
    is_null_hot,
    record_statistics,
    aggregate_by_key,
    repartition_by_row_count,
    row_count,
    precompute_hot_keys,
)
from ordermill.sources import Tables
from ordermill.sources.scratch import materialize_bucketed
from ordermill.sources.tables import overlay_tables

# Shared intermediate table: every order line, joined to the product columns listed below.
_JOINED_LINES = "_joined_lines"
_JOINED_COLUMNS = ("price", "category_id", "hot", "vegan")
# Shared intermediate table: per-order totals and the count of lines with a known product.
_ORDER_SUMS = "_order_sums"


def with_shared_lines(db: Tables) -> Tables:
    """Return `db` with the join of order lines to products materialized for reuse across reports.

    The result is bucketed by `order_id` so reports do not shuffle it again. A hot key would skew
    its bucket, so in that case `db` is returned unchanged and each report handles the skew itself.
    """
    lines = db["order_details"]
    if (
        fits_broadcast(lines)
        or hot_keys(lines, "order_id")
        or is_null_hot(lines, "order_id")
    ):
        return db
    joined_lines = materialize_bucketed(
        _joined_lines(db), "joined-lines", get_bucket_count(lines), "order_id"
    )
    bucketed_lines = joined_lines.select(*lines.columns)
    record_statistics(bucketed_lines, row_count(lines), lines)
    return overlay_tables(
        db, {_JOINED_LINES: joined_lines, "order_details": bucketed_lines}
    )


def with_shared_order_totals(db: Tables) -> Tables:
    """Return `db` with per-order totals materialized for reuse across reports.

    The totals are bucketed by `order_id`. A hot key aggregates to one row, so it causes no skew.
    """
    lines = db["order_details"]
    if fits_broadcast(lines):
        return db
    totals = _sum_by_order(
        db, lines, _joined_lines(db), count("is_known").alias("known_lines")
    )
    bucketed_totals = materialize_bucketed(
        totals, "order-sums", get_bucket_count(lines), "order_id"
    )
    return overlay_tables(db, {_ORDER_SUMS: bucketed_totals})


def precompute_order_hot_keys(db: Tables, *parents: str) -> None:
    """Detect hot join keys for the given parent tables in a single scan of the orders."""
    join_keys = [
        db[parent].columns[0] for parent in parents if not fits_broadcast(db[parent])
    ]
    precompute_hot_keys(db["delivery_orders"], *join_keys)


def build_category_filter(db: Tables, condition: Column, description: str) -> Column:
    """Build a filter for the single matching category. If there is none, it selects no rows."""
    category_id = get_single_value(
        db["categories"].filter(condition), "category_id", description
    )
    return col("category_id") == lit(category_id)


def build_category_name_filter(db: Tables, term: str) -> Column:
    """Build a filter for the single category whose name contains `term`."""
    description = f"category whose name contains {term!r}"
    return build_category_filter(
        db, contains_ignore_case("category_name", term), description
    )


def get_products_in_categories(db: Tables, term: str) -> DataFrame:
    """Return the products in any category whose name contains `term`."""
    categories = (
        db["categories"]
        .filter(contains_ignore_case("category_name", term))
        .select("category_id")
    )
    return skew_aware_join(db["products"], categories, "category_id", "semi")


def get_categorized_products(db: Tables, how: JoinType = "inner") -> DataFrame:
    """Return products with their `category_name`."""
    return with_category(db, db["products"], how)


def with_category(db: Tables, rows: DataFrame, how: JoinType = "inner") -> DataFrame:
    """Add `category_name` to `rows` by joining on the product's `category_id`."""
    return skew_aware_join(
        rows, db["categories"], "category_id", how, skew_from=db["products"]
    )


def filter_lines_by_orders(
    db: Tables, orders: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Filter `lines` (default: all order lines) to those belonging to `orders`.

    Applied last, this leaves the lines partitioned for aggregation by order. A semi-join would not,
    because Spark pushes it down. When `orders` is small, Spark pushes a runtime filter to the scan.
    """
    all_lines = db["order_details"]
    lines = all_lines if lines is None else lines
    return skew_aware_join(
        lines, orders.select("order_id"), "order_id", skew_from=all_lines
    )


def get_lines_in_order_range(db: Tables, orders: DataFrame) -> DataFrame:
    """Return the order lines within the `order_id` range of `orders`.

    IDs increase roughly with time, so the scan for a single time range skips most historical data.
    """
    return db["order_details"].filter(build_key_range_filter(orders, "order_id"))


def with_products(
    db: Tables, lines: DataFrame, products: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join order lines to a table that has at most one row per product.

    The few products on the common menu account for about half of all lines. Lines with these hot
    keys avoid the shuffle even when `products` exceeds the broadcast threshold.
    """
    if fits_broadcast(products) or _fits_broadcast(products, db["products"]):
        return lines.join(broadcast(products), "product_id", how)
    if lines is db["order_details"]:
        return skew_split_join(lines, products, "product_id", how)
    return skew_aware_join(
        lines, products, "product_id", how, skew_from=db["order_details"]
    )


def get_lines_with_known_products(db: Tables) -> DataFrame:
    """Return the order lines that reference an existing product."""
    return with_products(
        db, db["order_details"], db["products"].select("product_id"), "semi"
    )


def with_prices(
    db: Tables, lines: DataFrame, *columns: str, how: JoinType = "inner"
) -> DataFrame:
    """Add the product's `price`, the given product columns and the line `amount` to `lines`."""
    has_shared_lines = _JOINED_LINES in db and lines is db["order_details"]
    if (
        has_shared_lines
        and how in ("inner", "left")
        and set(columns) <= set(_JOINED_COLUMNS)
    ):
        joined = db[_JOINED_LINES].filter(lit(how == "left") | col("is_known"))
        return joined.select(
            *lines.columns, "price", *columns, line_amount().alias("amount")
        )
    products = db["products"].select("product_id", "price", *columns)
    return with_products(db, lines, products, how).withColumn("amount", line_amount())


def with_product_flag(
    db: Tables,
    lines: DataFrame,
    name: str,
    category_filter: Column,
    flag_filter: Column,
) -> DataFrame:
    """Add a column `name` that is true if the line's product matches both filters, else null."""
    flag_column = lit(True).alias(name)
    if (
        _JOINED_LINES in db
        and lines is db["order_details"]
        and fits_broadcast(db["categories"])
    ):
        matching_categories = (
            db["categories"].filter(category_filter).select("category_id", flag_column)
        )
        joined = skew_aware_join(
            db[_JOINED_LINES], matching_categories, "category_id", "left"
        )
        return joined.select(*lines.columns, when(flag_filter, col(name)).alias(name))
    matching_products = (
        get_categorized_products(db)
        .filter(category_filter & flag_filter)
        .select("product_id", flag_column)
    )
    return with_products(db, lines, matching_products, "left")


def partition_lines_by_order(
    db: Tables, derived_columns: dict[str, Column]
) -> DataFrame:
    """Return lines with an order ID and a known product, plus derived product and category columns.

    The result is partitioned for aggregation by order. After a join on product, partial aggregation
    would barely reduce the data and would hold a wide buffer for nearly every line alongside the
    join's sorted rows. It is only needed when `order_id` has hot keys.
    """
    all_lines = db["order_details"]
    if _JOINED_LINES in db:
        matched_lines = db[_JOINED_LINES].filter("is_known").dropna(subset="order_id")
        categorized_lines = skew_aware_join(
            matched_lines, db["categories"], "category_id", "left"
        )
        return categorized_lines.withColumns(derived_columns).select(
            *all_lines.columns, *derived_columns
        )
    products = (
        get_categorized_products(db, "left")
        .withColumns(derived_columns)
        .select("product_id", *derived_columns)
    )
    lines = with_products(db, all_lines, products).dropna(subset="order_id")
    if fits_broadcast(all_lines) or hot_keys(all_lines, "order_id"):
        return lines
    return repartition_by_row_count(lines, "order_id", like=all_lines)


def order_sums(
    db: Tables, lines: DataFrame | None = None, how: JoinType = "inner"
) -> DataFrame:
    """Return `line_count` and `order_total` per `order_id` for `lines` (default: all order lines).

    Joining orders to these totals instead of their lines keeps the join one-to-one. With
    `how="left"`, lines with unknown products are also counted.
    """
    all_lines = db["order_details"]
    lines = all_lines if lines is None else lines
    if _ORDER_SUMS in db and lines is all_lines and how in ("inner", "left"):
        line_count = col("line_count" if how == "left" else "known_lines")
        totals = db[_ORDER_SUMS].filter(line_count > 0)
        return totals.select("order_id", line_count.alias("line_count"), "order_total")
    return _sum_by_order(db, lines, with_prices(db, lines, how=how))


def get_locations_with_area(db: Tables) -> DataFrame:
    """Return locations with their `area` name, which version 2 stores in a separate table."""
    locations = db["locations"]
    if "area" in locations.columns:
        return locations
    area_id = col("area_id").cast(locations.schema["area_id"].dataType)
    areas = db["areas"].select(area_id.alias("area_id"), col("area_name").alias("area"))
    return skew_aware_join(locations, areas, "area_id", "left").drop("area_id")


def with_area(db: Tables, orders: DataFrame, how: JoinType = "inner") -> DataFrame:
    """Add the delivery `area` to `orders`."""
    areas = get_locations_with_area(db).select("location_id", "area")
    return _join_orders(db, orders, areas, "location_id", how)


def with_customer(
    db: Tables, orders: DataFrame, name: str, how: JoinType = "inner"
) -> DataFrame:
    """Add the customer's full name to `orders` in the column given by `name`."""
    customers = db["customers"].select("cust_id", full_name().alias(name))
    return _join_orders(db, orders, customers, "cust_id", how)


def filter_by_known_customers(db: Tables, orders: DataFrame) -> DataFrame:
    """Return the orders that reference an existing customer."""
    customers = db["customers"].select("cust_id")
    return _join_orders(db, orders, customers, "cust_id", "semi")


def with_courier(
    db: Tables, orders: DataFrame, staff: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Join `orders` to `staff` on `emp_id`."""
    return _join_orders(db, orders, staff, "emp_id", how)


def _joined_lines(db: Tables) -> DataFrame:
    """Return all lines with the shared product columns. `is_known` is null for unmatched lines."""
    if _JOINED_LINES in db:
        return db[_JOINED_LINES]
    products = db["products"].select(
        "product_id", *_JOINED_COLUMNS, lit(True).alias("is_known")
    )
    return with_products(db, db["order_details"], products, "left")


def _sum_by_order(
    db: Tables, lines: DataFrame, priced_lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate `priced_lines` (`lines` joined to their prices) by order."""
    all_lines = db["order_details"]
    aggs = (
        count("*").alias("line_count"),
        sum_line_amounts().alias("order_total"),
        *extra_aggs,
    )
    if _JOINED_LINES in db and lines is all_lines:
        # Shared lines are already bucketed by order, with each bucket at the target partition size.
        return priced_lines.groupBy("order_id").agg(*aggs)
    return aggregate_by_key(priced_lines, "order_id", *aggs, like=all_lines)


def _join_orders(
    db: Tables, orders: DataFrame, parents: DataFrame, key: str, how: JoinType
) -> DataFrame:
    spread_by = "order_id" if "order_id" in orders.columns else None
    return skew_aware_join(
        orders, parents, key, how, skew_from=db["delivery_orders"], spread_by=spread_by
    )


def _fits_broadcast(products: DataFrame, base_products: DataFrame) -> bool:
    """Return whether the derived `products` can be broadcast, assuming the base table's row count.

    Spark estimates the size of products joined to categories as a cross product. Added numeric and
    boolean columns are fixed-width, so they can be sized on the base table instead; strings cannot.
    """
    added_fields = [
        field for field in products.schema if field.name not in base_products.columns
    ]
    if not all(
        isinstance(field.dataType, NumericType | BooleanType) for field in added_fields
    ):
        return False
    placeholders = {
        field.name: lit(None).cast(field.dataType) for field in added_fields
    }
    return fits_broadcast(
        base_products.withColumns(placeholders).select(*products.columns)
    )
