"""Menu search and price analysis jobs."""

import logging
from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide, when

from ordermill import domain
from ordermill.errors import IntegrityError
from ordermill.functions.money import (
    CENT,
    PRICE_TYPE,
    decimal_lit,
    leading_place_value,
    mean_amount,
)
from ordermill.functions.orders import is_flagged, is_hot_or_vegan
from ordermill.functions.text import contains_ignore_case
from ordermill.plans import model
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.store import TableStore

log = logging.getLogger(__name__)

PRICE_ERRORS_TABLE = "price_errors"


class Markups(NamedTuple):
    """Markup rates for products flagged as hot, vegan or both."""

    hot: Decimal
    vegan: Decimal
    both: Decimal


# Markups included in listed prices, net price caps by category, and the cap for other categories.
MARKUPS = Markups(hot=Decimal("0.015"), vegan=Decimal("0.01"), both=Decimal("0.02"))
PRICE_CAPS = {domain.PIZZA_ID: 500, domain.ROLL_ID: 180}
DEFAULT_PRICE_CAP = 60


def products_in_category(
    spark: SparkSession, source: Source, *, category_id: int = domain.PIZZA_ID
) -> DataFrame:
    """Return all products with the given `category_id`."""
    return open_tables(spark, source)["products"].filter(
        col("category_id") == category_id
    )


def products_mentioning(
    spark: SparkSession, source: Source, *, term: str = "моцарелла"
) -> DataFrame:
    """Return products whose description contains `term` (default: mozzarella), ignoring case."""
    products = open_tables(spark, source)["products"]
    return products.filter(contains_ignore_case("description", term)).select(
        "product_name", "description"
    )


def flagged_products_mentioning(
    spark: SparkSession,
    source: Source,
    *,
    category_id: int = domain.PIZZA_ID,
    term: str = "базилик",
) -> DataFrame:
    """Return a category's hot or vegan products with `term` (default: basil) in the description."""
    return (
        products_in_category(spark, source, category_id=category_id)
        .filter(is_hot_or_vegan() & contains_ignore_case("description", term))
        .select("product_name", "description", "category_id")
    )


def price_band_products(
    spark: SparkSession,
    source: Source,
    *,
    category_id: int = domain.PIZZA_ID,
    low: Decimal = Decimal(460),
    high: Decimal = Decimal(510),
    vegan_high: Decimal = Decimal(560),
    strict: bool = False,
) -> DataFrame:
    """Return a category's non-vegan products in a price band, plus all vegan ones in a wider band.

    With `strict`, return only the hot products in that category, whether or not they are vegan.
    """
    in_category = col("category_id") == category_id
    price = col("price")
    non_vegan_filter = (
        in_category & (col("vegan") == domain.FLAG_CLEAR) & (price <= decimal_lit(high))
    )
    vegan_filter = is_flagged("vegan") & (price <= decimal_lit(vegan_high))
    products = open_tables(spark, source)["products"]
    products = products.filter(
        (price >= decimal_lit(low)) & (non_vegan_filter | vegan_filter)
    )
    if strict:
        products = products.filter(in_category & is_flagged("hot"))
    return products.select("product_name", "price", "hot", "vegan")


def price_headroom(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    true_percent: bool = False,
    fail_on_errors: bool = False,
) -> DataFrame:
    """Return the largest increase for each price that leaves its leading digit unchanged.

    `raise_exact` is the increase including cents, and `raise_whole` is its floor. `raise_pct` is
    the increase divided by the price and scaled by the leading digit's place value, so it is a
    percentage only for prices in the hundreds. Set `true_percent` to always scale by 100.

    Non-positive prices have no leading digit. These products get null results, are logged and are
    written to `price_errors`. With `fail_on_errors`, they raise `IntegrityError` instead.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    staged_errors = store.stage(PRICE_ERRORS_TABLE, price_errors(db))
    if staged_errors.rows and fail_on_errors:
        raise IntegrityError(
            f"{staged_errors.rows} products are priced at zero or less"
        )
    store.commit({PRICE_ERRORS_TABLE: staged_errors})
    log_price_errors(store)
    return compute_price_headroom(db, true_percent)


def price_errors(db: Tables) -> DataFrame:
    """The products that are priced at zero or less."""
    return (
        db["products"]
        .filter(col("price") <= 0)
        .select("product_id", "product_name", "price")
    )


def log_price_errors(store: TableStore) -> None:
    """Log the row count and location of the `price_errors` table if it is not empty."""
    if count := store.stored[PRICE_ERRORS_TABLE].rows:
        message = "%d products are priced at zero or less; see %s in %s"
        log.error(message, count, PRICE_ERRORS_TABLE, store.folder.path)


def compute_price_headroom(db: Tables, true_percent: bool = False) -> DataFrame:
    """Compute the `price_headroom` result without writing or logging price errors."""
    products, price, place_value, headroom = db["products"], *map(
        col, ("price", "unit", "raise_exact")
    )
    # Narrow the precision so the quotient retains enough scale to avoid double rounding.
    scaled_headroom = (headroom * (lit(100) if true_percent else place_value)).cast(
        "decimal(22,4)"
    )
    return (
        products.withColumn("unit", leading_place_value(price))
        .withColumn(
            "raise_exact",
            (place_value - decimal_lit(CENT) - price % place_value).cast(PRICE_TYPE),
        )
        .select(
            "product_name",
            "price",
            F.round(try_divide(scaled_headroom, price), 3)
            .cast("decimal(15,3)")
            .alias("raise_pct"),
            "raise_exact",
            floor(headroom).cast("long").alias("raise_whole"),
        )
    )


def net_price_under_cap(
    spark: SparkSession,
    source: Source,
    *,
    markups: Markups = MARKUPS,
    caps: Mapping[int, int | Decimal] = PRICE_CAPS,
    other_cap: int | Decimal = DEFAULT_PRICE_CAP,
    divide: bool = False,
) -> DataFrame:
    """Return products whose price, net of hot and vegan markups, is within their category's cap.

    The markup is a fraction of the listed price or, with `divide`, a fraction of the net price.
    """
    is_hot = is_flagged("hot")
    is_vegan = is_flagged("vegan")
    markup = (
        when(is_hot & is_vegan, decimal_lit(markups.both))
        .when(is_hot, decimal_lit(markups.hot))
        .when(is_vegan, decimal_lit(markups.vegan))
        .otherwise(decimal_lit(0))
    )
    net_price = col("price") / (1 + markup) if divide else col("price") * (1 - markup)
    category_caps = [
        when(col("category_id") == category_id, decimal_lit(cap))
        for category_id, cap in caps.items()
    ]
    products = open_tables(spark, source)["products"]
    return (
        products.withColumn("cost_price", F.round(net_price, 2).cast(PRICE_TYPE))
        .filter(col("cost_price") <= coalesce(*category_caps, decimal_lit(other_cap)))
        .select("product_name", "description", "price", "cost_price", "hot", "vegan")
    )


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product that has a matching category, with the category name."""
    products = model.get_categorized_products(open_tables(spark, source))
    return products.select("category_name", "product_name", "description")


def bulk_ordered_products(
    spark: SparkSession, source: Source, *, quantity: int = 9
) -> DataFrame:
    """Return the distinct names and prices of products with an order line exceeding `quantity`."""
    db = open_tables(spark, source)
    bulk_product_ids = (
        db["order_details"]
        .filter(col("quantity") > quantity)
        .select("product_id")
        .distinct()
    )
    return (
        db["products"]
        .join(bulk_product_ids, "product_id")
        .select("product_name", "price")
        .distinct()
    )


def avg_price(
    spark: SparkSession, source: Source, *, category: str = domain.PIZZA
) -> DataFrame:
    """Return the mean price across categories whose name contains `category`; null if no prices."""
    products = model.get_products_in_categories(open_tables(spark, source), category)
    return products.agg(mean_amount("price").cast(PRICE_TYPE).alias("avg_price"))


def avg_price_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean price per category name. Categories with the same name form one group."""
    products = model.get_categorized_products(open_tables(spark, source))
    mean_price = mean_amount("price").cast(PRICE_TYPE)
    return products.groupBy("category_name").agg(mean_price.alias("avg_price"))
