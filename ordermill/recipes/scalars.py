"""String, numeric and date recipes, focusing on where Spark differs from other SQL dialects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    log10,
    lower,
    make_date,
    regexp_extract,
    year,
)

from ordermill import domain
from ordermill.functions.dates import (
    current_day,
    start_of_day,
    month_name,
    year_and_month,
)
from ordermill.functions.money import (
    PRICE_TYPE,
    as_total,
    decimal_lit,
    leading_place_value,
    whole_percent,
    whole_units,
)
from ordermill.functions.orders import is_delivered, is_on_time
from ordermill.functions.text import full_name
from ordermill.plans import model
from ordermill.plans.normalization import denormalize_employees
from ordermill.sources import Source, open_tables


def customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's full name, or null if any part is null (unlike `concat_ws`)."""
    return open_tables(spark, source)["customers"].select(
        "cust_id", full_name().alias("full_name")
    )


def post_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count employees and distinct case variants for each lowercased job title."""
    posts = denormalize_employees(open_tables(spark, source)).groupBy(
        lower("post").alias("folded_post")
    )
    return posts.agg(
        count("*").alias("employees"), count_distinct("post").alias("spellings")
    )


def description_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the length of each product description in characters, not bytes."""
    products = open_tables(spark, source)["products"]
    return products.select("product_id", char_length("description").alias("characters"))


def line_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's amount and its unrounded discount if delivered late."""
    db = open_tables(spark, source)
    discount = col("amount") - col("amount") * decimal_lit(domain.LATE_DISCOUNT_FACTOR)
    return model.with_prices(db, db["order_details"]).select(
        "order_id",
        "product_id",
        as_total("amount").alias("amount"),
        discount.cast("decimal(38,4)").alias("discount"),
    )


def courier_on_time_percent(spark: SparkSession, source: Source) -> DataFrame:
    """Return each courier's on-time rate as an integer percentage. `/` would return a double."""
    orders = open_tables(spark, source)["delivery_orders"].dropna(
        subset=["emp_id", "exec_date"]
    )
    on_time_pct = whole_percent(count_if(is_on_time()), count("*"))
    return orders.groupBy("emp_id").agg(on_time_pct.alias("on_time_pct"))


def prices_with_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-integer prices with their fractional part, which keeps the sign of the price."""
    products = open_tables(spark, source)["products"]
    cents = (col("price") % 1).cast(PRICE_TYPE)
    return products.filter(cents != 0).select(
        "product_id", "price", cents.alias("cents")
    )


def price_place_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the place value of each price's leading digit. In Spark SQL, `^` is XOR, not power."""
    products = open_tables(spark, source)["products"]
    return products.select(
        "product_id", "price", leading_place_value(col("price")).alias("place_value")
    )


def products_by_price_magnitude(spark: SparkSession, source: Source) -> DataFrame:
    """Count products by price magnitude (1 for tens, 2 for hundreds). Spark's `log` is base e."""
    magnitude = floor(log10("price")).cast("int").alias("magnitude")
    products = open_tables(spark, source)["products"]
    return products.groupBy(magnitude).agg(count("*").alias("products"))


def price_histogram(
    spark: SparkSession, source: Source, *, width: int = 100
) -> DataFrame:
    """Count products per price band, labelling each band by its lower bound."""
    band = (floor(col("price") / width) * width).cast("long").alias("band")
    return (
        open_tables(spark, source)["products"]
        .groupBy(band)
        .agg(count("*").alias("products"))
    )


def late_delivery_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the late-delivery discount to each price, rounding to cents (half away from zero)."""
    late_price = F.round(
        col("price") * decimal_lit(domain.LATE_DISCOUNT_FACTOR), 2
    ).cast(PRICE_TYPE)
    products = open_tables(spark, source)["products"]
    return products.select("product_id", "price", late_price.alias("late_price"))


def whole_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Round each price to the nearest integer. A plain cast would truncate instead."""
    rounded_price = whole_units(col("price")).cast("long").alias("whole_price")
    return open_tables(spark, source)["products"].select(
        "product_id", "price", rounded_price
    )


def house_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Cast location IDs to strings and parse each house number's leading digits as an integer."""
    digits = regexp_extract("house_number", "^[0-9]+", 0)
    return open_tables(spark, source)["locations"].select(
        col("location_id").cast("string"),
        "house_number",
        digits.try_cast("long").alias("house"),
    )


def orders_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by the year and month in which they were placed."""
    orders = open_tables(spark, source)["delivery_orders"]
    return orders.groupBy(*year_and_month("order_date")).agg(count("*").alias("orders"))


def overdue_orders(
    spark: SparkSession, source: Source, *, today: date | None = None
) -> DataFrame:
    """Return in-progress orders that were due before today, with the number of days overdue.

    `today` defaults to the current date; pass it explicitly for reproducible results.
    """
    today = today or current_day(spark)
    is_in_progress = col("order_state").isin(*domain.IN_PROGRESS) & ~is_delivered()
    days = datediff(lit(today), col("delivery_date").cast("date")).alias("days_overdue")
    orders = open_tables(spark, source)["delivery_orders"].filter(is_in_progress)
    return orders.filter(col("delivery_date") < start_of_day(today)).select(
        "order_id", days
    )


def new_customers_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by the month of their first order, keyed by the month's start date."""
    orders = open_tables(spark, source)["delivery_orders"].dropna(
        subset=["cust_id", "order_date"]
    )
    first_orders = orders.groupBy("cust_id").agg(F.min("order_date").alias("first"))
    month_start = make_date(year("first"), F.month("first"), lit(1)).alias(
        "month_start"
    )
    return first_orders.groupBy(month_start).agg(count("*").alias("new_customers"))


def birthdays_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count employee birthdays by full month name. Spark's `monthname` would abbreviate it."""
    month = month_name(F.month("birthday")).alias("month_name")
    employees = open_tables(spark, source)["employees"]
    return employees.groupBy(month).agg(count("*").alias("employees"))
