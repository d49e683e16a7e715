"""Exact arithmetic on prices and counts. Ties round away from zero (HALF_UP)."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log10,
    struct,
    try_divide,
    try_mod,
)
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(38, 2)
CENT = Decimal("0.01")

Rounding = Literal["nearest", "down"]


def decimal_lit(number: Decimal | int | float | str) -> Column:
    """Create a decimal literal. A float literal would promote the whole expression to double."""
    return lit(Decimal(str(number)))


def line_amount() -> Column:
    """Return the order line amount: current product price times quantity."""
    return col("price") * col("quantity")


def sum_line_amounts(price: Column | str = "price") -> Column:
    """Return the exact sum of price times `quantity`, skipping lines where either is null."""
    return F.sum(col("quantity") * (col(price) if isinstance(price, str) else price))


def as_total(amount: Column | str) -> Column:
    """Round an amount to cents and cast it to the type used for all reported totals."""
    return F.round(amount, 2).cast(TOTAL_TYPE)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def mean_amount(amount: Column | str) -> Column:
    """Return an aggregate expression for the mean, rounded once to cents.

    `avg` rounds to six decimal places first, which can cause a double-rounding error. Truncating
    to three places avoids this.
    """
    scaled_sum = F.sum(amount) * 1000
    count = F.count(amount)
    return as_total(try_divide(scaled_sum - try_mod(scaled_sum, count), count * 1000))


def above_mean(amount: str, among: DataFrame) -> Column:
    """Check whether an amount exceeds its mean over `among`, without division or rounding."""
    sum_and_count = struct(F.sum(amount).alias("sum"), F.count(amount).alias("count"))
    stats = among.agg(sum_and_count).scalar()
    cents = (col(amount) * 100).cast("decimal(38,0)")
    return cents * stats["count"] > (stats["sum"] * 100).cast("decimal(38,0)")


def whole_units(amount: Column, rounding: Rounding = "nearest") -> Column:
    """Round or truncate an amount to whole currency units."""
    if rounding == "nearest":
        return F.round(amount, 0)
    if rounding == "down":
        return amount - amount % 1
    raise ValueError(f"rounding is 'nearest' or 'down', not {rounding!r}")


def leading_place_value(price: Column) -> Column:
    """Return the place value of a positive price's leading digit: 100 for 455, 0.1 for 0.50."""
    return F.pow(lit(10), floor(log10(price))).cast(PRICE_TYPE)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, discarding the remainder."""
    return call_function("div", dividend, divisor)


def whole_percent(count: Column, total: Column) -> Column:
    """Return `count` as an integer percentage of `total`, rounded down."""
    return int_div(count * 100, total).cast("int")
