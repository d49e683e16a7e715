"""Forecast daily orders per area.

Most areas have too few daily orders to model individually, so the forecast is top-down. Total
demand is forecast as the recent level times a seasonal factor times a weekday factor, then
allocated to areas by their recency-weighted share of orders.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_add,
    datediff,
    lit,
    pmod,
    posexplode,
    when,
)

from ordermill.functions.dates import current_day, start_of_day
from ordermill.functions.money import null_to_zero
from ordermill.plans import model
from ordermill.sources import Source, open_tables
from ordermill.sources.scratch import materialize

# Periods are whole weeks, so every weekday is equally represented.
LEVEL_DAYS = 28
YEAR_DAYS = 364
SEASON_YEARS = 2

# Pseudo-count of orders that smooths the seasonal and weekday factors towards 1.
PRIOR_ORDERS = 20


def forecast_daily_orders(
    spark: SparkSession, source: Source, *, start: date | None = None, days: int = 28
) -> DataFrame:
    """Return forecast and actual daily order counts per area for `days` days from `start`.

    `start` defaults to today. The forecast uses only earlier orders, and orders with an unknown
    area are grouped as a single area.
    """
    db = open_tables(spark, source)
    start = start or current_day(spark)
    orders = db["delivery_orders"].filter(
        col("order_date") < start_of_day(start + timedelta(days))
    )
    daily_orders = materialize(
        model.with_area(db, orders, "left")
        .groupBy(
            "area", datediff(col("order_date").cast("date"), lit(start)).alias("day")
        )
        .agg(count("*").alias("orders")),
        "daily-orders",
    )
    history = daily_orders.filter(col("day") < 0)
    unit_forecast = _forecast_per_unit_weight(history, days)

    forecast = (
        history.groupBy("area")
        .agg(_recency_weighted_orders().alias("weight"))
        .select(
            "area", "weight", posexplode(lit(unit_forecast)).alias("day", "per_weight")
        )
    )
    actuals = daily_orders.filter(col("day") >= 0).toDF(
        "actual_area", "actual_day", "orders"
    )
    join_condition = col("area").eqNullSafe(col("actual_area")) & (
        col("day") == col("actual_day")
    )
    return forecast.join(actuals, join_condition, "left").select(
        "area",
        date_add(lit(start), col("day")).alias("order_day"),
        null_to_zero("orders").alias("actual_orders"),
        (col("weight") * col("per_weight")).alias("forecast_orders"),
    )


def _recency_weighted_orders() -> Column:
    """Sum orders, decayed with a one-year half-life. Integer weights keep the sum exact."""
    return F.sum(col("orders") * ceil(1000 * F.pow(lit(2), col("day") / YEAR_DAYS)))


def _forecast_per_unit_weight(history: DataFrame, days: int) -> list[float]:
    """Forecast total daily orders per unit of area weight, using a single aggregation."""
    day = col("day")

    def sum_orders_if(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("orders"))))

    def sum_period(first_day: int) -> Column:
        return sum_orders_if(day.between(first_day, first_day + LEVEL_DAYS - 1))

    year_offsets = [-year * YEAR_DAYS for year in range(1, SEASON_YEARS + 1)]
    totals = history.agg(
        F.min(day).alias("first_day"),
        _recency_weighted_orders().alias("weight"),
        sum_period(-LEVEL_DAYS).alias("recent"),
        array(*[sum_period(offset - LEVEL_DAYS) for offset in year_offsets]).alias(
            "before"
        ),
        array(*[sum_period(offset) for offset in year_offsets]).alias("after"),
        array(*[sum_orders_if(pmod(day, 7) == weekday) for weekday in range(7)]).alias(
            "weekdays"
        ),
    ).first()
    if totals.first_day is None:
        return [0.0] * days

    level = totals.recent / min(LEVEL_DAYS, -totals.first_day)
    # Estimate seasonality from the change in demand around this date in the years with history.
    num_years = sum(totals.first_day <= offset - LEVEL_DAYS for offset in year_offsets)
    before = sum(totals.before[:num_years])
    after = sum(totals.after[:num_years])
    seasonal_factor = (after + PRIOR_ORDERS) / (before + PRIOR_ORDERS)
    weekday_mean = sum(totals.weekdays) / 7
    weekday_factors = [
        (n + PRIOR_ORDERS) / (weekday_mean + PRIOR_ORDERS) for n in totals.weekdays
    ]
    return [
        level * seasonal_factor * weekday_factors[n % 7] / totals.weight
        for n in range(days)
    ]
