"""Date-dependent jobs, pinned to fixed dates for the November 2024 database snapshot.

The snapshot is used to reconcile reports and backtest models, so these jobs return the same
results regardless of when they run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import demand, lateness, offers
from ordermill.plans import baskets, batch, staff
from ordermill.recipes import scalars

# The last date covered by the snapshot, and the start dates of its holdout periods.
LAST_DAY = date(2024, 11, 20)
TRAINING_END = date(2024, 7, 1)
FORECAST_START = date(2024, 10, 21)


def run_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fourteen selection queries as of the snapshot date."""
    return batch.run_selections(spark, folder, today=LAST_DAY)


def migrate_then_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the migration and the fourteen reports as of the snapshot date."""
    return batch.migrate_then_report(spark, folder, today=LAST_DAY)


def age_by_post(spark: SparkSession, folder: str) -> DataFrame:
    """Report employee ages by job title as of the snapshot's final year."""
    return staff.age_by_post(spark, folder, today=LAST_DAY)


def copurchased_this_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return products purchased with hot or vegan pizzas in the snapshot's final month."""
    return baskets.copurchased_this_month(spark, folder, today=LAST_DAY)


def overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that were overdue as of the snapshot date."""
    return scalars.overdue_orders(spark, folder, today=LAST_DAY)


def predict_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Predict late-delivery risk for orders in the holdout period."""
    return lateness.predict_late_delivery(spark, folder, cutoff=TRAINING_END)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Generate product recommendations as of the training cutoff."""
    return offers.recommend_products(spark, folder, cutoff=TRAINING_END)


def forecast_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast daily orders for the four-week holdout period."""
    return demand.forecast_daily_orders(spark, folder, start=FORECAST_START)
