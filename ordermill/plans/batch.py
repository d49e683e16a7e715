"""End-to-end batch pipelines that read an input directory and publish a set of tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ordermill.functions.dates import period_label
from ordermill.functions.money import TOTAL_TYPE, as_total, null_to_zero
from ordermill.functions.text import full_name
from ordermill.operators.joins import stack
from ordermill.plans import baskets, customers, deliveries, menu, model, sales, staff
from ordermill.plans.migration import Migration, to_version_1
from ordermill.plans.summaries import profile_columns
from ordermill.plans.views import define_views
from ordermill.session import run_concurrently
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V1, SCHEMAS_V2
from ordermill.sources.scratch import tidying
from ordermill.sources.store import TableStore
from ordermill.sources.tables import conform_to_schemas

Job = Callable[[SparkSession, Tables], DataFrame]

# The column of each report whose sum is returned as a control total.
CONTROL_COLUMNS = {
    "avg_price": "avg_price",
    "avg_price_by_category": "avg_price",
    "age_by_post": "avg_age",
    "order_totals": "order_total",
    "large_orders": "order_total",
    "large_orders_by_category": "order_total",
    "monthly_summary": "revenue",
    "monthly_max_order": "max_total",
    "delivery_report": "total",
    "delivery_report_assigned": "total",
    "big_line_customers": "total",
    "addon_spend": "drinks_cost",
}


def load_source_tables(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Load the seven source tables into typed catalog tables and profile the stored data.

    Input with a missing or mistyped column is rejected before anything is written. A rerun
    overwrites the tables. Returns the row count and null count of every column.
    """
    tables = conform_to_schemas(open_tables(spark, source), SCHEMAS_V1)
    store = open_store(spark, target)
    store.create(SCHEMAS_V1)
    catalog = store.name_tables(SCHEMAS_V1, database)
    store.publish(tables)
    return stack(profile_columns(table, catalog.table(table)) for table in tables)


def run_selections(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    today: date | None = None,
) -> DataFrame:
    """Run the fourteen standard selection queries on the source tables and publish the results.

    Returns the total and distinct row counts of each stored result.
    """
    db = conform_to_schemas(open_tables(spark, source), SCHEMAS_V1)
    store = open_store(spark, target)
    selections = {
        "products_in_category": menu.products_in_category,
        "products_mentioning": menu.products_mentioning,
        "flagged_products_mentioning": menu.flagged_products_mentioning,
        "price_band_products": menu.price_band_products,
        "price_headroom": lambda _, tables: menu.compute_price_headroom(tables),
        "net_price_under_cap": menu.net_price_under_cap,
        "product_catalog": menu.product_catalog,
        "bulk_ordered_products": menu.bulk_ordered_products,
        "street_addresses": customers.street_addresses,
        "customers_by_area_season": customers.customers_by_area_season,
        "staff_by_name_pattern": staff.staff_by_name_pattern,
        "staff_with_manager": staff.staff_with_manager,
        "team_orders": staff.team_orders,
        "copurchased_this_month": partial(baskets.copurchased_this_month, today=today),
    }
    error_jobs = {menu.PRICE_ERRORS_TABLE: lambda _, tables: menu.price_errors(tables)}
    _publish_results(store, db, selections | error_jobs)
    menu.log_price_errors(store)

    def compute_row_counts(name: str, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        return counts_df.agg(
            lit(name).alias("job_name"),
            null_to_zero(F.sum("copies")).alias("row_count"),
            count("*").alias("distinct_rows"),
        )

    return stack(compute_row_counts(name, store[name]) for name in selections)


def migrate_then_report(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    today: date | None = None,
    database: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Migrate to schema v2, publish the fourteen standard reports, and define the three views.

    With `resume`, the existing migration in `target` is reused. Returns each report's row count
    and control total.
    """
    migration = Migration(spark, source, target, resume)
    store = migration.finish()
    reports = {
        "avg_price": menu.avg_price,
        "avg_price_by_category": menu.avg_price_by_category,
        "age_by_post": partial(staff.age_by_post, today=today),
        "order_totals": sales.order_totals,
        "large_orders": sales.large_orders,
        "large_orders_by_category": sales.large_orders_by_category,
        "monthly_summary": sales.monthly_summary,
        "monthly_max_order": sales.monthly_max_order,
        "delivery_report": deliveries.delivery_report,
        "delivery_report_assigned": deliveries.delivery_report_assigned,
        "top_on_time_courier": deliveries.top_on_time_courier,
        "big_line_customers": customers.big_line_customers,
        "addon_spend": baskets.addon_spend,
        "copurchased_in_season": baskets.copurchased_in_season,
    }
    with tidying() as clean_up_scratch:
        db = model.with_shared_lines(
            migration.with_statistics(conform_to_schemas(store, SCHEMAS_V2))
        )
        db = sales.with_shared_large_orders(model.with_shared_order_totals(db))
        model.precompute_order_hot_keys(db, "customers", "employees")
        _publish_results(store, deliveries.with_shared_deliveries(db), reports)
        clean_up_scratch()
    define_views(store.name_tables(SCHEMAS_V2, database))

    def compute_control_totals(name: str) -> DataFrame:
        total = F.sum(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(None)
        return store[name].agg(
            lit(name).alias("job_name"),
            count("*").alias("row_count"),
            total.cast(TOTAL_TYPE).alias("control_total"),
        )

    return stack(compute_control_totals(name) for name in reports)


def export_order_facts(
    spark: SparkSession, source: Source, target: Target = None, *, resume: bool = False
) -> DataFrame:
    """Migrate, then publish `order_facts`: one denormalized row per order, partitioned by month.

    Unmatched foreign keys produce nulls and never drop an order. With `resume`, the existing
    migration in `target` is reused. Returns the published table.
    """
    migration = Migration(spark, source, target, resume)
    store = migration.finish()
    db = migration.with_statistics(to_version_1(store))
    model.precompute_order_hot_keys(db, "locations", "customers", "employees")
    couriers_df = db["employees"].select(
        "emp_id", full_name().alias("employee"), "post", "phone"
    )

    orders_df = db["delivery_orders"].join(
        model.order_sums(db, how="left"), "order_id", "left"
    )
    orders_df = model.with_area(db, orders_df, "left")
    orders_df = model.with_customer(db, orders_df, "customer", "left")
    facts_df = model.with_courier(db, orders_df, couriers_df, "left").select(
        "order_id",
        period_label("order_date").alias("order_month"),
        "order_state",
        "customer",
        "employee",
        "post",
        "phone",
        col("area").alias("area_name"),
        null_to_zero("line_count").alias("line_count"),
        as_total("order_total").alias("total"),
    )
    # Rebalance to avoid every task writing to every month partition, and to split skewed months.
    rebalanced_df = facts_df.hint("rebalance", "order_month")
    store.commit(
        {"order_facts": store.stage("order_facts", rebalanced_df, ["order_month"])}
    )
    return store["order_facts"].select(*facts_df.columns)


def _publish_results(store: TableStore, db: Tables, jobs: dict[str, Job]) -> None:
    """Run the jobs concurrently and publish all their results in a single commit."""
    spark = store.spark
    staged = run_concurrently(
        spark, lambda name: store.stage(name, jobs[name](spark, db)), jobs
    )
    store.commit(dict(zip(jobs, staged)))
