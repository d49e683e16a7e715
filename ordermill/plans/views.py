"""Three reports exposed as catalog views for SQL users and tools.

A view created from a DataFrame keeps reading the files in its original plan. These views are stored
as SQL over table names instead, so they reflect every change published under those names. Each
returns the same rows as the job of the same name with its default options.

A view cannot sample for hot keys. Each filters or aggregates the lines as early as possible, and
structures its joins so that Spark's adaptive skew join optimization can split skewed partitions.
"""

from collections.abc import Iterable
from functools import reduce
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill import domain
from ordermill.errors import MissingTableError
from ordermill.functions.dates import MONTH_NAME_WIDTH
from ordermill.plans.migration import Migration
from ordermill.plans.updates import Change, backfill, purge, reprice
from ordermill.sources import Source, StoredSource, Target, open_store, open_tables
from ordermill.sources.catalog import Database
from ordermill.sources.store import TableStore

MONTHLY_SUMMARY_VIEW = Template(f"""
    WITH sums AS (
        SELECT order_id, count(*) AS line_count, sum(price * quantity) AS amount
        FROM $order_details JOIN $products USING (product_id)
        GROUP BY order_id
    ), judged AS (
        SELECT order_date, line_count, amount, exec_date > delivery_date AS late,
               contains(lower(order_state), '{domain.FINISHED.lower()}') AS finished,
               contains(lower(order_state), '{domain.CANCELLED.lower()}') AS cancelled
        FROM $delivery_orders JOIN sums USING (order_id)
    ), months AS (
        SELECT month(order_date) AS month_number, max(year(order_date)) AS latest_year,
               sum(line_count) AS all_lines,
               sum(if(finished, line_count, 0)) AS finished_lines,
               sum(if(cancelled, line_count, 0)) AS cancelled_lines,
               sum(if(finished AND NOT late, amount, NULL)) AS full_price,
               sum(if(finished AND late, amount, NULL)) AS discounted
        FROM judged
        GROUP BY month(order_date)
    )
    SELECT string(latest_year) AS year,
           rpad(date_format(make_date(2000, month_number, 1), 'MMMM'), {MONTH_NAME_WIDTH})
               AS month_name,
           all_lines AS total_orders,
           concat(finished_lines * 100 div all_lines, '%') AS finished_orders,
           concat(cancelled_lines * 100 div all_lines, '%') AS cancelled_orders,
           cast(full_price + discounted * {domain.LATE_DISCOUNT_FACTOR} AS decimal(38, 2)) AS revenue
    FROM months
""")

LARGE_ORDERS_VIEW = Template(f"""
    WITH season AS (
        SELECT order_id FROM $delivery_orders
        WHERE month(delivery_date) IN ({", ".join(map(str, domain.LATE_SUMMER_MONTHS))})
    ), units AS (
        SELECT order_id, product_id, sum(quantity) AS units
        FROM $order_details SEMI JOIN season USING (order_id)
        GROUP BY order_id, product_id
    )
    SELECT cast(sum(price * units) AS decimal(38, 2)) AS order_total,
           count(*) AS distinct_products, sum(units) AS total_quantity_of_products
    FROM units JOIN $products USING (product_id)
    GROUP BY order_id
    HAVING order_total > {domain.LARGE_ORDER_THRESHOLD}
""")

BIG_LINE_CUSTOMERS_VIEW = Template(f"""
    WITH amounts AS (
        SELECT order_id, price * quantity AS amount
        FROM $order_details JOIN $products USING (product_id)
    ), big AS (
        SELECT order_id, cast(sum(amount) AS decimal(38, 2)) AS total
        FROM amounts WHERE amount >= {domain.LARGE_LINE_THRESHOLD}
        GROUP BY order_id
    )
    SELECT concat(name, ' ', last_name, ' ', patronymic) AS full_name,
           string(order_id) AS order_id, total
    FROM big JOIN $delivery_orders USING (order_id) JOIN $customers USING (cust_id)
""")

VIEWS = {
    "monthly_summary": MONTHLY_SUMMARY_VIEW,
    "large_orders": LARGE_ORDERS_VIEW,
    "big_line_customers": BIG_LINE_CUSTOMERS_VIEW,
}


def define_views(database: Database, views: Iterable[str] = tuple(VIEWS)) -> None:
    """Define report views over the database's tables."""
    for view in views:
        qualified_names = {
            table: database.qualified(table) for table in VIEWS[view].get_identifiers()
        }
        database.define_view(view, VIEWS[view].substitute(qualified_names))


def define_report_views(
    spark: SparkSession, source: StoredSource, *, database: str | None = None
) -> DataFrame:
    """Define the three report views on a stored database of either schema version, and read them.

    No tables are modified, and the views reflect all later changes to that database. Returns the
    union of all three, tagged with `view_name`, with nulls in the columns that a view lacks.
    """
    store = open_store(spark, source)
    tables = {table for view in VIEWS.values() for table in view.get_identifiers()}
    if missing := sorted(tables - set(store)):
        raise MissingTableError(
            f"{store.folder.path} has no stored table {', '.join(missing)}"
        )
    catalog = store.name_tables(tables, database)
    define_views(catalog)
    view_dfs = (
        catalog.table(view).select(lit(view).alias("view_name"), "*") for view in VIEWS
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), view_dfs
    )


def migrate_then_define_views(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    database: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Migrate, then run `define_report_views` on the result. With `resume`, reuse the migration."""
    store = Migration(spark, source, target, resume).finish()
    return define_report_views(spark, store.folder.path, database=database)


def view_monthly_summary(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Define the monthly summary as a view, backfill the order states, and read the view."""
    store = open_store(spark, target)
    return _read_view_after_change(source, store, database, "monthly_summary", backfill)


def view_large_orders(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Define the large-order report as a view, reprice the desserts, and read the view."""
    store = open_store(spark, target)
    return _read_view_after_change(source, store, database, "large_orders", reprice)


def view_big_line_customers(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Define the big-line report as a view, purge the cancelled orders, and read the view."""
    store = open_store(spark, target)
    return _read_view_after_change(source, store, database, "big_line_customers", purge)


def _read_view_after_change(
    source: StoredSource,
    store: TableStore,
    database: str | None,
    view: str,
    change: Change,
) -> DataFrame:
    """Define a view on registered copies of the source tables, publish a change, and read the view."""
    db = open_tables(store.spark, source)
    tables = VIEWS[view].get_identifiers()
    store.borrow(db, tables)
    catalog = store.name_tables(tables, database)
    define_views(catalog, [view])
    store.publish(change(db))
    return catalog.table(view)
