"""DuckDB reference queries for the `batch` jobs."""

from ordermill.plans import (
    baskets_sql,
    customers_sql,
    deliveries_sql,
    menu_sql,
    sales_sql,
    staff_sql,
)
from ordermill.plans.model_sql import (
    FULL_NAME,
    MIGRATION,
    ORDER_SUMS_OF_ALL_LINES,
    with_table_overrides,
    union_all,
)
from ordermill.sources.schemas import SCHEMAS_V1

LOAD_SOURCE_TABLES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_number,
               count(*) AS row_count, count(*) - count({column}) AS null_count
        FROM {table}"""
    for table, schema in SCHEMAS_V1.items()
    for position, column in enumerate(schema.names, start=1)
)

SELECTIONS = {
    "products_in_category": menu_sql.PRODUCTS_IN_CATEGORY,
    "products_mentioning": menu_sql.PRODUCTS_MENTIONING,
    "flagged_products_mentioning": menu_sql.FLAGGED_PRODUCTS_MENTIONING,
    "price_band_products": menu_sql.PRICE_BAND_PRODUCTS,
    "price_headroom": menu_sql.PRICE_HEADROOM,
    "net_price_under_cap": menu_sql.NET_PRICE_UNDER_CAP,
    "product_catalog": menu_sql.PRODUCT_CATALOG,
    "bulk_ordered_products": menu_sql.BULK_ORDERED_PRODUCTS,
    "street_addresses": customers_sql.STREET_ADDRESSES,
    "customers_by_area_season": customers_sql.CUSTOMERS_BY_AREA_SEASON,
    "staff_by_name_pattern": staff_sql.STAFF_BY_NAME_PATTERN,
    "staff_with_manager": staff_sql.STAFF_WITH_MANAGER,
    "team_orders": staff_sql.TEAM_ORDERS,
    "copurchased_this_month": baskets_sql.COPURCHASED_THIS_MONTH,
}

RUN_SELECTIONS = union_all(f"""WITH result AS ({query})
        SELECT '{name}' AS job_name, (SELECT count(*) FROM result) AS row_count,
               count(*) AS distinct_rows
        FROM (SELECT DISTINCT * FROM result)""" for name, query in SELECTIONS.items())

# Maps each report to its query and the column summed for its control total.
REPORTS = {
    "avg_price": (menu_sql.AVG_PRICE, "avg_price"),
    "avg_price_by_category": (menu_sql.AVG_PRICE_BY_CATEGORY, "avg_price"),
    "age_by_post": (staff_sql.AGE_BY_POST, "avg_age"),
    "order_totals": (sales_sql.ORDER_TOTALS, "order_total"),
    "large_orders": (sales_sql.LARGE_ORDERS, "order_total"),
    "large_orders_by_category": (sales_sql.LARGE_ORDERS_BY_CATEGORY, "order_total"),
    "monthly_summary": (sales_sql.MONTHLY_SUMMARY, "revenue"),
    "monthly_max_order": (sales_sql.MONTHLY_MAX_ORDER, "max_total"),
    "delivery_report": (deliveries_sql.DELIVERY_REPORT, "total"),
    "delivery_report_assigned": (deliveries_sql.DELIVERY_REPORT_ASSIGNED, "total"),
    "top_on_time_courier": (deliveries_sql.TOP_ON_TIME_COURIER, "NULL::INT"),
    "big_line_customers": (customers_sql.BIG_LINE_CUSTOMERS, "total"),
    "addon_spend": (baskets_sql.ADDON_SPEND, "drinks_cost"),
    "copurchased_in_season": (baskets_sql.COPURCHASED_IN_SEASON, "NULL::INT"),
}

MIGRATE_THEN_REPORT = with_table_overrides(
    union_all(f"""SELECT '{name}' AS job_name, count(*) AS row_count,
                   sum({column})::DECIMAL(38, 2) AS control_total
            FROM ({query})""" for name, (query, column) in REPORTS.items()),
    *MIGRATION,
)

EXPORT_ORDER_FACTS = with_table_overrides(
    f"""
    SELECT order_id, strftime(order_date, '%Y-%m') AS order_month, order_state, customer, employee,
           post, phone, area AS area_name, coalesce(line_count, 0) AS line_count, total
    FROM delivery_orders
    LEFT JOIN (SELECT cust_id, {FULL_NAME} AS customer FROM customers) USING (cust_id)
    LEFT JOIN (SELECT emp_id, {FULL_NAME} AS employee, post, phone FROM employees) USING (emp_id)
    LEFT JOIN locations USING (location_id)
    LEFT JOIN {ORDER_SUMS_OF_ALL_LINES} USING (order_id)
    """,
    *MIGRATION,
)
