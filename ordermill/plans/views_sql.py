"""DuckDB reference queries for the views after their underlying tables change."""

from ordermill.plans.customers_sql import BIG_LINE_CUSTOMERS
from ordermill.plans.model_sql import (
    BACKFILL,
    MIGRATION,
    PURGE,
    REPRICING,
    with_table_overrides,
)
from ordermill.plans.sales_sql import LARGE_ORDERS, MONTHLY_SUMMARY

VIEW_MONTHLY_SUMMARY = with_table_overrides(MONTHLY_SUMMARY, *BACKFILL)

VIEW_LARGE_ORDERS = with_table_overrides(LARGE_ORDERS, *REPRICING)

VIEW_BIG_LINE_CUSTOMERS = with_table_overrides(BIG_LINE_CUSTOMERS, *PURGE)

MIGRATE_THEN_DEFINE_VIEWS = with_table_overrides(
    f"""
    SELECT 'monthly_summary' AS view_name, * FROM ({MONTHLY_SUMMARY})
    UNION ALL BY NAME SELECT 'large_orders' AS view_name, * FROM ({LARGE_ORDERS})
    UNION ALL BY NAME SELECT 'big_line_customers' AS view_name, * FROM ({BIG_LINE_CUSTOMERS})
    """,
    *MIGRATION,
)
