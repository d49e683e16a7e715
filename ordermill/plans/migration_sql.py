"""DuckDB SQL equivalents of the `migration` jobs."""

from ordermill.plans.model_sql import MIGRATION, with_table_overrides
from ordermill.plans.updates_sql import (
    BACKFILL_ORDER_STATE,
    PRODUCTS_WITH_LINE_COUNT,
    REPRICE_CATEGORY,
)

PURGED_ORDERS = (
    "(FROM delivery_orders WHERE order_state = 'CANCEL' AND exec_date IS NULL)"
)


def _row_count_sql(relation: str) -> str:
    return f"(SELECT count(*) FROM {relation})"


MIGRATE_SCHEMA = f"""
    FROM (VALUES
        ('categories', 'category_id,category_name',
            {_row_count_sql("categories")}, {_row_count_sql("categories")}, 0),
        ('products', 'product_id,product_name,description,category_id,price,hot,vegan',
            {_row_count_sql("products")}, {_row_count_sql("products")},
            {_row_count_sql(f"({REPRICE_CATEGORY}) WHERE updated")}),
        ('customers', 'cust_id,name,last_name,patronymic',
            {_row_count_sql("customers")}, {_row_count_sql("customers")}, 0),
        ('employees', 'emp_id,name,last_name,patronymic,manager_id,birthday',
            {_row_count_sql("employees")}, {_row_count_sql("employees")}, 0),
        ('locations', 'location_id,street,house_number,apartment,area_id',
            {_row_count_sql("locations")}, {_row_count_sql("locations")}, {_row_count_sql("locations")}),
        ('delivery_orders',
            'order_id,cust_id,emp_id,location_id,order_date,delivery_date,exec_date,order_state',
            {_row_count_sql("delivery_orders")}, {_row_count_sql("delivery_orders")} - {_row_count_sql(PURGED_ORDERS)},
            {_row_count_sql(f"({BACKFILL_ORDER_STATE}) WHERE updated")}),
        ('order_details', 'order_id,product_id,quantity', {_row_count_sql("order_details")},
            {_row_count_sql(f"order_details ANTI JOIN {PURGED_ORDERS} USING (order_id)")}, 0),
        ('employee_phone_number', 'phone_id,phone,details,emp_id', 0, {_row_count_sql("employees")}, 0),
        ('posts', 'post_id,post', 0, {_row_count_sql("(SELECT DISTINCT post FROM employees)")}, 0),
        ('employee_post', 'id,post_id,employee_id', 0, (SELECT count(post) FROM employees), 0),
        ('areas', 'area_id,area_name', 0, (SELECT count(DISTINCT area) FROM locations), 0)
    ) migrated(table_name, column_names, rows_before, rows_after, rows_updated)
"""

RESUME_MIGRATION = with_table_overrides(
    f"SELECT product_id, price, line_count FROM {PRODUCTS_WITH_LINE_COUNT}", *MIGRATION
)

AUDIT_MIGRATION = f"""
    SELECT 'products' AS table_name, product_id AS row_id, 'price' AS difference,
           earlier.price::VARCHAR AS old_value, later.price::VARCHAR AS new_value
    FROM products earlier JOIN ({REPRICE_CATEGORY}) later USING (product_id)
    WHERE earlier.price <> later.price
    UNION ALL
    SELECT 'delivery_orders', order_id, 'order_state', order_state, 'END' FROM delivery_orders
    WHERE exec_date IS NOT NULL AND order_state IS DISTINCT FROM 'END'
    UNION ALL
    SELECT 'delivery_orders', order_id, 'deleted', NULL, NULL FROM {PURGED_ORDERS}
"""
