"""DuckDB reference queries for `cleanups`."""

from ordermill.plans.model_sql import union_all

STANDARDIZE_ORDER_STATES = """
    SELECT * REPLACE (upper(trim(order_state, ' ')) AS order_state) FROM delivery_orders
"""

CLEAR_UNKNOWN_COURIERS = """
    SELECT * REPLACE (if(emp_id IN (SELECT emp_id FROM employees), emp_id, NULL) AS emp_id)
    FROM delivery_orders
"""

CLEAR_IMPOSSIBLE_DELIVERIES = """
    SELECT * REPLACE (NULL::TIMESTAMP AS exec_date)
    FROM (FROM delivery_orders WHERE exec_date < order_date)
"""

DROP_EMPTY_LINES = "FROM order_details WHERE quantity > 0 OR quantity IS NULL"

_ROW_COUNTS = union_all(f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
               count(*) - (SELECT count(*) FROM erased_{table}) AS rows_after
        FROM {table}""" for table in ("customers", "delivery_orders", "order_details"))

ERASE_NAMELESS_CUSTOMERS = f"""
    WITH erased_customers AS (FROM customers WHERE name IS NULL OR name = ''),
    erased_delivery_orders AS (FROM delivery_orders SEMI JOIN erased_customers USING (cust_id)),
    erased_order_details AS (FROM order_details SEMI JOIN erased_delivery_orders USING (order_id))
    {_ROW_COUNTS}
"""

FORGET_BIRTHDAYS = "SELECT * EXCLUDE (birthday) FROM employees"

RENAME_DEADLINE = "SELECT * RENAME (delivery_date AS deadline) FROM delivery_orders"

NUMBER_STREETS = """
    SELECT row_number() OVER (ORDER BY street) AS street_id, street
    FROM locations WHERE street IS NOT NULL GROUP BY street
"""
