"""DuckDB SQL equivalents of the `relations` recipes."""

from ordermill.plans.model_sql import ORDER_SUMS

TABLE_ROWS = "FROM delivery_orders"

ARCHIVE_CANCELLED_ORDERS = "FROM delivery_orders WHERE order_state = 'CANCEL'"

COLLECT_CONTACTS = """
    SELECT row_number() OVER (ORDER BY emp_id NULLS LAST, cust_id) AS contact_id,
           emp_id, cust_id, last_name, phone
    FROM (FROM employees UNION ALL BY NAME FROM customers)
"""

VIEW_OPEN_ORDERS = """
    SELECT order_id, emp_id, delivery_date FROM delivery_orders
    WHERE exec_date IS NULL AND order_state IS DISTINCT FROM 'CANCEL'
"""

ORDER_FREQUENCY = """
    SELECT orders, count(*) AS customers
    FROM (SELECT count(*) AS orders FROM delivery_orders WHERE cust_id IS NOT NULL GROUP BY cust_id)
    GROUP BY orders
"""

ORDERS_ABOVE_AVERAGE = f"""
    WITH totals AS (SELECT order_id, order_total FROM {ORDER_SUMS} WHERE order_id IS NOT NULL)
    FROM totals QUALIFY order_total * count(order_total) OVER () > sum(order_total) OVER ()
"""
