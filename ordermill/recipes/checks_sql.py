"""DuckDB reference queries for `checks`."""

LINES_WITHOUT_ORDER = """
    FROM order_details ANTI JOIN delivery_orders USING (order_id) WHERE order_id IS NOT NULL
"""

MISSING_MANAGERS = """
    SELECT manager_id, count(*) AS row_count FROM employees
    WHERE manager_id NOT IN (SELECT emp_id FROM employees) GROUP BY manager_id
"""

ORDERS_WITHOUT_DEADLINE = "FROM delivery_orders WHERE delivery_date IS NULL"

EMPTY_HOUSE_NUMBERS = "FROM locations WHERE house_number = ''"

ORDERS_IN_UNKNOWN_STATES = """
    FROM delivery_orders WHERE order_state NOT IN ('NEW', 'PENDING', 'ON_WAY', 'END', 'CANCEL')
"""

LINES_WITH_BAD_QUANTITY = "FROM order_details WHERE quantity < 1 OR quantity > 100"

DELIVERED_BEFORE_ORDERED = "FROM delivery_orders WHERE exec_date < order_date"
