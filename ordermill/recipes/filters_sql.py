"""DuckDB reference queries for `filters`."""

from ordermill.plans.deliveries_sql import DELIVERY_STATUS

PRICE_LIST = """
    SELECT product_id, product_name, price, hot = '1' AS is_hot, vegan = '1' AS is_vegan
    FROM products
"""

LATE_ORDERS = "FROM delivery_orders WHERE exec_date > delivery_date"

CONTRADICTORY_ORDERS = """
    FROM delivery_orders WHERE order_state = if(exec_date IS NULL, 'END', 'CANCEL')
"""

BULK_LINES = "FROM order_details WHERE quantity >= 10 AND quantity <= 100"

ORDERS_IN_PROGRESS = (
    "FROM delivery_orders WHERE order_state IN ('NEW', 'PENDING', 'ON_WAY')"
)

UNFORMATTED_PHONES = """
    SELECT emp_id, phone FROM employees
    WHERE starts_with(phone, '+7') AND phone NOT LIKE '+7 (___) ___-__-__'
"""

LOCATIONS_BY_STREET = "FROM locations WHERE contains(lower(street), 'проспект')"

UNASSIGNED_ORDERS = """
    FROM delivery_orders WHERE emp_id IS NULL AND order_state IS DISTINCT FROM 'CANCEL'
"""

DELIVERY_STATUSES = (
    f"SELECT order_id, {DELIVERY_STATUS} AS delivery_status FROM delivery_orders"
)

DISTINCT_ADDRESSES = "SELECT DISTINCT street, house_number, apartment FROM locations"
