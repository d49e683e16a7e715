"""DuckDB reference queries for `joins`."""

from ordermill.plans.model_sql import CATEGORIZED_PRODUCTS, FULL_NAME, PRICED_LINES

ORDER_ADDRESSES = """
    SELECT order_id, street, house_number, apartment
    FROM delivery_orders JOIN locations USING (location_id)
"""

SALES_LEDGER = f"""
    SELECT order_id, {FULL_NAME} AS customer, area, category_name, product_name, quantity
    FROM order_details JOIN {CATEGORIZED_PRODUCTS} USING (product_id)
    JOIN delivery_orders USING (order_id) JOIN customers USING (cust_id)
    JOIN locations USING (location_id)
"""

ORDER_COURIERS = f"""
    SELECT order_id, emp_id, {FULL_NAME} AS courier
    FROM delivery_orders LEFT JOIN employees USING (emp_id)
"""

CANCELLED_VEGAN_LINES = f"""
    SELECT order_id, product_id, amount FROM {PRICED_LINES} JOIN delivery_orders USING (order_id)
    WHERE vegan = '1' AND order_state = 'CANCEL'
"""

STAFF_POSTS = "SELECT emp_id, last_name, post FROM employees WHERE post IS NOT NULL"

CUSTOMER_ORDER_COUNTS = f"""
    SELECT cust_id, {FULL_NAME} AS full_name, count(order_id) AS orders
    FROM customers LEFT JOIN delivery_orders USING (cust_id) GROUP BY ALL
"""

DEARER_THAN_AVERAGE_PIZZA = f"""
    WITH pizzas AS (FROM {CATEGORIZED_PRODUCTS} WHERE contains(lower(category_name), 'пицца'))
    SELECT product_id, product_name, price FROM products
    WHERE price::DECIMAL(38, 2) * (SELECT count(price) FROM pizzas)
          > (SELECT sum(price) FROM pizzas)
"""

ESCALATION_PHONES = """
    SELECT emp_id, manager_id,
           (SELECT phone FROM employees boss WHERE boss.emp_id = staff.manager_id) AS manager_phone
    FROM employees staff
"""

PRODUCTS_EVER_SOLD = """
    SELECT product_id, product_name,
           (product_id IN (SELECT product_id FROM order_details)) IS TRUE AS sold
    FROM products
"""

CUSTOMERS_SERVED_LATE = """
    FROM customers SEMI JOIN (FROM delivery_orders WHERE exec_date > delivery_date) USING (cust_id)
"""

BOUGHT_WITH_PRODUCT = """
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM order_details SEMI JOIN (FROM order_details WHERE product_id = 1) USING (order_id)
    WHERE product_id <> 1 GROUP BY product_id
"""
