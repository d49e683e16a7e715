"""DuckDB reference queries for `aggregates`."""

from ordermill.plans.model_sql import ORDER_SUMS, PRICED_LINES, rounded_mean

SALES_OVERVIEW = f"""
    SELECT count(*) AS lines, sum(quantity)::BIGINT AS units, sum(amount) AS amount
    FROM {PRICED_LINES}
"""

ORDERS_BY_STATE = (
    "SELECT order_state, count(*) AS orders FROM delivery_orders GROUP BY ALL"
)

ORDERS_BY_HOUR = """
    SELECT hour(order_date)::INT AS hour, count(*) AS orders FROM delivery_orders GROUP BY ALL
"""

PRODUCT_SALES = f"""
    SELECT product_id, sum(quantity)::BIGINT AS units, sum(amount) AS amount
    FROM {PRICED_LINES} GROUP BY product_id
"""

MEAN_ORDER_BY_AREA = f"""
    SELECT area, {rounded_mean("order_total")} AS mean_total
    FROM delivery_orders JOIN {ORDER_SUMS} USING (order_id) JOIN locations USING (location_id)
    GROUP BY area
"""

PRICE_RANGE_BY_CATEGORY = """
    SELECT category_id, min(price) AS min_price, max(price) AS max_price,
           max(product_name) AS last_product_name
    FROM products GROUP BY category_id
"""

ADDRESS_COMPLETENESS = """
    SELECT area, count(*) AS locations, count(street) AS with_street,
           count(house_number) AS with_house_number, count(apartment) AS with_apartment
    FROM locations GROUP BY area
"""

CUSTOMERS_PER_COURIER = """
    SELECT emp_id, count(*) AS orders, count(DISTINCT cust_id) AS customers
    FROM delivery_orders WHERE emp_id IS NOT NULL GROUP BY emp_id
"""

PUNCTUALITY_BY_AREA = f"""
    SELECT area, count(*) FILTER (exec_date <= delivery_date) AS on_time,
           count(*) FILTER (exec_date > delivery_date) AS late,
           sum(order_total) FILTER (exec_date > delivery_date) AS late_amount
    FROM delivery_orders JOIN locations USING (location_id) LEFT JOIN {ORDER_SUMS} USING (order_id)
    GROUP BY area
"""

REGULAR_CUSTOMERS = """
    SELECT cust_id, count(*) AS orders, max(order_date) AS last_order
    FROM delivery_orders GROUP BY cust_id HAVING count(cust_id) >= 20
"""

CANCELLATION_RATE_BY_AREA = """
    SELECT area,
           count(*) FILTER (order_state = 'CANCEL')
               / nullif(count(*) FILTER (order_state IN ('CANCEL', 'END')), 0) AS cancelled_share
    FROM delivery_orders JOIN locations USING (location_id) GROUP BY area
"""

DEAREST_PRODUCTS = """
    SELECT category_id, product_id, product_name, price FROM products
    QUALIFY price = max(price) OVER (PARTITION BY category_id)
"""
