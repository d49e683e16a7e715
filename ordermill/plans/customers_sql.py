"""DuckDB SQL equivalents of the `customers` plans."""

from ordermill.plans.model_sql import (
    CATEGORIZED_PRODUCTS,
    FULL_NAME,
    ORDER_SUMS,
    PRICED_LINES,
)

STREET_ADDRESSES = """
    SELECT format('{}, дом {} кв {}', street, house_number, apartment) AS address
    FROM locations WHERE regexp_matches(lower(street), 'красноармейская|кирова')
"""

CUSTOMERS_BY_AREA_SEASON = f"""
    WITH pizza_orders AS (
        SELECT order_id FROM order_details JOIN {CATEGORIZED_PRODUCTS} USING (product_id)
        WHERE contains(lower(category_name), 'пицц')
    ), buyers AS (
        SELECT cust_id
        FROM delivery_orders JOIN locations USING (location_id)
        SEMI JOIN pizza_orders USING (order_id)
        WHERE area = 'Октябрьский' AND month(order_date) IN (9, 10)
    )
    SELECT DISTINCT {FULL_NAME} AS full_name FROM customers SEMI JOIN buyers USING (cust_id)
"""

BIG_LINES = f"""
    SELECT order_id, product_id, quantity, amount, {FULL_NAME} AS full_name
    FROM {PRICED_LINES} JOIN delivery_orders USING (order_id) JOIN customers USING (cust_id)
    WHERE amount >= 3000
"""

BIG_LINE_CUSTOMERS = f"""
    SELECT full_name, order_id::VARCHAR AS order_id, sum(amount) AS total
    FROM ({BIG_LINES}) GROUP BY ALL
"""

CUSTOMER_ORDER_HISTORY = f"""
    WITH placed AS (
        SELECT order_id, cust_id, order_date, coalesce(order_total, 0) AS order_total
        FROM delivery_orders JOIN customers USING (cust_id) LEFT JOIN {ORDER_SUMS} USING (order_id)
        WHERE order_date IS NOT NULL AND order_state IS DISTINCT FROM 'CANCEL'
    )
    SELECT order_id, cust_id, row_number() OVER history AS order_rank,
           (order_date::DATE - (lag(order_date) OVER history)::DATE)::INT AS days_since_previous,
           order_total, sum(order_total) OVER history AS running_total
    FROM placed WINDOW history AS (PARTITION BY cust_id ORDER BY order_date, order_id)
"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH placed AS (
        SELECT cust_id, order_date, order_total,
               date_trunc('month', min(order_date) OVER (PARTITION BY cust_id))::DATE
                   AS cohort_month
        FROM delivery_orders JOIN customers USING (cust_id) LEFT JOIN {ORDER_SUMS} USING (order_id)
        WHERE order_date IS NOT NULL AND order_state IS DISTINCT FROM 'CANCEL'
    ), cohorts AS (
        SELECT cohort_month, count(DISTINCT cust_id) AS cohort_size FROM placed GROUP BY ALL
    )
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           cohort_size, count(DISTINCT cust_id) AS active_customers,
           active_customers / cohort_size AS retention, count(*) AS order_count,
           coalesce(sum(order_total), 0) AS spend
    FROM placed JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""
