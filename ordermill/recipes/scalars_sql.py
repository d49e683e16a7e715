"""DuckDB SQL equivalents of the `scalars` recipes."""

from ordermill.plans.model_sql import FULL_NAME, PRICED_LINES, TODAY

CUSTOMER_NAMES = f"SELECT cust_id, {FULL_NAME} AS full_name FROM customers"

POST_SPELLINGS = """
    SELECT lower(post) AS folded_post, count(*) AS employees, count(DISTINCT post) AS spellings
    FROM employees GROUP BY ALL
"""

DESCRIPTION_LENGTHS = (
    "SELECT product_id, length(description)::INT AS characters FROM products"
)

LINE_DISCOUNTS = f"""
    SELECT order_id, product_id, amount, amount * 0.15 AS discount FROM {PRICED_LINES}
"""

COURIER_ON_TIME_PERCENT = """
    SELECT emp_id, (sum(if(exec_date <= delivery_date, 100, 0)) // count(*))::INT AS on_time_pct
    FROM delivery_orders WHERE emp_id IS NOT NULL AND exec_date IS NOT NULL GROUP BY emp_id
"""

PRICES_WITH_CENTS = """
    SELECT product_id, price, (price - trunc(price))::DECIMAL(12, 2) AS cents
    FROM products WHERE cents <> 0
"""

DIGITS_IN_CENTS = "if(price > 0, length((price * 100)::BIGINT::VARCHAR), NULL)::INT"

PRICE_PLACE_VALUES = f"""
    SELECT product_id, price,
           (rpad('1', {DIGITS_IN_CENTS}, '0')::BIGINT * 0.01)::DECIMAL(12, 2) AS place_value
    FROM products
"""

PRODUCTS_BY_PRICE_MAGNITUDE = f"""
    SELECT {DIGITS_IN_CENTS} - 3 AS magnitude, count(*) AS products FROM products GROUP BY ALL
"""

PRICE_HISTOGRAM = """
    SELECT floor(price * 0.01)::BIGINT * 100 AS band, count(*) AS products
    FROM products GROUP BY ALL
"""

LATE_DELIVERY_PRICES = """
    SELECT product_id, price, round(price * 0.85, 2)::DECIMAL(12, 2) AS late_price FROM products
"""

WHOLE_PRICES = (
    "SELECT product_id, price, round(price)::BIGINT AS whole_price FROM products"
)

HOUSE_NUMBERS = """
    SELECT location_id::VARCHAR AS location_id, house_number,
           try_cast(regexp_extract(house_number, '^[0-9]+') AS BIGINT) AS house
    FROM locations
"""

ORDERS_BY_MONTH = """
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, count(*) AS orders
    FROM delivery_orders GROUP BY ALL
"""

OVERDUE_ORDERS = f"""
    SELECT order_id, ({TODAY} - delivery_date::DATE)::INT AS days_overdue FROM delivery_orders
    WHERE order_state IN ('NEW', 'PENDING', 'ON_WAY') AND exec_date IS NULL AND days_overdue > 0
"""

NEW_CUSTOMERS_BY_MONTH = """
    SELECT date_trunc('month', first_order)::DATE AS month_start, count(*) AS new_customers
    FROM (SELECT cust_id, min(order_date) AS first_order FROM delivery_orders GROUP BY cust_id)
    WHERE cust_id IS NOT NULL AND first_order IS NOT NULL GROUP BY ALL
"""

BIRTHDAYS_BY_MONTH = """
    SELECT rpad(monthname(birthday), 9, ' ') AS month_name, count(*) AS employees
    FROM employees GROUP BY ALL
"""
