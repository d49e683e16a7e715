"""DuckDB SQL equivalents of the `sales` jobs."""

from ordermill.plans.model_sql import EARNED_SHARE, NEW_PRICE, ORDER_SUMS, PRICED_LINES

ORDER_TOTALS = (
    f"SELECT order_id::VARCHAR AS order_number, order_total FROM {ORDER_SUMS}"
)

MONTHLY_SUMMARY = f"""
    WITH sold AS (
        SELECT order_date, exec_date > delivery_date AS late,
               contains(lower(order_state), 'end') AS finished,
               contains(lower(order_state), 'cancel') AS cancelled,
               if(finished, amount * {EARNED_SHARE}, NULL) AS earned
        FROM {PRICED_LINES} JOIN delivery_orders USING (order_id)
    )
    SELECT max(year(order_date))::VARCHAR AS year,
           rpad(monthname(order_date), 9, ' ') AS month_name,
           count(*) AS total_orders,
           format('{{}}%', sum(if(finished, 100, 0)) // count(*)) AS finished_orders,
           format('{{}}%', sum(if(cancelled, 100, 0)) // count(*)) AS cancelled_orders,
           if(count(DISTINCT late) FILTER (earned IS NOT NULL) = 2, round(sum(earned), 2), NULL)
               AS revenue
    FROM sold GROUP BY month_name
"""

# Aggregate expressions for a group of orders joined to their order totals.
PERIOD_METRICS = f"""
    count(*) AS total_orders,
    count(*) FILTER (lower(order_state) = 'end') AS finished_orders,
    count(*) FILTER (lower(order_state) = 'cancel') AS cancelled_orders,
    round(coalesce(sum(order_total * {EARNED_SHARE}) FILTER (lower(order_state) = 'end'), 0), 2)
        AS revenue
"""

MONTHLY_SUMMARY_BY_YEAR = f"""
    WITH months AS (
        SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, {PERIOD_METRICS}
        FROM delivery_orders LEFT JOIN {ORDER_SUMS} USING (order_id) GROUP BY 1, 2
    )
    SELECT year, month, total_orders,
           (100 * finished_orders // total_orders)::INT AS finished_pct,
           (100 * cancelled_orders // total_orders)::INT AS cancelled_pct, revenue
    FROM months
"""

MONTHLY_MAX_ORDER = f"""
    SELECT max(year(delivery_date))::VARCHAR AS year,
           rpad(monthname(delivery_date), 9, ' ') AS month_name, max(order_total) AS max_total
    FROM delivery_orders JOIN {ORDER_SUMS} USING (order_id) GROUP BY month_name
"""

MONTHLY_TOP_ORDERS = f"""
    SELECT year(delivery_date)::INT AS year, month(delivery_date)::INT AS month,
           order_id, cust_id, order_total
    FROM delivery_orders JOIN {ORDER_SUMS} USING (order_id)
    WHERE delivery_date IS NOT NULL
    QUALIFY order_total = max(order_total) OVER (PARTITION BY year, month)
"""


def _large_orders_sql(date_column: str) -> str:
    return f"""
        SELECT order_id, sum(amount) AS order_total,
               count(DISTINCT product_id) AS distinct_products,
               count(DISTINCT category_id) AS distinct_categories,
               sum(quantity)::BIGINT AS total_quantity
        FROM {PRICED_LINES} JOIN delivery_orders USING (order_id)
        WHERE month({date_column}) IN (8, 9)
        GROUP BY order_id HAVING order_total > 5000
    """


LARGE_ORDERS = f"""
    SELECT order_total, distinct_products, total_quantity AS total_quantity_of_products
    FROM ({_large_orders_sql("delivery_date")})
"""

LARGE_ORDERS_BY_CATEGORY = f"""
    SELECT order_total, distinct_categories, total_quantity AS total_quantity_of_products
    FROM ({_large_orders_sql("delivery_date")})
"""

LARGE_ORDERS_PLACED = _large_orders_sql("order_date")

FINISHED_LINES = f"""(
    SELECT * FROM {PRICED_LINES} JOIN delivery_orders USING (order_id)
    WHERE order_state = 'END' AND amount IS NOT NULL
)"""

TOP_PRODUCTS_BY_CATEGORY = f"""
    WITH yearly AS (
        SELECT year(order_date)::INT AS year, category_id, category_name, product_id, product_name,
               sum(quantity)::BIGINT AS units, sum(amount) AS revenue
        FROM {FINISHED_LINES} JOIN categories USING (category_id)
        WHERE order_date IS NOT NULL GROUP BY ALL
    )
    SELECT *, (rank() OVER (PARTITION BY year, category_id ORDER BY revenue DESC))::INT AS place
    FROM yearly QUALIFY place <= 3
"""

AREA_CATEGORY_REVENUE = f"""
    SELECT ['area_category', 'area', 'category', 'total'][1 + grouping(area, category_name)]
               AS level,
           area, category_name, count(DISTINCT order_id) AS order_count,
           round(sum(amount * {EARNED_SHARE}), 2) AS revenue
    FROM {FINISHED_LINES}
    LEFT JOIN categories USING (category_id) LEFT JOIN locations USING (location_id)
    WHERE exec_date IS NOT NULL AND delivery_date IS NOT NULL
    GROUP BY CUBE (area, category_name) HAVING count(*) > 0
"""

REPRICE_REVENUE_IMPACT = f"""
    WITH revalued AS (
        SELECT order_id, order_date, sum(amount) AS old_total,
               sum({NEW_PRICE}::DECIMAL(38, 2) * quantity) AS new_total
        FROM {FINISHED_LINES} WHERE order_date IS NOT NULL GROUP BY order_id, order_date
    )
    SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
           sum(old_total) AS revenue_before, sum(new_total) AS revenue_after,
           count(*) FILTER (old_total <> new_total) AS orders_changed
    FROM revalued GROUP BY ALL
"""
