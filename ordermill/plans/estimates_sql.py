"""DuckDB SQL queries for the exact values that the `estimates` plans approximate."""

APPROX_BEST_SELLERS = """
    SELECT product_id, count(*) AS approx_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
    FROM order_details WHERE product_id IS NOT NULL
    GROUP BY product_id QUALIFY approx_lines * 100 >= total_lines
"""

EXACT_CUSTOMERS_BY_AREA = """
    SELECT area, period, count(*) AS order_count, count(DISTINCT cust_id) AS customers
    FROM (
        SELECT area, cust_id, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period
        FROM delivery_orders JOIN locations USING (location_id)
        WHERE order_date IS NOT NULL AND cust_id IS NOT NULL
    )
    GROUP BY ALL
"""

SORTED_DELIVERY_TIMES = """
    SELECT area, list_sort(list((epoch_us(exec_date) - epoch_us(order_date)) / 1e6)) AS seconds
    FROM delivery_orders JOIN locations USING (location_id)
    WHERE exec_date >= order_date GROUP BY area
"""
