"""Batch equivalents of the streaming jobs, written in DuckDB SQL."""

from ordermill.plans.customers_sql import BIG_LINES
from ordermill.plans.model_sql import ORDER_SUMS
from ordermill.plans.sales_sql import PERIOD_METRICS
from ordermill.plans.updates_sql import LATEST_UPDATES

STREAM_ORDER_TOTALS = f"SELECT * FROM {ORDER_SUMS}"

STREAM_DAILY_SUMMARY = f"""
    SELECT order_date::DATE AS order_day, {PERIOD_METRICS}
    FROM delivery_orders LEFT JOIN {ORDER_SUMS} USING (order_id) GROUP BY order_day
"""

STREAM_LATE_DELIVERIES = """
    SELECT date_trunc('hour', delivery_date) AS hour_start, area, count(*) AS due_orders,
           count(*) FILTER (exec_date > delivery_date) AS late_orders,
           count(*) - count(exec_date) AS undelivered_orders
    FROM delivery_orders LEFT JOIN locations USING (location_id)
    WHERE delivery_date IS NOT NULL AND order_state IS DISTINCT FROM 'CANCEL'
    GROUP BY hour_start, area HAVING late_orders + undelivered_orders > 0
"""

STREAM_ORDER_UPDATES = f"""
    SELECT order_id, update_id, is_deleted, emp_id, exec_date, order_state FROM {LATEST_UPDATES}
"""

STREAM_LINE_VALIDATION = """
    SELECT coalesce(nullif(faults, ''), 'accepted') AS verdict, count(*) AS line_count,
           sum(quantity)::BIGINT AS total_quantity
    FROM (
        SELECT quantity, concat_ws(
            ',',
            if(line.order_id IS DISTINCT FROM parent.order_id, 'fk_order_id', NULL),
            if(line.product_id IS DISTINCT FROM product.product_id, 'fk_product_id', NULL),
            if(quantity < 1 OR quantity > 100, 'quantity_range', NULL)
        ) AS faults
        FROM order_details line
        LEFT JOIN delivery_orders parent ON parent.order_id = line.order_id
        LEFT JOIN products product ON product.product_id = line.product_id
    )
    GROUP BY verdict
"""

STREAM_BIG_LINE_ALERTS = BIG_LINES
