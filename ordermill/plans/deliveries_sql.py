"""DuckDB SQL equivalents of the `deliveries` plans."""

from ordermill.plans.model_sql import FULL_NAME, ORDER_SUMS, ORDER_SUMS_OF_ALL_LINES

COURIERS = f"(SELECT emp_id, {FULL_NAME} AS courier_name, true AS known FROM employees)"

DELIVERY_STATUS = """if(
    exec_date IS NULL, 'не доставлен', if(exec_date > delivery_date, 'с опозданием', 'вовремя')
)"""

DELIVERIES = f"""(
    SELECT order_id, if(known, courier_name, 'не назначен') AS employee, {FULL_NAME} AS customer,
           total, exec_date, {DELIVERY_STATUS} AS delivery_status, known
    FROM delivery_orders JOIN customers USING (cust_id)
    JOIN {ORDER_SUMS_OF_ALL_LINES} USING (order_id) LEFT JOIN {COURIERS} USING (emp_id)
)"""

DELIVERY_REPORT = f"SELECT * EXCLUDE (known) FROM {DELIVERIES}"

DELIVERY_REPORT_ASSIGNED = f"SELECT * EXCLUDE (known) FROM {DELIVERIES} WHERE known"

TOP_ON_TIME_COURIER = f"""
    SELECT courier_name FROM delivery_orders JOIN {COURIERS} USING (emp_id)
    GROUP BY emp_id, courier_name
    QUALIFY rank() OVER (ORDER BY sum(if(exec_date <= delivery_date, 1, 0)) DESC) = 1
"""

TOP_COURIER_BY_AREA_MONTH = f"""
    FROM (
        SELECT area, year(delivery_date)::INT AS year, month(delivery_date)::INT AS month,
               emp_id, courier_name, count(*) AS on_time_orders
        FROM delivery_orders JOIN {COURIERS} USING (emp_id) JOIN locations USING (location_id)
        WHERE exec_date <= delivery_date GROUP BY ALL
    )
    QUALIFY rank() OVER (PARTITION BY area, year, month ORDER BY on_time_orders DESC) = 1
"""

COURIER_SCORECARD = f"""
    WITH judged AS (
        SELECT *, epoch_us(exec_date) - epoch_us(delivery_date) AS delay
        FROM delivery_orders LEFT JOIN {ORDER_SUMS} USING (order_id)
        WHERE order_date IS NOT NULL AND emp_id IN (SELECT emp_id FROM employees)
    )
    SELECT emp_id, year(order_date)::INT AS year, month(order_date)::INT AS month,
           count(*) AS assigned, count(*) FILTER (delay <= 0) AS on_time,
           count(*) FILTER (delay > 0) AS late, count(*) - count(exec_date) AS undelivered,
           (sum(delay) FILTER (delay > 0)) / 1e6 / late AS avg_delay_seconds,
           round(0.15 * coalesce(sum(order_total) FILTER (delay > 0 AND order_state = 'END'), 0), 2)
               AS late_discount
    FROM judged GROUP BY 1, 2, 3
"""
