"""DuckDB SQL equivalents of the `duplicates` plans."""

from ordermill.plans.model_sql import ORDER_SUMS_OF_ALL_LINES

MERGE_DUPLICATE_PRODUCTS = """
    SELECT product_id,
           min(product_id) OVER (
               PARTITION BY product_name, description, category_id, price, hot, vegan
           ) AS first_id,
           (SELECT count(*) FROM order_details line WHERE line.product_id = product.product_id)
               AS moved_rows
    FROM products product WHERE product_name IS NOT NULL QUALIFY product_id > first_id
"""

MERGE_DUPLICATE_LOCATIONS = """
    SELECT location_id,
           min(location_id) OVER (PARTITION BY street, house_number, apartment, area) AS first_id,
           (SELECT count(*) FROM delivery_orders sent WHERE sent.location_id = place.location_id)
               AS moved_rows
    FROM locations place WHERE street IS NOT NULL AND house_number IS NOT NULL
    QUALIFY location_id > first_id
"""

FIND_DOUBLE_ORDERS = f"""
    SELECT order_id, min(order_id) OVER (PARTITION BY cust_id, location_id, order_date) AS first_id,
           coalesce(line_count, 0) AS line_count, total AS order_total
    FROM delivery_orders LEFT JOIN {ORDER_SUMS_OF_ALL_LINES} USING (order_id)
    WHERE cust_id IS NOT NULL AND location_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY order_id > first_id
"""
