"""DuckDB reference queries for `updates`."""

from ordermill.plans.model_sql import (
    IS_DESSERT,
    NEW_PRICE,
    NEW_STATE,
    PURGE,
    with_table_overrides,
)

REPRICE_CATEGORY = f"""
    SELECT product_id, {NEW_PRICE} AS price, ({IS_DESSERT}) IS TRUE AS updated FROM products
"""

BACKFILL_ORDER_STATE = f"""
    SELECT order_id, new_state AS order_state, new_state IS DISTINCT FROM old_state AS updated
    FROM (SELECT order_id, order_state AS old_state, {NEW_STATE} AS new_state FROM delivery_orders)
"""

PURGE_CANCELLED_ORDERS = with_table_overrides(
    """
    SELECT order_id, bool_or(is_order) AS has_order, max(order_state) AS order_state,
           count(*) FILTER (NOT is_order) AS line_count, sum(quantity)::BIGINT AS total_quantity
    FROM (
        SELECT order_id, order_state, true AS is_order FROM delivery_orders
        UNION ALL BY NAME
        SELECT order_id, quantity, false AS is_order FROM order_details
    )
    GROUP BY order_id
    """,
    *PURGE,
)

PRODUCTS_WITH_LINE_COUNT = """(
    SELECT *, (SELECT count(*) FROM order_details line WHERE line.product_id = product.product_id)
               AS line_count
    FROM products product
)"""

DELETE_UNREFERENCED_PRODUCTS = f"""
    SELECT product_id, product_name, line_count, if(line_count = 0, 'deleted', 'blocked') AS outcome
    FROM {PRODUCTS_WITH_LINE_COUNT} WHERE category_id = 4
"""

LATEST_UPDATES = """(
    FROM order_updates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC) = 1
)"""

MERGE_ORDER_UPDATES = f"""
    WITH merged AS (
        SELECT * FROM delivery_orders ANTI JOIN order_updates USING (order_id)
        UNION ALL
        SELECT * EXCLUDE (update_id, changed_at, is_deleted) FROM {LATEST_UPDATES}
        WHERE NOT is_deleted
    )
    SELECT *, (SELECT count(*) FROM order_details line WHERE line.order_id = merged.order_id)
               AS line_count
    FROM merged
"""

NUMBER_ORDER_LINES = """
    SELECT row_number() OVER (
               ORDER BY order_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST
           ) AS line_id, *
    FROM order_details
"""
