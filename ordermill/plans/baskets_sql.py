"""Brute-force DuckDB reference queries for the `baskets` jobs."""

from ordermill.plans.model_sql import CATEGORIZED_PRODUCTS, PRICED_LINES, TODAY


def _copurchased_lines_sql(category_term: str, date_filter: str) -> str:
    return f"""(
        SELECT order_id, product_id, product_name, category_name,
               (contains(lower(category_name), '{category_term}') AND '1' IN (hot, vegan)) IS TRUE AS anchor
        FROM order_details JOIN {CATEGORIZED_PRODUCTS} USING (product_id)
        JOIN delivery_orders USING (order_id)
        WHERE {date_filter}
        QUALIFY bool_or(anchor) OVER (PARTITION BY order_id)
    )"""


COPURCHASED_THIS_MONTH = f"""
    SELECT product_name, category_name
    FROM {_copurchased_lines_sql("пицца", f"last_day(order_date) = last_day({TODAY})")}
    GROUP BY product_id, product_name, category_name
"""

COPURCHASED_IN_SEASON = f"""
    SELECT category_name, product_name
    FROM {_copurchased_lines_sql("пицц", "month(delivery_date) IN (6, 7, 8)")} GROUP BY ALL
"""

COPURCHASED_WITHOUT_ANCHORS = f"""
    SELECT product_id, product_name, category_name, count(DISTINCT order_id) AS order_count
    FROM {_copurchased_lines_sql("пицц", "month(order_date) IN (6, 7, 8)")} WHERE NOT anchor GROUP BY ALL
"""

HOT_PIZZA_ORDERS = f"""(
    SELECT order_id, count(*) FILTER (hot_pizza) AS hot_pizzas,
           sum(amount) FILTER (drink) AS drinks,
           first(drink ORDER BY product_id::VARCHAR DESC) AS ends_in_drink
    FROM (
        SELECT *, contains(lower(category_name), 'напит') AS drink,
               contains(lower(category_name), 'пицц') AND hot = '1' AS hot_pizza
        FROM {PRICED_LINES} LEFT JOIN categories USING (category_id)
    )
    WHERE order_id IS NOT NULL GROUP BY order_id HAVING hot_pizzas > 0
)"""

ADDON_SPEND = f"""
    SELECT if(ends_in_drink, drinks * hot_pizzas, 0)::DECIMAL(38, 2) AS drinks_cost
    FROM {HOT_PIZZA_ORDERS}
"""

ADDON_SPEND_EXACT = (
    f"SELECT order_id, coalesce(drinks, 0) AS drinks_cost FROM {HOT_PIZZA_ORDERS}"
)

BASKET_CTES = f"""
    items AS (SELECT DISTINCT order_id, product_id FROM {PRICED_LINES} WHERE order_id IS NOT NULL),
    baskets AS (SELECT count(DISTINCT order_id) AS total FROM items)
"""

PRODUCT_PAIR_AFFINITY = f"""
    WITH {BASKET_CTES},
    counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM items)
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.orders AS orders_a, b.orders AS orders_b,
           count(*)::DOUBLE * (FROM baskets) / (a.orders::DOUBLE * b.orders) AS lift
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 5
"""

FREQUENT_BASKETS = f"""
    WITH RECURSIVE {BASKET_CTES},
    grown(order_id, members, order_count) AS (
        SELECT order_id, [product_id], count(*) OVER (PARTITION BY product_id) FROM items
        UNION ALL
        SELECT order_id, list_append(members, product_id),
               count(*) OVER (PARTITION BY members, product_id)
        FROM grown JOIN items USING (order_id)
        WHERE product_id > members[-1]
          AND order_count >= 10 AND order_count * 1000 >= (FROM baskets)
    )
    SELECT DISTINCT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size,
           order_count
    FROM grown WHERE set_size > 1 AND order_count >= 10 AND order_count * 1000 >= (FROM baskets)
"""
