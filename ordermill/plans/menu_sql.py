"""DuckDB SQL equivalents of the `menu` jobs. Integer arithmetic keeps quotient rounding exact."""

from ordermill.plans.model_sql import CATEGORIZED_PRODUCTS, rounded_mean

PRODUCTS_IN_CATEGORY = "FROM products WHERE category_id = 1"

PRODUCTS_MENTIONING = """
    SELECT product_name, description FROM products WHERE contains(lower(description), 'моцарелла')
"""

FLAGGED_PRODUCTS_MENTIONING = f"""
    SELECT product_name, description, category_id FROM ({PRODUCTS_IN_CATEGORY})
    WHERE '1' IN (hot, vegan) AND contains(lower(description), 'базилик')
"""

PRICE_BAND_PRODUCTS = """
    SELECT product_name, price, hot, vegan FROM products
    WHERE price >= 460
      AND price <= CASE vegan WHEN '1' THEN 560 WHEN '0' THEN if(category_id = 1, 510, NULL) END
"""

PRICE_HEADROOM = """
    WITH in_cents AS (
        SELECT product_name, price,
               if(price > 0, (price * 100)::HUGEINT, NULL) AS cents,
               rpad('1', length(cents::VARCHAR)::INT, '0')::HUGEINT AS unit,
               unit - 1 - cents % unit AS room
        FROM products
    )
    SELECT product_name, price,
           (((20 * room * unit + cents) // (2 * cents))::DECIMAL(30, 0) * 0.001)::DECIMAL(15, 3)
               AS raise_pct,
           (room::DECIMAL(30, 0) * 0.01)::DECIMAL(12, 2) AS raise_exact,
           (room // 100)::BIGINT AS raise_whole
    FROM in_cents
"""

NET_PRICE_UNDER_CAP = """
    SELECT product_name, description, price,
           round(price * [1, 0.985, 0.99, 0.98][1 + if(hot = '1', 1, 0) + if(vegan = '1', 2, 0)], 2)
               ::DECIMAL(12, 2) AS cost_price,
           hot, vegan
    FROM products LEFT JOIN (VALUES (1, 500), (4, 180)) caps(category_id, cap) USING (category_id)
    WHERE cost_price <= coalesce(cap, 60)
"""

PRODUCT_CATALOG = (
    f"SELECT category_name, product_name, description FROM {CATEGORIZED_PRODUCTS}"
)

BULK_ORDERED_PRODUCTS = """
    SELECT product_name, price
    FROM products SEMI JOIN (FROM order_details WHERE quantity > 9) USING (product_id)
    GROUP BY ALL
"""

MEAN_PRICE = rounded_mean("price") + "::DECIMAL(12, 2)"

AVG_PRICE = f"""
    SELECT {MEAN_PRICE} AS avg_price FROM {CATEGORIZED_PRODUCTS}
    WHERE contains(lower(category_name), 'пицца')
"""

AVG_PRICE_BY_CATEGORY = f"""
    SELECT category_name, {MEAN_PRICE} AS avg_price FROM {CATEGORIZED_PRODUCTS} GROUP BY ALL
"""
