"""DuckDB SQL fragments shared by the `*_sql` modules."""

from ordermill.snapshot import LAST_DAY

TODAY = f"DATE '{LAST_DAY}'"

FULL_NAME = "format('{} {} {}', name, last_name, patronymic)"

# Order lines with a known product, including the product columns and the line amount.
PRICED_LINES = """(
    SELECT *, price::DECIMAL(38, 2) * quantity AS amount
    FROM order_details JOIN products USING (product_id)
)"""

ORDER_SUMS = f"""(
    SELECT order_id, count(*) AS line_count, sum(amount) AS order_total
    FROM {PRICED_LINES} GROUP BY order_id
)"""

# Counts all order lines, including those with unknown products.
ORDER_SUMS_OF_ALL_LINES = """(
    SELECT order_id, count(*) AS line_count, sum(price::DECIMAL(38, 2) * quantity) AS total
    FROM order_details LEFT JOIN products USING (product_id) GROUP BY order_id
)"""

CATEGORIZED_PRODUCTS = "(SELECT * FROM products JOIN categories USING (category_id))"

EARNED_SHARE = (
    "CASE exec_date > delivery_date WHEN true THEN 0.85 WHEN false THEN 1.00 END"
)

IS_DESSERT = """category_id IN (
    SELECT category_id FROM categories WHERE starts_with(lower(category_name), 'десерт')
)"""

NEW_PRICE = f"if({IS_DESSERT}, round(price * 1.05), price)::DECIMAL(12, 2)"

NEW_STATE = "if(exec_date IS NULL, order_state, 'END')"


def with_table_overrides(query: str, *overrides: tuple[str, str]) -> str:
    """Wrap `query` in CTEs that shadow each named table with its override, applied in order."""
    for index, (table, override_sql) in reversed(list(enumerate(overrides))):
        query = f"""
            WITH changed_{index} AS ({override_sql})
            SELECT * FROM (WITH {table} AS (FROM changed_{index}) SELECT * FROM ({query}))
        """
    return query


def rounded_mean(amount: str) -> str:
    """Build SQL for the exact mean rounded to cents, using integers as `avg` returns a double."""
    non_null_count = f"nullif(count({amount}), 0)"
    cents = f"(abs(sum({amount}) * 200)::HUGEINT + {non_null_count}) // (2 * {non_null_count})"
    return f"((sign(sum({amount})) * ({cents}))::DECIMAL(36, 0) * 0.01)"


def union_all(queries) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


REPRICING = (("products", f"SELECT * REPLACE ({NEW_PRICE} AS price) FROM products"),)

BACKFILL = (
    (
        "delivery_orders",
        f"SELECT * REPLACE ({NEW_STATE} AS order_state) FROM delivery_orders",
    ),
)

PURGE = (
    (
        "order_details",
        """SELECT * FROM order_details
           ANTI JOIN (FROM delivery_orders WHERE order_state = 'CANCEL') USING (order_id)""",
    ),
    (
        "delivery_orders",
        "FROM delivery_orders WHERE order_state IS DISTINCT FROM 'CANCEL'",
    ),
)

MIGRATION = (*REPRICING, *BACKFILL, *PURGE)
