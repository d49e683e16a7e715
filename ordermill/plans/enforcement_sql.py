"""DuckDB SQL equivalent of `enforcement`, tracking the three modified tables after each write."""

from ordermill.plans.integrity_sql import VALID_TABLE_CTES, violates_any_rule, is_orphan
from ordermill.plans.model_sql import NEW_PRICE, union_all
from ordermill.plans.updates_sql import LATEST_UPDATES

_TABLES = ("products", "orders", "lines")


def _build_merge_queries(log: str) -> dict[str, str]:
    return {
        "orders": f"""FROM orders_@ ANTI JOIN {log} USING (order_id) UNION ALL
            SELECT * EXCLUDE (update_id, changed_at, is_deleted) FROM {log} WHERE NOT is_deleted""",
        "lines": f"FROM lines_@ ANTI JOIN (FROM {log} WHERE is_deleted) USING (order_id)",
    }


# Queries for the tables each write replaces. "@" is a placeholder for the number of prior writes.
_WRITES = {
    "reprice": {"products": f"SELECT * REPLACE ({NEW_PRICE} AS price) FROM products_@"},
    "merge": _build_merge_queries(LATEST_UPDATES),
    "merge_rest": _build_merge_queries(
        f"""(FROM {LATEST_UPDATES} ANTI JOIN
             (FROM tried_orders_2 WHERE {violates_any_rule("delivery_orders")}) USING (order_id))"""
    ),
    "append": {
        "lines": "FROM lines_@ UNION ALL (FROM order_details EXCEPT ALL FROM kept_order_details)"
    },
    "withdraw": {"products": "FROM products_@ WHERE category_id IS DISTINCT FROM 4"},
    "purge": {
        "orders": "FROM orders_@ WHERE order_state IS DISTINCT FROM 'CANCEL'",
        "lines": """FROM lines_@
            ANTI JOIN (FROM orders_@ WHERE order_state = 'CANCEL') USING (order_id)""",
    },
}


def _build_write_ctes(n: int, queries: dict[str, str]) -> dict[str, str]:
    staged_ctes = {
        f"tried_{table}_{n}": queries.get(table, f"FROM {table}_@") for table in _TABLES
    }
    invalid_count_sql = f"""SELECT (SELECT count(*) FROM tried_products_{n} WHERE {violates_any_rule("products")})
        + (SELECT count(*) FROM tried_orders_{n} WHERE {violates_any_rule("delivery_orders")})
        + (SELECT count(*) FROM tried_lines_{n} WHERE {violates_any_rule("order_details")}
           OR {is_orphan("order_id", f"tried_orders_{n}")}
           OR {is_orphan("product_id", f"tried_products_{n}")})"""
    committed_ctes = {
        f"{table}_{n}": f"""FROM tried_{table}_{n} WHERE (FROM bad_{n}) = 0
            UNION ALL FROM {table}_@ WHERE (FROM bad_{n}) > 0""" for table in _TABLES
    }
    ctes = staged_ctes | {f"bad_{n}": invalid_count_sql} | committed_ctes
    return {name: query.replace("@", str(n - 1)) for name, query in ctes.items()}


_WRITE_CTES = ",\n".join(
    f"{name} AS MATERIALIZED ({query})"
    for n, queries in enumerate(_WRITES.values(), start=1)
    for name, query in _build_write_ctes(n, queries).items()
)

_OUTCOMES = union_all(
    f"""SELECT '{name}' AS write_name, (FROM bad_{n}) = 0 AS applied, (FROM bad_{n}) AS bad_rows,
               (SELECT count(*) FROM orders_{n}) AS order_rows,
               (SELECT count(*) FROM lines_{n}) AS line_rows,
               (SELECT sum(price) FROM products_{n}) AS price_total"""
    for n, name in enumerate(_WRITES, start=1)
)

ENFORCE_RULES_ON_WRITES = f"""
    WITH {VALID_TABLE_CTES}, products_0 AS (FROM kept_products), orders_0 AS (FROM kept_delivery_orders),
    lines_0 AS (FROM kept_order_details), {_WRITE_CTES}
    {_OUTCOMES}
"""
