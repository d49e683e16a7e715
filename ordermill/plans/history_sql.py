"""DuckDB SQL equivalent of the `history` plan."""

from ordermill.sources.schemas import SCHEMAS_V1

_COLUMNS = SCHEMAS_V1["delivery_orders"].names[1:]
_MASKED_COLUMNS = ", ".join(
    f"if(is_deleted, NULL, {column}) AS {column}" for column in _COLUMNS
)
_HAS_CHANGED = " OR ".join(
    f"{column} IS DISTINCT FROM lag({column}) OVER along"
    for column in ("is_deleted", *_COLUMNS)
)
_VERSION_WINDOW = (
    "WINDOW along AS (PARTITION BY order_id ORDER BY update_id NULLS FIRST)"
)

ORDER_VERSION_HISTORY = f"""
    WITH entries AS (
        SELECT *, false AS is_deleted FROM delivery_orders
        UNION ALL BY NAME
        SELECT DISTINCT update_id, changed_at, is_deleted, order_id, {_MASKED_COLUMNS} FROM order_updates
    ), changes AS (
        SELECT *, max(changed_at) OVER along AS valid_from FROM entries {_VERSION_WINDOW} QUALIFY {_HAS_CHANGED}
    )
    SELECT order_id, row_number() OVER along AS version, valid_from,
           lead(valid_from) OVER along AS valid_to, is_deleted, {", ".join(_COLUMNS)}
    FROM changes {_VERSION_WINDOW}
"""
