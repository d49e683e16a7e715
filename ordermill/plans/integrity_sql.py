"""DuckDB SQL equivalents of the `integrity` jobs. Rule predicates match the violating rows."""

from ordermill.plans.model_sql import MIGRATION, with_table_overrides, union_all
from ordermill.plans.staff_sql import MANAGEMENT_CHAIN
from ordermill.sources.schemas import INPUT_SCHEMAS, SCHEMAS_V1

TEXT_CHECKS = (
    ("categories", "category_name_not_null", "category_name IS NULL"),
    ("categories", "category_name_is_not_empty", "category_name = ''"),
    ("products", "product_name_not_null", "product_name IS NULL"),
    ("products", "product_name_is_not_empty", "product_name = ''"),
    ("customers", "name_not_null", "name IS NULL"),
    ("customers", "name_is_not_empty", "name = ''"),
    ("locations", "street_not_null", "street IS NULL"),
    ("locations", "street_name_is_not_empty", "street = ''"),
    ("locations", "house_number_not_null", "house_number IS NULL"),
)

AREA_CHECKS = (
    ("areas", "area_name_not_null", "area IS NULL"),
    ("areas", "area_name_is_not_empty", "area = ''"),
)

BUSINESS_CHECKS = (
    ("products", "hot_bool", "hot NOT IN ('0', '1')"),
    ("products", "vegan_bool", "vegan NOT IN ('0', '1')"),
    ("products", "price_range", "price <= 0"),
    ("delivery_orders", "delivery_after_ordered", "delivery_date < order_date"),
    ("delivery_orders", "exec_after_ordered", "exec_date < order_date"),
    ("order_details", "quantity_range", "quantity < 1 OR quantity > 100"),
)

SOURCE_CHECKS = (
    *TEXT_CHECKS,
    ("locations", "area_name_is_not_empty", "area = ''"),
    *BUSINESS_CHECKS,
)

FOREIGN_KEYS = (
    ("products", "category_id", "categories"),
    ("employees", "manager_id", "employees"),
    ("delivery_orders", "cust_id", "customers"),
    ("delivery_orders", "emp_id", "employees"),
    ("delivery_orders", "location_id", "locations"),
    ("order_details", "order_id", "delivery_orders"),
    ("order_details", "product_id", "products"),
)

LENGTH_LIMITS = (
    ("employees", "phone", 100),
    ("employees", "post", 100),
    ("locations", "area", 100),
    ("new_phones", "phone", 100),
    ("new_phones", "details", 256),
)


def _key(table: str) -> str:
    return INPUT_SCHEMAS[table].names[0]


def _violation_counts_sql(checks) -> str:
    return union_all(
        f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS violations
            FROM {table} WHERE {predicate}""" for table, rule, predicate in checks
    )


def violates_any_rule(table: str) -> str:
    """Return a predicate matching rows of `table` that violate a text or business rule."""
    return " OR ".join(
        predicate
        for rule_table, _, predicate in TEXT_CHECKS + BUSINESS_CHECKS
        if rule_table == table
    )


def is_orphan(column: str, parent: str, parent_key: str | None = None) -> str:
    """Return a predicate matching rows whose non-null foreign key has no parent row."""
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {parent_key or column} FROM {parent}))"


def _valid_rows_sql(table: str) -> str:
    return f"FROM {table} WHERE ({violates_any_rule(table)}) IS NOT TRUE"


VALIDATE_LINE_PRODUCTS = """
    FROM order_details ANTI JOIN products USING (product_id) WHERE product_id IS NOT NULL
"""

VALIDATE_MANAGERS = """
    SELECT emp_id, name, last_name, patronymic, manager_id FROM employees
    WHERE manager_id NOT IN (SELECT emp_id FROM employees)
"""

VALIDATE_REQUIRED_TEXT = f"""
    WITH areas AS (SELECT DISTINCT area FROM locations WHERE area IS NOT NULL)
    {_violation_counts_sql(TEXT_CHECKS + AREA_CHECKS)}
"""

VALIDATE_BUSINESS_RULES = _violation_counts_sql(BUSINESS_CHECKS)

CHECK_PRIMARY_KEY = """
    SELECT order_id, product_id, count(*) AS row_count,
           if(order_id IS NULL OR product_id IS NULL, 'null', 'duplicate') AS reason
    FROM order_details GROUP BY order_id, product_id HAVING row_count > 1 OR reason = 'null'
"""

CHECK_FOREIGN_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
               count(*) AS row_count
        FROM {table}
        WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {_key(parent)} FROM {parent})
        GROUP BY {column}"""
    for table, column, parent in FOREIGN_KEYS
)

CHECK_MAX_LENGTH = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {_key(table)} AS row_id,
               length(rtrim({column}, ' '))::INT AS text_length, {limit} AS max_length
        FROM {table} WHERE text_length > max_length"""
    for table, column, limit in LENGTH_LIMITS
)

LIST_RULE_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, {_key(table)} AS row_id
        FROM {table} WHERE {predicate}""" for table, rule, predicate in SOURCE_CHECKS
)

_VALID_ROW_COUNTS = union_all(f"""SELECT '{table}' AS table_name, count(*) AS kept_rows,
               (SELECT count(*) FROM {table}) - count(*) AS quarantined_rows
        FROM kept_{table}""" for table in SCHEMAS_V1)

VALID_TABLE_CTES = f"""
    kept_categories AS ({_valid_rows_sql("categories")}),
    kept_products AS ({_valid_rows_sql("products")}),
    kept_customers AS ({_valid_rows_sql("customers")}),
    kept_locations AS ({_valid_rows_sql("locations")}),
    kept_delivery_orders AS ({_valid_rows_sql("delivery_orders")}),
    kept_employees AS (FROM ({MANAGEMENT_CHAIN}) WHERE status <> 'broken'),
    kept_order_details AS (
        {_valid_rows_sql("order_details")}
        AND (order_id IS NULL OR order_id IN (SELECT order_id FROM kept_delivery_orders))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM kept_products))
    )
"""

PUBLISH_VALID_ROWS = f"WITH {VALID_TABLE_CTES} {_VALID_ROW_COUNTS}"

_MIGRATED_CHECKS = (
    *TEXT_CHECKS,
    *BUSINESS_CHECKS,
    ("order_details", "fk_order_id", is_orphan("order_id", "delivery_orders")),
    ("order_details", "fk_product_id", is_orphan("product_id", "products")),
    (
        "employees",
        "manager_is_an_employee",
        is_orphan("manager_id", "employees", "emp_id"),
    ),
)

_EXTRACTED_VIOLATION_QUERIES = (
    """SELECT 'employee_phone_number', 'phone_length', emp_id, phone FROM employees
       WHERE length(rtrim(phone, ' ')) > 100""",
    """SELECT DISTINCT 'posts', 'post_length', NULL, post FROM employees
       WHERE length(rtrim(post, ' ')) > 100""",
    """SELECT DISTINCT 'areas', if(area = '', 'area_name_is_not_empty', 'area_name_length'),
                       NULL, area
       FROM locations WHERE area = '' OR length(rtrim(area, ' ')) > 100""",
)

VALIDATE_MIGRATED_DATABASE = with_table_overrides(
    union_all(
        [
            f"""SELECT '{table}' AS table_name, '{rule}' AS rule, {_key(table)} AS row_id,
                       NULL::TEXT AS row_text
                FROM {table} WHERE {predicate}"""
            for table, rule, predicate in _MIGRATED_CHECKS
        ]
        + list(_EXTRACTED_VIOLATION_QUERIES)
    ),
    *MIGRATION,
)
