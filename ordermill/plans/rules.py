"""Integrity rules for both schema versions. Rule names appear in reports and quarantine tables."""

from ordermill import domain
from ordermill.operators.constraints import (
    ForeignKey,
    MaxLength,
    PrimaryKey,
    above,
    in_order,
    not_empty,
    not_null,
    one_of,
    within,
)
from ordermill.sources.schemas import SCHEMAS_V2

FLAG_VALUES = (domain.FLAG_CLEAR, domain.FLAG_SET)

# Version 2 length limits: one for phones, posts and area names, and one for comments.
NAME_LIMIT = 100
COMMENT_LIMIT = 256

REQUIRED_TEXT_RULES = (
    not_null("categories", "category_name"),
    not_empty("categories", "category_name"),
    not_null("products", "product_name"),
    not_empty("products", "product_name"),
    not_null("customers", "name"),
    not_empty("customers", "name"),
    not_null("locations", "street"),
    not_empty("locations", "street", name="street_name_is_not_empty"),
    not_null("locations", "house_number"),
)

AREA_TEXT_RULES = (not_null("areas", "area_name"), not_empty("areas", "area_name"))

# Before the migration, `area` is a nullable column of `locations`.
LOCATION_AREA_NOT_EMPTY = not_empty("locations", "area", name="area_name_is_not_empty")

QUANTITY_RANGE = within("order_details", "quantity_range", "quantity", 1, 100)

BUSINESS_RULES = (
    one_of("products", "hot_bool", "hot", FLAG_VALUES),
    one_of("products", "vegan_bool", "vegan", FLAG_VALUES),
    above("products", "price_range", "price", 0),
    in_order(
        "delivery_orders", "delivery_after_ordered", "order_date", "delivery_date"
    ),
    in_order("delivery_orders", "exec_after_ordered", "order_date", "exec_date"),
    QUANTITY_RANGE,
)


def _build_foreign_key(
    table: str, column: str, parent_table: str, name: str | None = None
) -> ForeignKey:
    return ForeignKey(
        table,
        name or f"fk_{column}",
        column,
        parent_table,
        SCHEMAS_V2[parent_table].names[0],
    )


LINE_ORDER_FK = _build_foreign_key("order_details", "order_id", "delivery_orders")
LINE_PRODUCT_FK = _build_foreign_key("order_details", "product_id", "products")
ORDER_LOCATION_FK = _build_foreign_key("delivery_orders", "location_id", "locations")
MANAGER_FK = _build_foreign_key(
    "employees", "manager_id", "employees", name="manager_is_an_employee"
)

SOURCE_FOREIGN_KEYS = (
    _build_foreign_key("products", "category_id", "categories"),
    MANAGER_FK,
    _build_foreign_key("delivery_orders", "cust_id", "customers"),
    _build_foreign_key("delivery_orders", "emp_id", "employees"),
    ORDER_LOCATION_FK,
    LINE_ORDER_FK,
    LINE_PRODUCT_FK,
)

PHONE_EMPLOYEE_FK = _build_foreign_key("employee_phone_number", "emp_id", "employees")
PHONE_LENGTH = MaxLength("employee_phone_number", "phone", NAME_LIMIT)
COMMENT_LENGTH = MaxLength("employee_phone_number", "details", COMMENT_LIMIT)
POST_LENGTH = MaxLength("posts", "post", NAME_LIMIT)
AREA_LENGTH = MaxLength("areas", "area_name", NAME_LIMIT)
VERSION_2_LENGTH_RULES = (PHONE_LENGTH, COMMENT_LENGTH, POST_LENGTH, AREA_LENGTH)

# The same limits, applied to the input columns that populate the version 2 columns.
INPUT_LENGTH_RULES = (
    MaxLength("employees", "phone", NAME_LIMIT),
    MaxLength("employees", "post", NAME_LIMIT),
    MaxLength("locations", "area", NAME_LIMIT),
    MaxLength("new_phones", "phone", NAME_LIMIT),
    MaxLength("new_phones", "details", COMMENT_LIMIT),
)

# Rules that a source row must satisfy to be published.
PUBLISHING_RULES = (
    LINE_ORDER_FK,
    LINE_PRODUCT_FK,
    MANAGER_FK,
    *REQUIRED_TEXT_RULES,
    *BUSINESS_RULES,
)

# All constraints of the version 2 schema.
VERSION_2_RULES = (
    PrimaryKey("employee_phone_number", ("phone_id",)),
    PrimaryKey("posts", ("post_id",)),
    PrimaryKey("employee_post", ("id",)),
    PrimaryKey("areas", ("area_id",)),
    PHONE_EMPLOYEE_FK,
    _build_foreign_key("employee_post", "post_id", "posts"),
    _build_foreign_key("employee_post", "employee_id", "employees"),
    *VERSION_2_LENGTH_RULES,
    *AREA_TEXT_RULES,
    *PUBLISHING_RULES,
)
