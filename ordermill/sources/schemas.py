"""Declared schemas for both database versions.

All columns are nullable so that invalid rows reach the integrity checks. The first column is
the primary key, except in `order_details`, `order_updates` and `new_phones`, which have none.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ordermill.errors import SchemaError
from ordermill.functions.money import PRICE_TYPE

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# `delivery_date` is the deadline and `exec_date` is the actual delivery time.
_ORDER_COLUMNS = {
    "order_id": ID,
    "cust_id": ID,
    "emp_id": ID,
    "location_id": ID,
    "order_date": TIME,
    "delivery_date": TIME,
    "exec_date": TIME,
    "order_state": TEXT,
}
_NAME_COLUMNS = {"name": TEXT, "last_name": TEXT, "patronymic": TEXT}
_ADDRESS_COLUMNS = {"street": TEXT, "house_number": TEXT, "apartment": TEXT}

SCHEMAS_V1 = {
    "categories": _table(category_id=ID, category_name=TEXT),
    "products": _table(
        product_id=ID,
        product_name=TEXT,
        description=TEXT,
        category_id=ID,
        price=PRICE_TYPE,
        hot=TEXT,
        vegan=TEXT,
    ),
    "customers": _table(cust_id=ID, **_NAME_COLUMNS),
    "employees": _table(
        emp_id=ID,
        **_NAME_COLUMNS,
        manager_id=ID,
        post=TEXT,
        phone=TEXT,
        birthday=DateType(),
    ),
    "locations": _table(location_id=ID, **_ADDRESS_COLUMNS, area=TEXT),
    "delivery_orders": _table(**_ORDER_COLUMNS),
    "order_details": _table(order_id=ID, product_id=ID, quantity=IntegerType()),
}

SCHEMAS_V2 = SCHEMAS_V1 | {
    "employees": _table(emp_id=ID, **_NAME_COLUMNS, manager_id=ID, birthday=DateType()),
    "locations": _table(location_id=ID, **_ADDRESS_COLUMNS, area_id=TEXT),
    "employee_phone_number": _table(phone_id=ID, phone=TEXT, details=TEXT, emp_id=ID),
    "posts": _table(post_id=ID, post=TEXT),
    "employee_post": _table(id=ID, post_id=ID, employee_id=ID),
    "areas": _table(area_id=ID, area_name=TEXT),
}

# Input feeds to be merged into the tables above.
FEED_SCHEMAS = {
    "order_updates": _table(
        update_id=ID, changed_at=TIME, is_deleted=BooleanType(), **_ORDER_COLUMNS
    ),
    "new_phones": _table(emp_id=ID, phone=TEXT, details=TEXT),
}

INPUT_SCHEMAS = SCHEMAS_V1 | FEED_SCHEMAS


def validate_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise `SchemaError` for missing columns or type mismatches. Extra columns are allowed."""
    types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in types:
            errors.append(f"{field.name} is missing")
        elif types[field.name] != field.dataType:
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"table {table} does not fit its schema: {'; '.join(errors)}")
