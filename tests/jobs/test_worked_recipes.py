"""Check the recipes' boundary, null and rounding behavior against hand-computed rows."""

from decimal import Decimal as D

import pytest

from ordermill.cli import find_jobs
from ordermill.session import run_concurrently
from tests.support import (
    CATEGORIES,
    to_multiset,
    order_line,
    order,
    person,
    product,
    write_source,
)

NOON = "2024-03-01 12:00"
JUST_BEFORE = "2024-03-01 11:59:59.9"
JUST_AFTER = "2024-03-01 12:00:00.1"

SHOP = {
    "categories": CATEGORIES,
    "products": [
        product(1, "100.00", description="ёж😀"),
        product(2, "100.00", description=""),
        product(3, "99.50"),
        product(4, "-0.50", None),
        product(5, None, 2),
    ],
    "customers": [person("А Б В", cust_id=1), person("А Б", cust_id=2)],
    "employees": [
        {"emp_id": 1, "manager_id": 1},
        {"emp_id": 2, "manager_id": 9},
        {"emp_id": 3},
    ],
    "locations": [
        {
            "location_id": 1,
            "street": "ПРОСПЕКТ Мира",
            "house_number": "7а",
            "area": "x",
        },
        {"location_id": 2, "house_number": "", "area": "y"},
        {"location_id": 3, "house_number": " "},
        {"location_id": 4, "house_number": " "},
    ],
    "delivery_orders": [
        order(1, NOON, NOON, NOON, emp_id=1, cust_id=1, location_id=1),
        order(2, NOON, NOON, JUST_AFTER, "CANCEL", emp_id=1, cust_id=1, location_id=1),
        order(3, NOON, NOON, JUST_BEFORE, "end ", emp_id=1, location_id=2),
        order(4, state=None),
        order(5, due=NOON, emp_id=9),
    ],
    "order_details": [
        *(
            order_line(1, 1, 10),
            order_line(1, 3, 9),
            order_line(2, 4, 100),
            order_line(9, 4, 101),
        ),
        *(order_line(3, 2, None), order_line(None, 5, 0), order_line(1, 9, 1)),
    ],
}

# Columns to check and expected rows for each recipe. Single-column rows are given as scalars.
EXPECTED = {
    "late_orders": ("order_id", [2]),
    "contradictory_orders": ("order_id", [2, 5]),
    "bulk_lines": ("quantity", [10, 100]),
    "locations_by_street": ("location_id", [1]),
    "unassigned_orders": ("order_id", [4]),
    "delivery_statuses": (
        "delivery_status",
        ["вовремя", "не доставлен"] * 2 + ["с опозданием"],
    ),
    "distinct_addresses": ("house_number", ["7а", "", " "]),
    "order_addresses": ("order_id", [1, 2, 3]),
    "order_couriers": ("order_id", [1, 2, 3, 4, 5]),
    "customer_order_counts": ("cust_id orders", [(1, 2), (2, 0)]),
    "customer_names": ("full_name", ["А Б В", None]),
    "description_lengths": ("characters", [3, 0, None, None, None]),
    "line_discounts": (
        "discount",
        [150, D("134.325"), D("-7.5"), D("-7.575"), None, None],
    ),
    "courier_on_time_percent": ("emp_id on_time_pct", [(1, 66)]),
    "prices_with_cents": ("cents", [D("0.5"), D("-0.5")]),
    "price_place_values": ("place_value", [100, 100, 10, None, None]),
    "products_by_price_magnitude": ("magnitude products", [(2, 2), (1, 1), (None, 2)]),
    "price_histogram": ("band products", [(100, 2), (0, 1), (-100, 1), (None, 1)]),
    "late_delivery_prices": ("late_price", [85, 85, D("84.58"), D("-0.43"), None]),
    "whole_prices": ("whole_price", [100, 100, 100, -1, None]),
    "house_numbers": (
        "location_id house",
        [("1", 7), ("2", None), ("3", None), ("4", None)],
    ),
    "orders_by_month": ("year month orders", [(2024, 3, 3), (None, None, 2)]),
    "orders_by_hour": ("hour orders", [(12, 3), (None, 2)]),
    "orders_by_state": ("order_state", ["END", "CANCEL", "end ", None]),
    "sales_overview": ("lines units amount", [(6, 220, 1795)]),
    "product_sales": (
        "units amount",
        [(10, 1000), (None, None), (9, D("895.5")), (201, D("-100.5")), (0, None)],
    ),
    "mean_order_by_area": ("area mean_total", [("x", D("922.75")), ("y", None)]),
    "address_completeness": ("area with_street", [("x", 1), ("y", 0), (None, 0)]),
    "customers_per_courier": ("emp_id orders customers", [(1, 3, 1), (9, 1, 0)]),
    "punctuality_by_area": ("on_time late late_amount", [(1, 1, -50), (1, 0, None)]),
    "cancellation_rate_by_area": ("area cancelled_share", [("x", 0.5), ("y", None)]),
    "dearest_products": ("product_id", [1, 2, 4]),
    "lines_without_order": ("order_id", [9]),
    "missing_managers": ("manager_id row_count", [(9, 1)]),
    "orders_without_deadline": ("order_id", [4]),
    "empty_house_numbers": ("location_id", [2]),
    "orders_in_unknown_states": ("order_id", [3]),
    "lines_with_bad_quantity": ("quantity", [0, 101]),
    "delivered_before_ordered": ("order_id", [3]),
    "standardize_order_states": ("order_state", ["END", "CANCEL", "END", None, "END"]),
    "clear_unknown_couriers": ("emp_id", [1, 1, 1, None, None]),
    "clear_impossible_deliveries": ("order_id exec_date", [(3, None)]),
    "drop_empty_lines": ("quantity", [10, 9, 100, 101, None, 1]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("shop"), **SHOP)
    jobs = find_jobs()

    def run_recipe(name):
        return to_multiset(jobs[name](spark, source).select(*EXPECTED[name][0].split()))

    return dict(zip(EXPECTED, run_concurrently(spark, run_recipe, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_recipe_returns_expected_rows(results, name):
    expected_rows = [
        row if isinstance(row, tuple) else (row,) for row in EXPECTED[name][1]
    ]
    assert results[name] == to_multiset(expected_rows)
