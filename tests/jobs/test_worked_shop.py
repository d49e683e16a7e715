"""Check each job's rows and column types against hand-computed results for a small dataset."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from ordermill import snapshot
from ordermill.cli import find_jobs
from ordermill.functions.dates import current_day
from ordermill.plans import baskets, sales, staff, views
from ordermill.recipes import joins, relations, scalars
from ordermill.session import run_concurrently
from tests.support import (
    CATEGORIES,
    to_multiset,
    order_line,
    order,
    person,
    product,
    values,
    write_source,
)

ANNA = "Анна Котова Ивановна"
IVAN = "Иван Баранов Петрович"
OLEG = "Олег Лисов Юрьевич"
AREA = "Октябрьский"
MONEY = "decimal(38,2)"

SHOP = {
    "categories": CATEGORIES,
    "products": [
        product(1, "500", hot="1", description="Моцарелла и БАЗИЛИК"),
        product(2, "100.01", 3, description="базилик"),
        product(3, "0", 9, product_name="", vegan="Y"),
    ],
    "customers": [person(ANNA, cust_id=1), {"cust_id": 2}],
    "employees": [
        person(IVAN, emp_id=1, post="Курьер", birthday=date(1990, 12, 31)),
        person(OLEG, emp_id=2, post="Курьер", birthday=date(2001, 1, 1), manager_id=1),
        person(emp_id=3, manager_id=9),
    ],
    "locations": [
        {
            "location_id": 1,
            "street": "КИРОВА",
            "house_number": "7",
            "apartment": "2",
            "area": AREA,
        },
        {"location_id": 2, "street": "Кирова"},
    ],
    "delivery_orders": [
        # Delivered exactly at the deadline; total is 5000 + 100.01.
        order(1, "2024-09-30 23:30", "2024-10-01 00:30", "2024-10-01 00:30")
        | {"cust_id": 1, "emp_id": 2, "location_id": 1},
        # Delivered 90 seconds late; total is 2 x 3000 + 300.03.
        order(2, "2024-07-31 23:30", "2024-08-01 00:30", "2024-08-01 00:31:30")
        | {"cust_id": 1, "emp_id": 2, "location_id": 2},
        # Due before it was placed; total is exactly 5000.
        order(3, "2024-09-02", "2024-09-01", state="Cancel", cust_id=2),
        order(4, state=None),
    ],
    "order_details": [
        *(order_line(1, 1, 10), order_line(1, 2), order_line(1, 3, None)),
        *(order_line(2, 1, 6), order_line(2, 1, 6), order_line(2, 2, 3)),
        *(order_line(3, 1, 10), order_line(3, 9, 101)),
    ],
}

# Expected column types and rows for each job.
EXPECTED = {
    "products_mentioning": ("string string", [("product 1", "Моцарелла и БАЗИЛИК")]),
    "flagged_products_mentioning": (
        "string string bigint",
        [("product 1", "Моцарелла и БАЗИЛИК", 1)],
    ),
    "products_in_category": (
        "bigint string string bigint decimal(12,2) string string",
        [(1, "product 1", "Моцарелла и БАЗИЛИК", 1, 500, "1", "0")],
    ),
    "product_catalog": (
        "string string string",
        [
            ("Пицца", "product 1", "Моцарелла и БАЗИЛИК"),
            ("Напитки", "product 2", "базилик"),
        ],
    ),
    "street_addresses": ("string", [("КИРОВА, дом 7 кв 2",), (None,)]),
    "bulk_ordered_products": ("string decimal(12,2)", [("product 1", 500)]),
    "customers_by_area_season": ("string", [(ANNA,)]),
    "staff_with_manager": (
        "string string",
        [("Иван", "шеф"), ("Олег", "Иван"), ("Имя", None)],
    ),
    "avg_price_by_category": (
        "string decimal(12,2)",
        [("Пицца", 500), ("Напитки", D("100.01"))],
    ),
    "order_totals": (
        f"string {MONEY}",
        [("1", D("5100.01")), ("2", D("6300.03")), ("3", 5000)],
    ),
    "large_orders": (f"{MONEY} bigint bigint", [(D("6300.03"), 2, 15)]),
    "large_orders_by_category": (f"{MONEY} bigint bigint", [(D("6300.03"), 2, 15)]),
    "large_orders_placed": (
        f"bigint {MONEY} bigint bigint bigint",
        [(1, D("5100.01"), 3, 3, 11)],
    ),
    "big_line_customers": (
        f"string string {MONEY}",
        [(ANNA, "1", 5000), (ANNA, "2", 6000), (None, "3", 5000)],
    ),
    "monthly_summary_by_year": (
        f"int int bigint int int {MONEY}",
        [
            (2024, 7, 1, 100, 0, D("5355.03")),
            (2024, 9, 2, 50, 50, D("5100.01")),
            (None, None, 1, 0, 0, 0),
        ],
    ),
    "monthly_top_orders": (
        f"int int bigint bigint {MONEY}",
        [
            (2024, 8, 2, 1, D("6300.03")),
            (2024, 9, 3, 2, 5000),
            (2024, 10, 1, 1, D("5100.01")),
        ],
    ),
    "top_products_by_category": (
        f"int bigint string bigint string bigint {MONEY} int",
        [
            (2024, 1, "Пицца", 1, "product 1", 22, 11000, 1),
            (2024, 3, "Напитки", 2, "product 2", 4, D("400.04"), 1),
        ],
    ),
    "area_category_revenue": (
        f"string string string bigint {MONEY}",
        [
            ("area_category", AREA, "Пицца", 1, 5000),
            ("area_category", AREA, "Напитки", 1, D("100.01")),
            ("area_category", None, "Пицца", 1, 5100),
            ("area_category", None, "Напитки", 1, D("255.03")),
            ("area", AREA, None, 1, D("5100.01")),
            ("area", None, None, 1, D("5355.03")),
            ("category", None, "Пицца", 2, 10100),
            ("category", None, "Напитки", 2, D("355.04")),
            ("total", None, None, 2, D("10455.04")),
        ],
    ),
    "copurchased_without_anchors": (
        "bigint string string bigint",
        [(2, "product 2", "Напитки", 1)],
    ),
    "courier_scorecard": (
        f"bigint int int bigint bigint bigint bigint double {MONEY}",
        [(2, 2024, 7, 1, 0, 1, 0, 90.0, 945), (2, 2024, 9, 1, 1, 0, 0, None, 0)],
    ),
    "top_on_time_courier": ("string", [(OLEG,)]),
    "top_courier_by_area_month": (
        "string int int bigint string bigint",
        [(AREA, 2024, 10, 2, OLEG, 1)],
    ),
    "customer_order_history": (
        f"bigint bigint bigint int {MONEY} {MONEY}",
        [
            (2, 1, 1, None, D("6300.03"), D("6300.03")),
            (1, 1, 2, 61, D("5100.01"), D("11400.04")),
            (3, 2, 1, None, 5000, 5000),
        ],
    ),
    "team_totals_all_levels": (
        "bigint " * 4,
        [(1, 2, 2, 1), (2, 1, 2, 1), (3, 1, 0, 0)],
    ),
    "validate_line_products": ("bigint bigint int", [(3, 9, 101)]),
    "validate_managers": (
        "bigint string string string bigint",
        [(3, "Имя", "Фамилия", "Отчество", 9)],
    ),
    "check_primary_key": ("bigint bigint bigint string", [(2, 1, 2, "duplicate")]),
    "check_foreign_keys": (
        "string string bigint bigint",
        [
            ("products", "category_id", 9, 1),
            ("employees", "manager_id", 9, 1),
            ("order_details", "product_id", 9, 1),
        ],
    ),
    "validate_business_rules": (
        "string string bigint",
        [
            ("products", "hot_bool", 0),
            ("products", "vegan_bool", 1),
            ("products", "price_range", 1),
            ("delivery_orders", "delivery_after_ordered", 1),
            ("delivery_orders", "exec_after_ordered", 0),
            ("order_details", "quantity_range", 1),
        ],
    ),
    "validate_required_text": (
        "string string bigint",
        [
            ("categories", "category_name_not_null", 0),
            ("categories", "category_name_is_not_empty", 0),
            ("products", "product_name_not_null", 0),
            ("products", "product_name_is_not_empty", 1),
            ("customers", "name_not_null", 1),
            ("customers", "name_is_not_empty", 0),
            ("locations", "street_not_null", 0),
            ("locations", "street_name_is_not_empty", 0),
            ("locations", "house_number_not_null", 1),
            ("areas", "area_name_not_null", 0),
            ("areas", "area_name_is_not_empty", 0),
        ],
    ),
    "migrate_then_report": (
        f"string bigint {MONEY}",
        [
            ("avg_price", 1, 500),
            ("avg_price_by_category", 2, D("600.01")),
            ("age_by_post", 1, 28),
            ("order_totals", 3, D("16400.04")),
            ("large_orders", 1, D("6300.03")),
            ("large_orders_by_category", 1, D("6300.03")),
            ("monthly_summary", 2, None),
            ("monthly_max_order", 3, D("16400.04")),
            ("delivery_report", 3, D("16400.04")),
            ("delivery_report_assigned", 2, D("11400.04")),
            ("top_on_time_courier", 1, None),
            ("big_line_customers", 3, 16000),
            ("addon_spend", 3, D("600.06")),
            ("copurchased_in_season", 2, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_source(tmp_path_factory.mktemp("shop"), **SHOP)
    jobs = find_jobs()

    def run_job(name):
        df = getattr(snapshot, name, jobs[name])(spark, source)
        return [dtype for _, dtype in df.dtypes], to_multiset(df)

    return dict(zip(EXPECTED, run_concurrently(spark, run_job, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_types_and_rows(results, name):
    expected_types, expected_rows = EXPECTED[name]
    assert results[name] == (expected_types.split(), to_multiset(expected_rows))


@pytest.mark.parametrize("session", ["spark", "lenient"])
def test_large_order_total_does_not_overflow(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    expected_total = D("94489185978719532.00")
    source = write_source(
        tmp_path,
        products=[product(1, "9999.99")],
        delivery_orders=[order(1, due="2024-08-01")],
        order_details=[order_line(1, 1, 2**31 - 1)] * 4400,
    )
    for job in (sales.order_totals, sales.large_orders, views.view_large_orders):
        assert values(job(spark, source), "order_total") == [expected_total]


def test_above_average_filters_detect_half_cent_difference(spark, tmp_path):
    source = write_source(
        tmp_path,
        categories=CATEGORIES,
        products=[product(1, "100.00"), product(2, "100.01"), product(3, None)],
        order_details=[order_line(1, 1), order_line(2, 2), order_line(3, 3)],
    )
    assert values(joins.dearer_than_average_pizza(spark, source), "product_id") == [2]
    assert values(relations.orders_above_average(spark, source), "order_id") == [2]


def test_today_defaults_to_current_date(spark, tmp_path):
    today = current_day(spark)
    assert abs(today - date.today()) <= timedelta(1)
    source = write_source(
        tmp_path,
        categories=CATEGORIES,
        products=[product(1, hot="1")],
        employees=[
            {"emp_id": 1, "post": "Курьер", "birthday": date(today.year - 30, 1, 1)}
        ],
        delivery_orders=[order(1, str(today), str(today - timedelta(3)), state="NEW")],
        order_details=[order_line(1, 1)],
    )
    assert to_multiset(scalars.overdue_orders(spark, source)) == to_multiset([(1, 3)])
    assert values(staff.age_by_post(spark, source), "avg_age") == [30]
    assert baskets.copurchased_this_month(spark, source).count() == 1
