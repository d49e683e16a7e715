"""Hand-computed cases for the reports' less obvious rules and the options that override them."""

from datetime import date
from decimal import Decimal as D

import pytest

from ordermill.errors import AmbiguousMatchError, IntegrityError
from ordermill.plans import baskets, customers, deliveries, menu, sales, staff, updates
from ordermill.sources import open_tables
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


@pytest.fixture
def source(tmp_path):
    return lambda **tables: write_source(
        tmp_path / "in", **{"categories": CATEGORIES} | tables
    )


def test_name_pattern_counts_letters_per_name_part(spark, source):
    couriers = [
        person("Анна Карасаева Агафангеловна", emp_id=1, post="Курьер"),
        person("Варвара Карасаева Агафангеловна", emp_id=2, post="Курьер"),
        person("Нелли Лисова", emp_id=3, post="Курьер", manager_id=1),
    ]
    source_dir = source(employees=couriers)
    display_names = values(
        staff.staff_by_name_pattern(spark, source_dir), "display_name"
    )
    assert display_names == ["Анна Карасаева Агафангеловна (начальник)", None]
    display_names = values(
        staff.staff_by_name_pattern(spark, source_dir, last_name_first=True),
        "display_name",
    )
    assert display_names[0] == "Карасаева Анна Агафангеловна (начальник)"


def test_vegan_price_band_applies_to_all_categories_unless_strict(spark, source):
    source_dir = source(
        products=[
            product(1, "560", category_id=3, vegan="1"),
            product(2, "510", hot="1"),
            product(3, "510.01", hot="1"),
            product(4, "460"),
            product(5, "500", vegan=None),
        ]
    )
    assert values(menu.price_band_products(spark, source_dir), "price") == [
        460,
        510,
        560,
    ]
    assert values(
        menu.price_band_products(spark, source_dir, strict=True), "price"
    ) == [510]


def test_price_headroom_values_and_error_reporting(spark, source, tmp_path, caplog):
    prices = ["455", "45", "1000", "0.50", "0", None]
    source_dir = source(products=[product(n, price) for n, price in enumerate(prices)])
    assert to_multiset(
        menu.price_headroom(spark, source_dir, tmp_path / "out").drop("product_name")
    ) == to_multiset(
        [
            (455, D("9.888"), D("44.99"), 44),
            (45, D("1.109"), D("4.99"), 4),
            (1000, D("999.990"), D("999.99"), 999),
            (D("0.50"), D("0.018"), D("0.09"), 0),
            (0, None, None, None),
            (None, None, None, None),
        ]
    )
    assert values(
        open_tables(spark, tmp_path / "out")["price_errors"], "product_id"
    ) == [4]
    assert "1 products are priced at zero or less" in caplog.text

    true_percent = values(
        menu.price_headroom(spark, source_dir, true_percent=True), "raise_pct"
    )
    assert true_percent[:4] == [D("9.888"), D("11.089"), D("18"), D("99.999")]
    with pytest.raises(IntegrityError):
        menu.price_headroom(spark, source_dir, fail_on_errors=True)


def test_markup_is_subtracted_unless_divide_is_set(spark, source):
    source_dir = source(products=[product(1, "510.10", hot="1", vegan="1")])
    assert values(menu.net_price_under_cap(spark, source_dir), "cost_price") == [
        D("499.90")
    ]
    assert menu.net_price_under_cap(spark, source_dir, divide=True).isEmpty()
    higher_cap_df = menu.net_price_under_cap(
        spark, source_dir, divide=True, caps={1: 501}
    )
    assert values(higher_cap_df, "cost_price") == [D("500.10")]


def test_employee_with_unknown_manager_is_not_labeled_top_level(spark, source):
    employees = [person("А", emp_id=1), person("Б", emp_id=2, manager_id=9)]
    report = staff.staff_with_manager(spark, source(employees=employees))
    assert to_multiset(report) == to_multiset([("А", "шеф"), ("Б", None)])


@pytest.mark.parametrize(
    "job",
    [
        customers.customers_by_area_season,
        baskets.copurchased_this_month,
        sales.reprice_revenue_impact,
        updates.reprice_category,
        staff.team_orders,
    ],
)
def test_single_row_lookup_raises_on_multiple_matches(spark, source, job):
    duplicate_categories = [
        row | {"category_id": row["category_id"] + 10} for row in CATEGORIES
    ]
    managers = [person("А Баранов", emp_id=1), person("Б БАРАНОВА", emp_id=2)]
    with pytest.raises(AmbiguousMatchError, match="several match"):
        job(
            spark,
            source(categories=CATEGORIES + duplicate_categories, employees=managers),
        )


def test_assigned_orders_include_undelivered_by_default(spark, source):
    foreign_keys = {"cust_id": 1, "location_id": 1}
    source_dir = source(
        employees=[
            person("А Баранов В", emp_id=1),
            person("Б", emp_id=2, manager_id=1),
        ],
        customers=[person(cust_id=1)],
        locations=[{"location_id": 1}],
        delivery_orders=[
            order(1, emp_id=1, **foreign_keys),
            order(2, delivered="2024-01-01", emp_id=2, **foreign_keys),
            order(
                3,
                due="2024-01-01",
                delivered="2024-01-01 00:00:00.000001",
                emp_id=9,
                **foreign_keys
            ),
        ],
        order_details=[order_line(n, 77) for n in (1, 2, 3)],
    )
    report = deliveries.delivery_report(spark, source_dir)
    assert to_multiset(
        report.select("employee", "total", "delivery_status")
    ) == to_multiset(
        [
            ("А Баранов В", None, "не доставлен"),
            (None, None, "вовремя"),
            ("не назначен", None, "с опозданием"),
        ]
    )
    assert to_multiset(staff.team_orders(spark, source_dir)) == to_multiset(
        [(1, "А", "нет"), (2, "Б", "нет")]
    )
    for job in (staff.team_orders, deliveries.delivery_report_assigned):
        assert values(job(spark, source_dir), "order_id") == [1, 2]
        assert values(job(spark, source_dir, delivered_only=True), "order_id") == [2]


def test_copurchases_include_anchors_and_only_seasonal_report_deduplicates_names(
    spark, source
):
    juices = [product(n, category_id=3, product_name="Сок") for n in (2, 3)]
    source_dir = source(
        products=[product(1, hot="1", product_name="Острая"), *juices],
        delivery_orders=[order(1, placed="2024-05-31", due="2024-06-01")],
        order_details=[order_line(1, n) for n in (1, 1, 2, 3)],
    )

    def get_names(job, **options):
        return values(job(spark, source_dir, **options), "product_name")

    may = date(2024, 5, 1)
    assert get_names(baskets.copurchased_this_month, today=may) == [
        "Острая",
        "Сок",
        "Сок",
    ]
    assert (
        get_names(baskets.copurchased_this_month, today=may, include_anchors=False)
        == ["Сок"] * 2
    )
    assert get_names(baskets.copurchased_this_month, today=may.replace(year=2023)) == []
    assert get_names(baskets.copurchased_in_season) == ["Острая", "Сок"]
    assert get_names(baskets.copurchased_in_season, include_anchors=False) == ["Сок"]
    assert get_names(baskets.copurchased_in_season, date_column="order_date") == []


def test_repricing_rounds_by_default_and_optionally_truncates(spark, source):
    source_dir = source(products=[product(1, "110", category_id=2), product(2, "110")])
    assert to_multiset(updates.reprice_category(spark, source_dir)) == to_multiset(
        [(1, 116, True), (2, 110, False)]
    )
    assert values(
        updates.reprice_category(spark, source_dir, rounding="down"), "price"
    ) == [110, 115]


def test_age_by_post_includes_employee_in_every_post_held(spark):
    birthdays = [(1, date(1980, 12, 31)), (2, date(1977, 1, 1))]
    employee_posts = [(1, 1, 1), (2, 2, 1), (3, 2, 2)]
    db = {
        "employees": spark.createDataFrame(birthdays, "emp_id long, birthday date"),
        "posts": spark.createDataFrame(
            [(1, "A"), (2, "B")], "post_id long, post string"
        ),
        "employee_post": spark.createDataFrame(
            employee_posts, "id long, post_id long, employee_id long"
        ),
    }
    today = date(2000, 6, 15)
    year_based_ages = staff.age_by_post(spark, db, today=today)
    assert to_multiset(year_based_ages) == to_multiset(
        [("A", 20, 20, 20), ("B", 21, 20, 23)]
    )
    exact_ages = staff.age_by_post(spark, db, today=today, exact_age=True)
    assert to_multiset(exact_ages) == to_multiset(
        [("A", 19, 19, 19), ("B", 21, 19, 23)]
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [("2021", 7, "42%", "57%", 320)]),
        ({"count": "orders"}, [("2021", 3, "66%", "33%", 320)]),
        ({"exact_states": True}, [("2021", 7, "42%", "0%", 320)]),
        ({"late_factor": D("0.5")}, [("2021", 7, "42%", "57%", 250)]),
        (
            {"by_year": True},
            [("2020", 2, "100%", "0%", None), ("2021", 5, "20%", "80%", None)],
        ),
        (
            {"by_year": True, "missing_as_zero": True},
            [("2020", 2, "100%", "0%", 150), ("2021", 5, "20%", "80%", 170)],
        ),
    ],
)
def test_monthly_summary(spark, source, options, expected):
    source_dir = source(
        products=[product(1, "50")],
        delivery_orders=[
            order(1, "2020-03-01", due="2020-03-02", delivered="2020-03-02"),
            order(2, "2021-03-01", due="2021-03-02", delivered="2021-03-03"),
            order(3, "2021-03-01", state="Cancelled"),
        ],
        order_details=[
            order_line(1, 1, 2),
            order_line(1, 1),
            order_line(2, 1, 4),
            *[order_line(3, 1)] * 4,
        ],
    )
    summary = sales.monthly_summary(spark, source_dir, **options)
    assert to_multiset(summary) == to_multiset(
        (year, "March    ", *rest) for year, *rest in expected
    )


def test_seasons_use_due_date_and_thresholds_differ_in_inclusivity(spark, source):
    source_dir = source(
        products=[product(1, "1000")],
        customers=[person(cust_id=1)],
        delivery_orders=[
            order(1, "2023-07-31", due="2023-08-01"),
            order(2, "2024-08-01", due="2024-08-01", cust_id=1),
        ],
        order_details=[order_line(1, 1, 6), order_line(2, 1, 3), order_line(2, 1, 2)],
    )
    assert to_multiset(sales.large_orders(spark, source_dir)) == to_multiset(
        [(6000, 1, 6)]
    )
    assert sales.large_orders(spark, source_dir, date_column="order_date").isEmpty()
    assert to_multiset(
        customers.big_line_customers(spark, source_dir).drop("full_name")
    ) == to_multiset([("2", 3000)])
    assert to_multiset(sales.monthly_max_order(spark, source_dir)) == to_multiset(
        [("2024", "August   ", 6000)]
    )
    assert values(
        sales.monthly_max_order(spark, source_dir, by_year=True), "max_total"
    ) == [5000, 6000]


def test_addon_spend_differs_from_exact_spend(spark, source):
    pizzas = [product(n, hot="1") for n in (1, 2, 9)]
    source_dir = source(
        products=[*pizzas, product(10, category_id=3), product(30, category_id=3)],
        order_details=[
            order_line(1, 9),
            order_line(1, 10),
            order_line(2, 1),
            order_line(2, 2),
            order_line(2, 30),
            order_line(3, 30),
        ],
    )
    assert values(baskets.addon_spend(spark, source_dir), "drinks_cost") == [0, 200]
    assert to_multiset(baskets.addon_spend_exact(spark, source_dir)) == to_multiset(
        [(1, 100), (2, 100)]
    )


def test_top_on_time_courier_includes_ties_at_zero(spark, source):
    source_dir = source(
        employees=[person(emp_id=n) for n in (1, 2, 3)],
        delivery_orders=[order(1, emp_id=1), order(2, emp_id=2)],
    )
    names = values(deliveries.top_on_time_courier(spark, source_dir), "courier_name")
    assert names == ["Имя Фамилия Отчество"] * 2
