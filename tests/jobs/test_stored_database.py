"""Tests for views, validation, constraint enforcement and history on a stored database."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermill.errors import IntegrityError, MissingTableError
from ordermill.operators.constraints import Check, one_of
from ordermill.operators.guard import get_quarantine_store
from ordermill.plans import (
    customers,
    enforcement,
    history,
    history_sql,
    integrity,
    migration,
    normalization,
    updates,
    views,
)
from ordermill.plans.rules import PUBLISHING_RULES
from ordermill.recipes import filters, joins, relations, scalars
from ordermill.session import run_concurrently
from ordermill.sources import open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V2
from ordermill.sources.tables import overlay_tables
from ordermill.streaming import jobs
from tests.support import (
    CATEGORIES,
    to_multiset,
    order_line,
    order,
    person,
    product,
    run_sql,
    values,
    write_source,
)

OVERLONG_TEXT = "я" * 101
AUGUST_ORDER_TIMES = ("2024-08-01 12:00", "2024-08-01 13:00", "2024-08-01 13:30")


def update(update_id, changed_at, row, deleted=False) -> dict:
    timestamp = datetime.fromisoformat(changed_at)
    return row | {
        "update_id": update_id,
        "changed_at": timestamp,
        "is_deleted": deleted,
    }


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("shop"),
        categories=CATEGORIES,
        products=[product(1, "3000"), product(2, "110", 2), product(3, "50", 4)],
        customers=[person(cust_id=1)],
        employees=[
            person(emp_id=1, post="Курьер", phone="+7 1"),
            person(emp_id=2, manager_id=1, post=OVERLONG_TEXT, phone=OVERLONG_TEXT),
        ],
        locations=[
            {"location_id": 1, "street": "Кирова", "house_number": "1", "area": ""}
        ],
        delivery_orders=[
            order(1, *AUGUST_ORDER_TIMES, cust_id=1, location_id=1),
            order(2, state="CANCEL"),
        ],
        order_details=[
            order_line(1, 1, 2),
            order_line(2, 3),
            order_line(1, 9),
            order_line(1, 9),
        ],
        order_updates=[
            update(1, "2024-11-21", order(3, "2024-11-21 12:00", "2024-11-21 11:00")),
            update(2, "2024-11-22", order(4, state="NEW")),
        ],
        new_phones=[{"emp_id": 1, "phone": "2"}],
    )


@pytest.fixture(scope="module")
def migrated(spark, shop, tmp_path_factory):
    return (
        migration.Migration(spark, shop, tmp_path_factory.mktemp("v2"))
        .finish()
        .folder.path
    )


def test_jobs_read_migrated_database(spark, shop, migrated):
    expected = {
        filters.unformatted_phones: [(1, "+7 1")],
        scalars.post_spellings: [("курьер", 1, 1), (OVERLONG_TEXT, 1, 1)],
        joins.escalation_phones: [(1, None, None), (2, 1, "+7 1")],
        relations.collect_contacts: [
            (1, 1, None, "Фамилия", "+7 1"),
            (2, 2, None, "Фамилия", OVERLONG_TEXT),
            (3, None, 1, "Фамилия", None),
        ],
        relations.view_open_orders: [],
        integrity.check_max_length: [
            ("employee_phone_number", "phone", 2, 101, 100),
            ("posts", "post", 2, 101, 100),
        ],
        integrity.list_rule_violations: [("areas", "area_name_is_not_empty", 1)],
        views.view_large_orders: [(6000, 1, 2)],
        views.view_big_line_customers: [("Имя Фамилия Отчество", "1", 6000)],
        views.view_monthly_summary: [("2024", "August   ", 1, "100%", "0%", None)],
        jobs.stream_order_totals: [(1, 1, 6000)],
        jobs.stream_daily_summary: [(date(2024, 8, 1), 1, 1, 0, 5100)],
        jobs.stream_late_deliveries: [(datetime(2024, 8, 1, 13), "", 1, 1, 0)],
        jobs.stream_line_validation: [("accepted", 1, 2), ("fk_product_id", 2, 2)],
        jobs.stream_big_line_alerts: [(1, 1, 2, 6000, "Имя Фамилия Отчество")],
    }
    actual = run_concurrently(
        spark, lambda job: to_multiset(job(spark, migrated)), expected
    )
    assert dict(zip(expected, actual)) == {
        job: to_multiset(rows) for job, rows in expected.items()
    }
    assert values(
        jobs.stream_order_updates(spark, migrated, feed=shop), "order_id"
    ) == [3, 4]


def test_views_leave_tables_unchanged_and_reflect_updates(spark, shop, migrated):
    store = open_store(spark, None)
    store.borrow(open_tables(spark, migrated), SCHEMAS_V2)
    first_run, second_run = (
        to_multiset(views.define_report_views(spark, store.folder.path))
        for _ in range(2)
    )
    assert first_run == second_run and sorted(row[0] for row in first_run) == sorted(
        views.VIEWS
    )
    reopened_store = open_store(spark, store.folder.path)
    assert reopened_store.stored == store.stored

    updates.reprice_category(
        spark, reopened_store, reopened_store, category="пицца", factor=D(2)
    )
    assert to_multiset(
        spark.table(f"{reopened_store.notes['database']}.large_orders")
    ) == to_multiset([(12000, 1, 2)])
    with pytest.raises(MissingTableError, match="no stored table"):
        views.define_report_views(spark, shop)


def test_validation_covers_primary_and_foreign_keys_of_v2_tables(
    spark, migrated, tmp_path
):
    # Synthetic constraint violations for this test.
    invalid_rows = {
        "posts": [(1, "twin"), (None, "no id")],
        "employee_post": [(3, 9, 9)],
        "employee_phone_number": [(3, "3", "x" * 257, 9)],
        "areas": [(2, None)],
    }
    db = open_tables(spark, migrated)
    invalid_tables = {
        t: db[t].union(spark.createDataFrame(invalid_rows[t], SCHEMAS_V2[t]))
        for t in invalid_rows
    }
    assert to_multiset(
        integrity.validate_database(spark, overlay_tables(db, invalid_tables), tmp_path)
    ) == to_multiset(
        [
            *[
                ("posts", "primary_key", None, post)
                for post in ("Курьер", "twin", "no id")
            ],
            ("posts", "post_length", None, OVERLONG_TEXT),
            ("employee_post", "fk_post_id", 3, None),
            ("employee_post", "fk_employee_id", 3, None),
            ("employee_phone_number", "phone_length", 2, OVERLONG_TEXT),
            ("employee_phone_number", "fk_emp_id", 9, "3"),
            ("employee_phone_number", "details_length", 9, "3"),
            ("areas", "area_name_not_null", None, None),
            ("areas", "area_name_is_not_empty", None, ""),
            *[("order_details", "fk_product_id", 1, None)] * 2,
        ]
    )
    assert (3, 9, 9, "fk_post_id") in to_multiset(
        open_tables(spark, tmp_path)["employee_post_violations"]
    )


def test_writes_are_applied_or_rejected_atomically(spark, shop, tmp_path):
    assert to_multiset(
        enforcement.enforce_rules_on_writes(spark, shop, tmp_path)
    ) == to_multiset(
        [
            ("reprice", True, 0, 2, 2, 3166),
            ("merge", False, 1, 2, 2, 3166),
            ("merge_rest", True, 0, 3, 2, 3166),
            ("append", False, 2, 3, 2, 3166),
            ("withdraw", False, 1, 3, 2, 3166),
            ("purge", True, 0, 2, 1, 3166),
        ]
    )
    quarantine_store = get_quarantine_store(open_store(spark, tmp_path))
    assert to_multiset(quarantine_store["withdraw_order_details"]) == to_multiset(
        [(2, 3, 1, "fk_product_id")]
    )
    assert values(quarantine_store["merge_delivery_orders"], "broken_rules") == [
        "delivery_after_ordered"
    ]

    release = open_store(spark, tmp_path).release
    with pytest.raises(IntegrityError, match="merge was refused: 1 rows"):
        updates.merge_order_updates(
            spark, tmp_path, tmp_path, feed=shop, rules=PUBLISHING_RULES
        )
    assert open_store(spark, tmp_path).release == release


@pytest.mark.parametrize(
    "job, rule",
    [
        (updates.reprice_category, Check("products", "round_price", "price % 10 = 0")),
        (
            updates.backfill_order_state,
            Check("delivery_orders", "ended", "order_state = 'END'"),
        ),
        (
            updates.purge_cancelled_orders,
            Check("order_details", "single", "quantity = 1"),
        ),
        (
            normalization.append_phone_numbers,
            Check("employee_phone_number", "few", "phone_id < 3"),
        ),
    ],
)
def test_write_jobs_enforce_custom_constraints(spark, shop, tmp_path, job, rule):
    employee_tables = normalization.split_phones(open_tables(spark, shop))
    store = open_store(spark, tmp_path).publish(employee_tables)
    with pytest.raises(IntegrityError, match="was refused"):
        job(spark, shop, tmp_path, rules=[rule])
    assert open_store(spark, tmp_path).release == store.release


def test_allowed_values_support_special_characters(spark):
    allowed = ["no\u00a0break", "it's", "back\\slash"]
    df = spark.createDataFrame(
        [(text,) for text in (*allowed, "other", None)], "state string"
    )
    assert to_multiset(
        one_of("t", "known", "state", allowed).violations({"t": df})
    ) == to_multiset([("other",)])


def test_history_has_one_version_per_change_with_monotonic_timestamps(spark, tmp_path):
    change_log = [
        update(1, "2024-12-03", order(1, state="NEW")),
        *[update(2, "2024-12-01", order(1, state="END"))] * 2,
        update(3, "2024-12-04", order(1, state="END"), deleted=True),
        update(4, "2024-12-05", order(1, state="other"), deleted=True),
        update(5, "2024-12-06", order(1, state=None)),
        update(-6, "2024-12-02", order(3, state="NEW")),
    ]
    orders = [order(1, state="NEW"), order(2)]
    source = write_source(
        tmp_path, delivery_orders=orders, order_updates=change_log[::-1]
    )
    versions_df = history.order_version_history(spark, source)
    version_columns = [
        F.day("valid_from"),
        F.day("valid_to"),
        "is_deleted",
        "order_state",
    ]
    assert to_multiset(
        versions_df.select("order_id", "version", *version_columns)
    ) == to_multiset(
        [
            (1, 1, None, 3, False, "NEW"),
            (1, 2, 3, 4, False, "END"),
            (1, 3, 4, 6, True, None),
            (1, 4, 6, None, False, None),
            (2, 1, None, None, False, "END"),
            (3, 1, 2, None, False, "NEW"),
        ]
    )
    for day, states in (
        (1, ["END", "NEW"]),
        (3, ["END", "END", "NEW"]),
        (4, ["END", "NEW"]),
    ):
        snapshot_df = history.orders_as_of(versions_df, datetime(2024, 12, day))
        assert values(snapshot_df, "order_state") == states


def test_history_of_skewed_order_matches_reference_sql(spread, tmp_path):
    change_log = [
        update(
            n,
            f"{2000 + (n * 7) % 13 + n // 50}-01-01",
            order(n % 2 * n, state=str(n // 6 % 2)),
        )
        for n in range(2000)
    ]
    source = write_source(
        tmp_path, delivery_orders=[order(0)], order_updates=change_log
    )
    _, expected = run_sql(source, history_sql.ORDER_VERSION_HISTORY)
    assert to_multiset(history.order_version_history(spread, source)) == to_multiset(
        expected
    )


def test_cohorts_start_at_first_qualifying_order(spark, tmp_path):
    orders = [
        order(1, "2023-11-30", state="CANCEL", cust_id=1),
        order(2, "2023-12-31 23:59", state=None, cust_id=1),
        order(3, "2023-12-01", state="Cancel", cust_id=2),
        order(4, "2024-02-01", cust_id=1),
        order(5, "2024-02-29", cust_id=1),
        order(6, "2024-02-01", cust_id=9),
        order(7, cust_id=2),
    ]
    source = write_source(
        tmp_path,
        customers=[{"cust_id": 1}, {"cust_id": 2}],
        products=[product(1, "10.50")],
        delivery_orders=orders,
        order_details=[order_line(2, 1, 3), order_line(3, 1, -1), order_line(4, 9)],
    )
    cohort_month = date(2023, 12, 1)
    assert to_multiset(
        customers.customer_cohort_retention(spark, source)
    ) == to_multiset(
        [(cohort_month, 0, 2, 2, 1.0, 2, 21), (cohort_month, 2, 2, 1, 0.5, 2, 0)]
    )
