"""Tests for the tables that write jobs persist to their target, beyond the rows they return."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ordermill.errors import AmbiguousMatchError, IntegrityError, SchemaError
from ordermill.plans import (
    batch,
    customers,
    duplicates,
    integrity,
    normalization,
    sales,
    updates,
    views,
)
from ordermill.snapshot import LAST_DAY
from ordermill.sources import open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V1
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
def target(tmp_path):
    return tmp_path / "out"


def test_load_is_idempotent(spark, odd_source, target):
    for _ in range(2):
        batch.load_source_tables(spark, odd_source, target, database="loaded_twice")
    db = open_tables(spark, odd_source)
    for table in SCHEMAS_V1:
        assert to_multiset(spark.table(f"loaded_twice.{table}")) == to_multiset(
            db[table]
        )


def test_column_type_mismatch_fails_load_before_writing(spark, tmp_path, target):
    source = write_source(tmp_path / "in")
    pq.write_table(pa.table({"cust_id": ["1"]}), f"{source}/customers.parquet")
    with pytest.raises(SchemaError, match="customers"):
        batch.load_source_tables(spark, source, target)
    assert not target.exists()


def test_views_reflect_in_place_updates(spark, small_source, target):
    batch.load_source_tables(spark, small_source, target)
    database = open_store(spark, target).name_tables([])
    views.define_views(database)
    rows_before = {name: to_multiset(database.table(name)) for name in views.VIEWS}

    for job in (updates.reprice_category, updates.purge_cancelled_orders):
        job(spark, target, target)

    for report in (
        sales.monthly_summary,
        sales.large_orders,
        customers.big_line_customers,
    ):
        view = database.table(report.__name__)
        expected = report(spark, target)
        assert (
            spark.catalog.getTable(database.qualified(report.__name__)).tableType
            == "VIEW"
        )
        assert view.dtypes == expected.dtypes
        assert (
            to_multiset(view) == to_multiset(expected) != rows_before[report.__name__]
        )


def test_rerunning_selections_overwrites_results(spark, small_source, target):
    batch.run_selections(spark, small_source, target, today=LAST_DAY)
    assert not open_tables(spark, target)["copurchased_this_month"].isEmpty()
    job_names = values(
        batch.run_selections(spark, small_source, target, today=date.min), "job_name"
    )
    assert open_tables(spark, target)["copurchased_this_month"].isEmpty()
    assert len(job_names) == 14 and all((target / name).is_dir() for name in job_names)


def test_repricing_updates_only_prices(spark, odd_source, target):
    result = updates.reprice_category(spark, odd_source, target)
    original_df = open_tables(spark, odd_source)["products"]
    target_db = open_tables(spark, target)
    assert target_db["products"].dtypes == original_df.dtypes
    assert to_multiset(target_db["products"].drop("price")) == to_multiset(
        original_df.drop("price")
    )
    assert to_multiset(target_db["repriced_products"]) == to_multiset(
        result.filter("updated").drop("updated")
    )


def test_ambiguous_category_fails_repricing_before_writing(spark, tmp_path, target):
    ambiguous_category = {"category_id": 9, "category_name": "десертные вина"}
    source = write_source(tmp_path / "in", categories=[*CATEGORIES, ambiguous_category])
    with pytest.raises(AmbiguousMatchError):
        updates.reprice_category(spark, source, target)
    assert not target.exists()


def test_backfill_is_idempotent(spark, odd_source, target):
    assert (
        not updates.backfill_order_state(spark, odd_source, target)
        .filter("updated")
        .isEmpty()
    )
    assert (
        updates.backfill_order_state(spark, target, target).filter("updated").isEmpty()
    )


def test_purge_reports_and_retains_orphan_lines(spark, tmp_path, target):
    source = write_source(
        tmp_path / "in",
        delivery_orders=[
            order(1, state="CANCEL"),
            order(2, state="Cancel"),
            order(3, state=None),
        ],
        order_details=[order_line(key, 1) for key in (1, 1, 2, 9, None)],
    )
    updates.purge_cancelled_orders(spark, source, target)
    stored_ids = {
        name: values(df, "order_id") for name, df in open_tables(spark, target).items()
    }
    assert stored_ids == {
        "orphan_lines": [9],
        "delivery_orders": [2, 3],
        "order_details": [2, 9, None],
    }


def test_only_unreferenced_products_are_deleted(spark, tmp_path, target):
    products = [
        product(1, category_id=4),
        product(2, category_id=4),
        product(3, category_id=None),
    ]
    source = write_source(
        tmp_path / "in", products=products, order_details=[order_line(None, 1, None)]
    )
    outcomes_df = updates.delete_unreferenced_products(spark, source, target).drop(
        "product_name"
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [(1, 1, "blocked"), (2, 0, "deleted")]
    )
    assert values(open_tables(spark, target)["products"], "product_id") == [1, 3]


def test_change_log_merge_is_idempotent(spark, odd_source, target):
    db = open_tables(spark, odd_source)
    first_run = updates.merge_order_updates(spark, db, target)
    second_run = updates.merge_order_updates(spark, target, target, feed=odd_source)
    assert to_multiset(second_run) == to_multiset(first_run)

    latest_updates = {
        row.order_id: row for row in db["order_updates"].orderBy("update_id").collect()
    }
    deleted_ids = {key for key, row in latest_updates.items() if row.is_deleted}
    expected_lines = [
        row for row in db["order_details"].collect() if row.order_id not in deleted_ids
    ]
    assert deleted_ids and to_multiset(
        open_tables(spark, target)["order_details"]
    ) == to_multiset(expected_lines)


def test_overlong_values_are_reported_without_truncation(spark, tmp_path, target):
    at_limit = "я" * 100 + "  "
    over_limit = "я" * 101
    source = write_source(
        tmp_path / "in",
        employees=[
            person(emp_id=n, phone=t, post=t)
            for n, t in enumerate([at_limit, over_limit])
        ],
        locations=[
            {"location_id": n, "area": t} for n, t in enumerate([at_limit, over_limit])
        ],
    )
    normalization.extract_child_table(spark, source, target)
    normalization.extract_many_to_many(spark, target, target)
    locations_df = normalization.extract_lookup(spark, source, target, id_type="long")

    target_db = open_tables(spark, target)
    assert target_db["employees"].columns[4:] == ["manager_id", "birthday"]
    assert to_multiset(locations_df.select("area_id", "area_name")) == to_multiset(
        [(1, at_limit), (2, over_limit)]
    )
    for table, column in (
        ("phones", "phone"),
        ("posts", "post"),
        ("areas", "area_name"),
    ):
        assert values(target_db[f"overlong_{table}"], column) == [over_limit]


def test_append_continues_id_sequence_and_records_rejection_reasons(
    spark, tmp_path, target
):
    new_phones = [
        {"emp_id": 1, "phone": "2"},
        {"emp_id": None},
        {"emp_id": 9, "phone": "0" * 101},
        {"emp_id": 1, "details": "я" * 257},
    ]
    source = write_source(
        tmp_path / "in", employees=[person(emp_id=1)], new_phones=new_phones
    )
    first_run = normalization.append_phone_numbers(spark, source, target)
    second_run = normalization.append_phone_numbers(spark, target, target, feed=source)

    assert to_multiset(
        second_run.filter("NOT appended").drop("appended")
    ) == to_multiset(first_run.drop("appended"))
    assert values(second_run, "phone_id") == [1, 2, 3, 4, 5]
    reasons = values(open_tables(spark, target)["rejected_phones"], "broken_rules")
    assert reasons == ["details_length"] * 2 + ["fk_emp_id,phone_length"] * 2


def test_append_is_idempotent_per_feed_id(spark, tmp_path, target):
    new_phones = [{"emp_id": 1, "phone": "2"}, {"emp_id": 9}]
    source = write_source(
        tmp_path / "in", employees=[person(emp_id=1)], new_phones=new_phones
    )
    for feed_id, expected_count in (("monday", 2), ("monday", 2), ("tuesday", 3)):
        phones_df = normalization.append_phone_numbers(
            spark, source, target, feed_id=feed_id
        )
        assert phones_df.count() == expected_count
        assert (
            open_tables(spark, target)["rejected_phones"].count() == expected_count - 1
        )


def test_failed_selections_do_not_publish_price_errors(spark, tmp_path, target):
    managers = [person("Иван Баранов", emp_id=1), person("Пётр Баранов", emp_id=2)]
    source = write_source(
        tmp_path / "in", employees=managers, products=[product(1, "0")]
    )
    with pytest.raises(AmbiguousMatchError):
        batch.run_selections(spark, source, target)
    assert list(open_store(spark, target)) == []


@pytest.mark.parametrize("session", ["spark", "lenient"])
def test_repricing_fails_on_decimal_overflow(request, tmp_path, target, session):
    def run_repricing(price):
        products = [product(1, price, 2), product(2, "9999999999.99")]
        source = write_source(
            tmp_path / price, categories=CATEGORIES, products=products
        )
        return updates.reprice_category(
            request.getfixturevalue(session), source, target
        )

    with pytest.raises(Exception, match="does not fit price decimal"):
        run_repricing("-9523809523.34")
    assert not (target / "_releases").exists()
    assert values(run_repricing("9523809523.33").filter("updated"), "price") == [
        9999999999
    ]


def test_publish_quarantines_invalid_rows_and_output_passes_revalidation(
    spark, odd_source, target
):
    integrity.publish_valid_rows(spark, odd_source, target)
    db = open_tables(spark, odd_source)
    target_db = open_tables(spark, target)
    for table in SCHEMAS_V1:
        quarantined_df = target_db[f"{table}_quarantine"]
        assert all(values(quarantined_df, "broken_rules"))
        assert to_multiset(target_db[table]) + to_multiset(
            quarantined_df.drop("broken_rules")
        ) == to_multiset(db[table])
    reasons = values(target_db["order_details_quarantine"], "broken_rules")
    assert "fk_order_id,fk_product_id,quantity_range" in reasons
    assert set(
        values(integrity.publish_valid_rows(spark, target), "quarantined_rows")
    ) == {0}


def test_tables_failing_final_validation_are_not_published(
    spark, tmp_path, target, monkeypatch
):
    open_store(spark, target).publish({"products": spark.range(3)})
    monkeypatch.setattr(integrity, "breaks_nothing", lambda: lit(True))
    source = write_source(tmp_path / "in", products=[product(1, "0")])
    with pytest.raises(IntegrityError, match="products.price_range"):
        integrity.publish_valid_rows(spark, source, target)
    assert open_tables(spark, target)["products"].count() == 3


def test_violations_table_stores_full_row_per_violated_rule(spark, tmp_path, target):
    source = write_source(
        tmp_path / "in", products=[product(1, "0", hot="Y"), product(2)]
    )
    integrity.list_rule_violations(spark, source, target)
    row = (1, "product 1", None, 1, 0, "Y", "0")
    violations_df = open_tables(spark, target)["products_violations"]
    assert to_multiset(violations_df) == to_multiset(
        [(*row, "hot_bool"), (*row, "price_range")]
    )


def test_deduplication_preserves_order_totals_and_addresses(spark, odd_source, target):
    def get_order_addresses(source):
        db = open_tables(spark, source)
        orders_df = db["delivery_orders"].join(db["locations"], "location_id", "left")
        return to_multiset(orders_df.drop("location_id"))

    for job in (
        duplicates.merge_duplicate_products,
        duplicates.merge_duplicate_locations,
    ):
        assert not job(spark, odd_source, target).isEmpty()
        assert job(spark, target, target).isEmpty()
    assert to_multiset(sales.order_totals(spark, target)) == to_multiset(
        sales.order_totals(spark, odd_source)
    )
    assert get_order_addresses(target) == get_order_addresses(odd_source)
