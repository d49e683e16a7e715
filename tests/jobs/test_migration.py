"""Tests for the schema migration: output tables, failure recovery and downstream jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from ordermill.errors import ConfigurationError, IntegrityError, SchemaError
from ordermill.plans import batch, deliveries, migration, staff
from ordermill.plans.migration import Migration
from ordermill.sources import open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V2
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


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    timestamps = {
        "placed": "2024-03-01",
        "due": "2024-03-02",
        "delivered": "2024-03-02",
    }
    return write_source(
        tmp_path_factory.mktemp("version-1"),
        categories=CATEGORIES,
        products=[product(1, "110", category_id=2), product(2, "0")],
        employees=[
            person("Анна Лисова Петровна", emp_id=1, post="Курьер", phone="1"),
            person(emp_id=2, manager_id=9),
        ],
        locations=[
            {"location_id": 1, "street": "Мира", "house_number": "1", "area": "Центр"}
        ],
        delivery_orders=[
            order(1, state="CANCEL", emp_id=1, location_id=1, **timestamps),
            order(2, state="CANCEL"),
            order(3, state=None),
        ],
        order_details=[order_line(1, 1), order_line(2, 1), order_line(3, 2)],
    )


@pytest.fixture(scope="module")
def migrated(spark, source, tmp_path_factory):
    target = tmp_path_factory.mktemp("version-2")
    migration.migrate_schema(spark, source, target)
    return target


def test_migrated_tables_match_v2_schemas(spark, migrated):
    db = open_tables(spark, migrated)
    assert {table: db[table].schema for table in SCHEMAS_V2} == SCHEMAS_V2


def test_cancelled_but_delivered_order_is_retained(spark, migrated):
    db = open_tables(spark, migrated)
    assert values(db["order_details"], "order_id") == [1, 3]
    assert to_multiset(db["backfilled_orders"]) == to_multiset([(1, "END")])
    assert to_multiset(db["repriced_products"]) == to_multiset([(1, 116)])


def test_every_rule_is_reported_and_accepted_only_without_violations(spark, migrated):
    report = open_tables(spark, migrated)["rule_report"].collect()
    assert len({(row.table_name, row.rule) for row in report}) == len(report) == 31
    assert all(row.accepted == (row.violations == 0) for row in report)
    violations_by_rule = {
        row.rule: row.violations for row in report if not row.accepted
    }
    assert violations_by_rule == {"price_range": 1, "manager_is_an_employee": 1}


@pytest.mark.parametrize(
    "job",
    [
        deliveries.top_courier_by_area_month,
        staff.age_by_post,
        staff.staff_by_name_pattern,
    ],
)
def test_jobs_resolve_areas_and_posts_in_both_schema_versions(
    spark, source, migrated, job
):
    assert (
        to_multiset(job(spark, migrated))
        == to_multiset(job(spark, source))
        != to_multiset([])
    )


def test_export_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, source, migrated
):
    for _ in range(2):
        facts = batch.export_order_facts(spark, source, migrated, resume=True)
    partitions = {Path(file).parent.name for file in facts.inputFiles()}
    assert partitions == {
        "order_month=2024-03",
        "order_month=__HIVE_DEFAULT_PARTITION__",
    }
    assert to_multiset(
        facts.select("order_month", "post", "phone", "area_name", "total")
    ) == to_multiset(
        [("2024-03", "Курьер", "1", "Центр", 116), (None, None, None, None, 0)]
    )


def test_resume_reruns_only_the_failed_step(spark, source, migrated, tmp_path):
    def fail_on_write(db):
        return {
            "order_details": db["order_details"].filter(
                raise_error("disk full").isNull()
            )
        }

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="disk full"
    ):
        patch.setitem(
            migration.STEPS, "orders", (*migration.STEPS["orders"], fail_on_write)
        )
        migration.migrate_schema(spark, source, tmp_path)
    assert (tmp_path / "delivery_orders").exists()
    assert list(open_store(spark, tmp_path)) == []

    resumed = Migration(spark, source, tmp_path, resume=True)
    assert [step for step in migration.STEPS if not resumed.is_done(step)] == ["orders"]
    completed_tables = dict(resumed.progress.stored)
    store = resumed.finish()
    assert completed_tables.items() <= store.stored.items()
    for table, expected_df in open_tables(spark, migrated).items():
        assert table not in SCHEMAS_V2 or to_multiset(store[table]) == to_multiset(
            expected_df
        )

    assert (
        Migration(spark, source, tmp_path, resume=True).finish().release
        == store.release
    )


def test_strict_migration_publishes_nothing_on_rule_violation(spark, source, tmp_path):
    with pytest.raises(IntegrityError, match="products.price_range"):
        migration.migrate_schema(spark, source, tmp_path, strict=True)
    assert list(open_store(spark, tmp_path)) == []


def test_migration_rejects_v2_source(spark, migrated, tmp_path):
    with pytest.raises(SchemaError, match="post is missing"):
        migration.migrate_schema(spark, migrated, tmp_path)


def test_resume_rejects_different_source(spark, odd_source, migrated):
    with pytest.raises(ConfigurationError, match="started from"):
        Migration(spark, odd_source, migrated, resume=True)


def test_audit_detects_corrupted_tables(spark, source, tmp_path):
    store = Migration(spark, source, tmp_path).finish()
    corrupted_posts = store["posts"].replace("Курьер", "?")  # Simulate data corruption.
    store.publish({"areas": store["areas"].limit(0), "posts": corrupted_posts})
    assert to_multiset(
        migration.audit_migration(spark, source, tmp_path)
    ) == to_multiset(
        [
            ("products", 1, "price", "110.00", "116.00"),
            ("delivery_orders", 1, "order_state", "CANCEL", "END"),
            ("delivery_orders", 2, "deleted", None, None),
            ("locations", 1, "area", "Центр", None),
            ("employees", 1, "post", "Курьер", "?"),
        ]
    )
