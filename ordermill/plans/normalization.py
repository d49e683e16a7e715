"""Normalize phones, posts and areas into separate tables.

Values are copied unchanged. Those that exceed their version 2 column length are not truncated or
dropped, but are reported in an `overlong_*` side table.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, min_by

from ordermill.operators.changes import prepare_insert_rows
from ordermill.operators.constraints import Rule, breaks_nothing, validate_rows
from ordermill.operators.guard import write_or_fail
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.normalize import (
    normalize_to_child_table,
    normalize_to_link_table,
    normalize_to_lookup_table,
)
from ordermill.plans.rules import (
    AREA_LENGTH,
    COMMENT_LENGTH,
    PHONE_LENGTH,
    PHONE_EMPLOYEE_FK,
    POST_LENGTH,
)
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V2
from ordermill.sources.tables import overlay_tables

PHONES_TABLE = "employee_phone_number"


def split_phones(db: Tables) -> Tables:
    """Move `employees.phone` to a child table that allows multiple numbers, each with a comment."""
    employees, phones = normalize_to_child_table(
        db["employees"], "emp_id", "phone", "phone_id"
    )
    phones = phones.withColumn("details", lit(None).cast("string"))
    tables = {
        "employees": employees,
        PHONES_TABLE: phones.select(*SCHEMAS_V2[PHONES_TABLE].names),
    }
    return tables | {"overlong_phones": PHONE_LENGTH.violations(tables)}


def split_posts(db: Tables) -> Tables:
    """Move `employees.post` to a posts table and a many-to-many link table."""
    employees, posts, links = normalize_to_link_table(
        db["employees"],
        "emp_id",
        "post",
        value_id="post_id",
        link_id="id",
        owner_id="employee_id",
    )
    tables = {"employees": employees, "posts": posts, "employee_post": links}
    return tables | {"overlong_posts": POST_LENGTH.violations(tables)}


def split_areas(db: Tables, id_type: str | None = None) -> Tables:
    """Move `locations.area` to a lookup table and replace it with a foreign key."""
    locations, areas = normalize_to_lookup_table(
        db["locations"],
        "area",
        value_id="area_id",
        value_name="area_name",
        id_type=id_type,
    )
    tables = {"locations": locations, "areas": areas}
    return tables | {"overlong_areas": AREA_LENGTH.violations(tables)}


def with_post_tables(db: Tables) -> Tables:
    """Return the tables, deriving `posts` and `employee_post` if the schema is version 1.

    Derived tables use natural keys: the post name as the post id and the employee id as the link id.
    """
    if "employee_post" in db:
        return db
    employees = db["employees"]
    posts = employees.select("post").distinct().withColumn("post_id", col("post"))
    links = employees.select("emp_id", "post", "emp_id").toDF(
        "id", "post_id", "employee_id"
    )
    return overlay_tables(
        db,
        {"employees": employees.drop("post"), "posts": posts, "employee_post": links},
    )


def get_employee_posts(db: Tables) -> DataFrame:
    """Join the version 2 link table to `posts`, returning `id`, `post_id`, `emp_id` and `post`."""
    links = skew_aware_join(db["employee_post"], db["posts"], "post_id")
    return links.select("id", "post_id", col("employee_id").alias("emp_id"), "post")


def denormalize_employees(db: Tables) -> DataFrame:
    """Return each employee with their first `post` and `phone`, for either schema version."""
    employees = db["employees"]
    if "post" not in employees.columns:
        posts = (
            get_employee_posts(db)
            .groupBy("emp_id")
            .agg(min_by("post", "id").alias("post"))
        )
        employees = employees.join(posts, "emp_id", "left")
    if "phone" not in employees.columns:
        phones = (
            db[PHONES_TABLE]
            .groupBy("emp_id")
            .agg(min_by("phone", "phone_id").alias("phone"))
        )
        employees = employees.join(phones, "emp_id", "left")
    return employees


def get_employees_by_post(db: Tables, post: str) -> DataFrame:
    """Return the employees with the given post, for either schema version."""
    if "employee_post" not in db:
        return db["employees"].filter(col("post") == post)
    return db["employees"].join(
        get_employee_posts(db).filter(col("post") == post), "emp_id", "semi"
    )


def extract_child_table(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Extract employee phones to a child table, publish both tables, and return the child table."""
    return open_store(spark, target).publish(split_phones(open_tables(spark, source)))[
        PHONES_TABLE
    ]


def extract_many_to_many(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Extract employee posts to a posts table and a link table, and publish all three tables.

    Returns each link with its post, plus the null post, which has no linked employees.
    """
    store = open_store(spark, target).publish(split_posts(open_tables(spark, source)))
    links = get_employee_posts(store).withColumnRenamed("emp_id", "employee_id")
    return links.unionByName(
        store["posts"].filter(isnull("post")), allowMissingColumns=True
    )


def extract_lookup(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    id_type: str = "string",
) -> DataFrame:
    """Extract area names to a lookup table, publish it with `locations`, and return their join.

    By default `locations.area_id` keeps the string type of the column that it replaces.
    """
    store = open_store(spark, target).publish(
        split_areas(open_tables(spark, source), id_type)
    )
    locations = store["locations"]
    areas = store["areas"].withColumn("area_id", col("area_id").cast(id_type))
    return skew_aware_join(locations, areas, "area_id", "left").select(
        *locations.columns, "area_name"
    )


def append_phone_numbers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    feed: str | None = None,
    feed_id: str | None = None,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Append incoming phone numbers to the phone table, continuing its id sequence.

    The numbers are read from the source, or from the `feed` directory. Every call appends them
    again unless the target has already ingested its `feed_id`, which makes retries idempotent.

    If the target has no phone table, it is initialized from the source. Existing rows are not
    rewritten. Rows that reference an unknown employee or exceed a length limit are appended to
    `rejected_phones` with the rejection reasons. If the table would violate any of the `rules`,
    the job fails and appends nothing. Returns the full table, with new rows flagged as `appended`.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    if PHONES_TABLE not in store:
        store.publish(
            {PHONES_TABLE: db[PHONES_TABLE]} if PHONES_TABLE in db else split_phones(db)
        )
    existing_phones = store[PHONES_TABLE].withColumn("appended", lit(False))
    feed_key = f"phone_feed.{feed_id}"
    if feed_id and feed_key in store.notes:
        return existing_phones

    new_phones = open_tables(spark, feed or db)["new_phones"]
    validated = validate_rows(
        new_phones, [PHONE_EMPLOYEE_FK, PHONE_LENGTH, COMMENT_LENGTH], db
    )
    accepted, rejected = store.stage_split(
        "new_phones", validated, breaks_nothing(), new_phones.columns
    )
    inserts = store.stage(
        PHONES_TABLE,
        prepare_insert_rows(store[PHONES_TABLE], store.read(accepted), "phone_id"),
    )
    previously_rejected = store.stored.get(
        "rejected_phones", replace(rejected, folders=[])
    )
    staged = {
        PHONES_TABLE: store.stored[PHONES_TABLE].plus(inserts),
        "rejected_phones": previously_rejected.plus(rejected),
    }
    write_or_fail(
        store, rules, "append", staged, db, **({feed_key: True} if feed_id else {})
    )
    return existing_phones.unionByName(
        store.read(inserts).withColumn("appended", lit(True))
    )
