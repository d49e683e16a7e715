"""Validate tables against their rules and publish the valid rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, split

from ordermill.operators.constraints import (
    BROKEN_RULES,
    PrimaryKey,
    Rule,
    breaks_nothing,
    by_table,
    count_violations,
    validate_rows,
    offending_rows,
    require_valid,
)
from ordermill.operators.hierarchy import BROKEN, find_roots
from ordermill.operators.joins import stack
from ordermill.operators.skew import record_statistics
from ordermill.plans.migration import Migration
from ordermill.plans.rules import (
    AREA_TEXT_RULES,
    BUSINESS_RULES,
    INPUT_LENGTH_RULES,
    LINE_PRODUCT_FK,
    LOCATION_AREA_NOT_EMPTY,
    MANAGER_FK,
    PUBLISHING_RULES,
    REQUIRED_TEXT_RULES,
    SOURCE_FOREIGN_KEYS,
    VERSION_2_LENGTH_RULES,
    VERSION_2_RULES,
)
from ordermill.plans.summaries import count_rows_by_table
from ordermill.session import run_concurrently
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V1, SCHEMAS_V2
from ordermill.sources.store import StoredTable, TableStore
from ordermill.sources.tables import conform_to_schemas, overlay_tables

# SQL expressions (row id, row text) that identify these tables' rows in violation reports.
RECOGNISED_BY = {
    "employee_phone_number": ("emp_id", "phone"),
    "posts": ("NULL", "post"),
    "areas": ("NULL", "area_name"),
}


def validate_line_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines that reference a nonexistent product."""
    return LINE_PRODUCT_FK.violations(open_tables(spark, source))


def validate_managers(spark: SparkSession, source: Source) -> DataFrame:
    """Return employees whose direct manager does not exist.

    Cycles are not detected; see `management_chain`.
    """
    orphans = MANAGER_FK.violations(open_tables(spark, source))
    return orphans.select("emp_id", "name", "last_name", "patronymic", "manager_id")


def validate_required_text(
    spark: SparkSession,
    source: Source,
    *,
    rules: Sequence[Rule] = REQUIRED_TEXT_RULES + AREA_TEXT_RULES,
) -> DataFrame:
    """Count rows per rule where a required name, street or house number is null or empty.

    Before the migration, `areas` is derived from the distinct area names in `locations`.
    """
    db = open_tables(spark, source)
    if "areas" not in db:
        areas = (
            db["locations"].select(col("area").alias("area_name")).dropna().distinct()
        )
        db = overlay_tables(db, {"areas": areas})
    return count_violations(db, rules)


def validate_business_rules(
    spark: SparkSession, source: Source, *, rules: Sequence[Rule] = BUSINESS_RULES
) -> DataFrame:
    """Count rows per rule with an invalid flag, price, quantity or timestamp order."""
    return count_violations(open_tables(spark, source), rules)


def check_primary_key(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "order_details",
    columns: Sequence[str] = ("order_id", "product_id"),
) -> DataFrame:
    """Return the values of a candidate primary key that are duplicated or contain nulls."""
    return PrimaryKey(table, tuple(columns)).offending_keys(open_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing parent ids and their orphan row counts for each source foreign key."""
    db = open_tables(spark, source)
    return stack(
        foreign_key.offending_keys(db).select(
            lit(foreign_key.table).alias("table_name"),
            lit(foreign_key.column).alias("column_name"),
            col(foreign_key.column).alias("missing_id"),
            "row_count",
        )
        for foreign_key in SOURCE_FOREIGN_KEYS
    )


def check_max_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find phones, comments, posts and areas too long for version 2, before or after migration."""
    db = open_tables(spark, source)
    return stack(
        rule.violations(db).select(
            lit(rule.table).alias("table_name"),
            lit(rule.column).alias("column_name"),
            col(db[rule.table].columns[0]).alias("row_id"),
            expr(rule.length).alias("text_length"),
            lit(rule.limit).alias("max_length"),
        )
        for rule in INPUT_LENGTH_RULES + VERSION_2_LENGTH_RULES
        if rule.table in db and rule.column in db[rule.table].columns
    )


def list_rule_violations(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Store the rows that violate a text or business rule so they can be corrected.

    `<table>_violations` contains each full row once per violated `rule`. Returns the table name,
    rule and row id of every violation.
    """
    db = open_tables(spark, source)
    area_rules = AREA_TEXT_RULES if "areas" in db else (LOCATION_AREA_NOT_EMPTY,)
    rules = (*REQUIRED_TEXT_RULES, *area_rules, *BUSINESS_RULES)
    return stack(
        df.select(lit(table).alias("table_name"), "rule", df[0].alias("row_id"))
        for table, df in _store_violations(db, rules, open_store(spark, target)).items()
    )


def validate_database(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate a version 2 database against all key, referential, length and row-level rules.

    The source tables are not modified. In `target`, `<table>_violations` contains each full row
    once per violated `rule`. Returns a summary identifying each violation by row id. Phones, posts
    and areas have opaque surrogate keys, so they use their text (plus `emp_id` for phones) instead.
    """
    db = conform_to_schemas(open_tables(spark, source), SCHEMAS_V2)

    def summarize_violations(table: str, df: DataFrame) -> DataFrame:
        id_expr, text_expr = RECOGNISED_BY.get(table, (df.columns[0], "NULL"))
        return df.select(
            lit(table).alias("table_name"),
            "rule",
            expr(id_expr).cast("long").alias("row_id"),
            expr(text_expr).cast("string").alias("row_text"),
        )

    violations = _store_violations(db, VERSION_2_RULES, open_store(spark, target))
    return stack(summarize_violations(table, df) for table, df in violations.items())


def validate_migrated_database(
    spark: SparkSession, source: Source, target: Target = None, *, resume: bool = False
) -> DataFrame:
    """Migrate, then run `validate_database`. With `resume`, reuse the existing migration."""
    store = Migration(spark, source, target, resume).finish()
    return validate_database(spark, store, store)


def publish_valid_rows(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Publish valid source rows and write invalid rows to `<table>_quarantine`.

    Quarantine cascades to dependent rows: the lines of an order or product, and an employee's
    direct and indirect reports. The staged tables are revalidated and committed atomically.
    Returns the valid and quarantined row counts per table.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    rules = by_table(PUBLISHING_RULES)

    def stage_table(table: str, parents: Tables) -> tuple[StoredTable, StoredTable]:
        validated = validate_rows(db[table], rules[table], parents)
        return store.stage_split(table, validated, breaks_nothing(), db[table].columns)

    def stage_parent_table(table: str) -> tuple[StoredTable, StoredTable]:
        if table != "employees":
            return stage_table(table, {})
        hierarchy = find_roots(db[table], "emp_id", "manager_id")
        return stage_table(table, {table: hierarchy.filter(col("status") != BROKEN)})

    parents = [table for table in SCHEMAS_V1 if table != "order_details"]
    staged = dict(zip(parents, run_concurrently(spark, stage_parent_table, parents)))
    valid_tables = {table: store.read(valid) for table, (valid, _) in staged.items()}
    staged["order_details"] = stage_table("order_details", valid_tables)
    valid_tables["order_details"] = store.read(staged["order_details"][0])

    for table, (valid, _) in staged.items():
        record_statistics(valid_tables[table], valid.rows, db[table])
    require_valid(valid_tables, PUBLISHING_RULES)
    store.commit(
        {table: valid for table, (valid, _) in staged.items()}
        | {f"{table}_quarantine": invalid for table, (_, invalid) in staged.items()}
    )
    for table, df in valid_tables.items():
        record_statistics(store[table], store.size(table), df)
    quarantined = {table: store[f"{table}_quarantine"] for table in staged}
    return count_rows_by_table(kept_rows=valid_tables, quarantined_rows=quarantined)


def _store_violations(
    db: Tables, rules: Sequence[Rule], store: TableStore
) -> dict[str, DataFrame]:
    """Publish each table's invalid rows, once per violated `rule`, and return the stored tables."""
    rule = explode(split(BROKEN_RULES, ",")).alias("rule")
    violations = {
        name: df.select(*db[name].columns, rule)
        for name, df in offending_rows(db, rules).items()
    }
    store.publish({f"{name}_violations": df for name, df in violations.items()})
    return {name: store[f"{name}_violations"] for name in violations}
