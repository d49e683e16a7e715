"""Run, resume and audit the migration from schema version 1 to version 2."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from ordermill.errors import ConfigurationError, IntegrityError
from ordermill.operators.compare import diff_tables
from ordermill.operators.constraints import (
    by_table,
    count_violations,
    sample_foreign_key_skew,
)
from ordermill.operators.joins import stack, with_child_count
from ordermill.operators.skew import record_statistics
from ordermill.plans import model, rules
from ordermill.plans.normalization import (
    denormalize_employees,
    split_areas,
    split_phones,
    split_posts,
)
from ordermill.plans.summaries import count_rows_by_table
from ordermill.plans.updates import Change, backfill, purge, reprice
from ordermill.session import run_concurrently
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.files import Folder, generate_unique_name
from ordermill.sources.schemas import SCHEMAS_V1, SCHEMAS_V2
from ordermill.sources.store import TableStore
from ordermill.sources.tables import conform_to_schemas, overlay_tables

log = logging.getLogger(__name__)

RULE_REPORT_TABLE = "rule_report"

# Maps each updated table to the stored table that holds one row per updated record.
UPDATED_ROWS = {
    "products": "repriced_products",
    "delivery_orders": "backfilled_orders",
    "locations": "locations",
}


def _get_unchanged_tables(db: Tables) -> Tables:
    return {table: db[table] for table in ("categories", "customers")}


# Each step applies its changes in order and writes the result once. No step reads a table that
# another modifies, so steps can run concurrently. The backfill runs before the purge so that a
# cancelled order that was actually delivered is marked as finished rather than deleted.
STEPS: dict[str, tuple[Change, ...]] = {
    "prices": (reprice,),
    "orders": (backfill, purge),
    "staff": (split_phones, split_posts),
    "areas": (split_areas,),
    "unchanged": (_get_unchanged_tables,),
}


class Migration:
    """A resumable migration run.

    Each step reads only the unmodified source, and records its output tables and completion in a
    single commit to a progress log. Interrupted steps can therefore be rerun safely, completed
    steps are skipped, and nothing is visible to readers of the target until `finish` publishes it.

    With `resume`, continue the target's latest run if there is one; otherwise start a new run.
    """

    def __init__(
        self, spark: SparkSession, source: Source, target: Target, resume: bool = False
    ):
        self.source = conform_to_schemas(open_tables(spark, source), SCHEMAS_V1)
        self.store = open_store(spark, target)
        self.progress = TableStore(spark, self.store.folder.path, log="_migration")
        self._checked: Tables = {}

        source_path = (
            None if isinstance(source, Mapping) else Folder(spark, source).path
        )
        if not (resume and self.progress.notes):
            self.progress.commit({}, run=generate_unique_name(), origin=source_path)
        elif self.progress.notes["origin"] != source_path:
            raise ConfigurationError(
                f"the migration started from {self.progress.notes['origin']}"
            )
        self.run_id = self.progress.notes["run"]

    def is_done(self, step: str) -> bool:
        """Return whether this run has committed the step's output tables."""
        return self.progress.notes.get(step) == self.run_id

    def run_steps(self, steps: Sequence[str] = tuple(STEPS)) -> None:
        """Run the given steps concurrently, skipping any that are already complete."""
        pending = [step for step in steps if not self.is_done(step)]
        run_concurrently(self.store.spark, self._run_step, pending)

    def finish(self, strict: bool = False) -> TableStore:
        """Run the remaining steps, validate the version 2 rules and publish all tables atomically.

        Violations are listed in `rule_report`; no rows are dropped. With `strict`, any violation
        raises `IntegrityError` before the tables are published.
        """
        if self.store.notes.get("migration") == self.run_id:
            return self.store
        self.run_steps()
        violated_rules = self._broken_rules()
        if violated_rules and strict:
            raise IntegrityError(
                f"version 2 breaks its rules: {', '.join(violated_rules)}"
            )
        if violated_rules:
            log.warning(
                "version 2 breaks %d of its rules; see %s",
                len(violated_rules),
                RULE_REPORT_TABLE,
            )
        self.store.commit(self.progress.stored, migration=self.run_id)
        return self.store

    def with_statistics(self, db: Tables) -> Tables:
        """Record this run's row counts and samples for reuse, and return the published `db`."""
        for table, df in db.items():
            record_statistics(
                df, self.store.stored[table].rows, self._checked.get(table)
            )
        return db

    def _broken_rules(self) -> list[str]:
        if not self.is_done(RULE_REPORT_TABLE):
            self._checked = db = conform_to_schemas(self.progress, SCHEMAS_V2)
            for table, table_rules in by_table(rules.VERSION_2_RULES).items():
                record_statistics(db[table], self.progress.stored[table].rows)
                sample_foreign_key_skew(db[table], table_rules, db)
            violation_counts = count_violations(db, rules.VERSION_2_RULES)
            report = violation_counts.withColumn(
                "accepted", col("violations") == 0
            ).coalesce(1)
            self._record(RULE_REPORT_TABLE, {RULE_REPORT_TABLE: report})
        failed_checks = (
            self.progress[RULE_REPORT_TABLE].filter(~col("accepted")).collect()
        )
        return sorted(f"{row.table_name}.{row.rule}" for row in failed_checks)

    def _run_step(self, step: str) -> None:
        changed_tables: dict[str, DataFrame] = {}
        for change in STEPS[step]:
            changed_tables.update(change(overlay_tables(self.source, changed_tables)))
        self._record(step, changed_tables)

    def _record(self, step: str, tables: Tables) -> None:
        self.progress.publish(tables, **{step: self.run_id})
        log.info("migration step %s stored %s", step, ", ".join(tables))


def migrate_schema(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Migrate the source tables to the normalized version 2 schema and write them to the target.

    Reprices desserts, backfills order states, purges cancelled orders, and extracts phones, posts
    and areas into separate tables. Returns the column names and row counts of each output table.
    """
    migration = Migration(spark, source, target, resume)
    store = migration.finish(strict)

    def lookup_by_table(values: list) -> Column:
        return map_from_arrays(lit(list(SCHEMAS_V2)), lit(values))[col("table_name")]

    column_names = [",".join(store.stored[table].struct.names) for table in SCHEMAS_V2]
    updated_counts = [
        store.size(UPDATED_ROWS[t]) if t in UPDATED_ROWS else 0 for t in SCHEMAS_V2
    ]
    return count_rows_by_table(*SCHEMAS_V2, rows_before=migration.source).select(
        "table_name",
        lookup_by_table(column_names).alias("column_names"),
        "rows_before",
        lookup_by_table([store.size(table) for table in SCHEMAS_V2])
        .cast("long")
        .alias("rows_after"),
        lookup_by_table(updated_counts).cast("long").alias("rows_updated"),
    )


def resume_migration(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Invoke the migration three times to show that restarts neither lose nor repeat work.

    The first invocation stops after writing the new prices, the second completes the migration,
    and the third is a no-op. If the target has an interrupted migration, it is resumed. Returns
    each product's stored price and line count, which would change if a step were repeated or lost.
    """
    target_path = open_store(spark, target).folder.path
    Migration(spark, source, target_path, resume=True).run_steps(["prices"])
    Migration(spark, source, target_path, resume=True).finish()
    store = Migration(spark, source, target_path, resume=True).finish()
    prices = store["products"].select("product_id", "price")
    return with_child_count(prices, store["order_details"], "product_id", "line_count")


def audit_migration(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Denormalize version 2 and return every row and value that differs from the source.

    Audits the migration stored in the target, running it first if there is none. The only expected
    differences are new dessert prices, backfilled order states and purged orders.
    """
    migration = Migration(spark, source, target, resume=True)
    denormalized = to_version_1(migration.finish())
    return stack(
        diff_tables(
            migration.source[table], denormalized[table], SCHEMAS_V1[table].names[0]
        ).select(lit(table).alias("table_name"), "*")
        for table in ("products", "employees", "locations", "delivery_orders")
    )


def to_version_1(db: Tables) -> Tables:
    """Convert version 2 tables to the version 1 schema for backward compatibility.

    For employees with multiple posts or phones, only the first of each is included.
    """
    denormalized = {
        "employees": denormalize_employees(db),
        "locations": model.get_locations_with_area(db),
    }
    return conform_to_schemas(overlay_tables(db, denormalized), SCHEMAS_V1)
