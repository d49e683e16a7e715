"""Enforce constraints on successive writes to a published database."""

from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermill import domain
from ordermill.functions.money import as_total
from ordermill.operators.changes import delete_where
from ordermill.operators.constraints import BROKEN_RULES
from ordermill.operators.guard import get_quarantine_store, try_write
from ordermill.operators.joins import skew_aware_join, stack
from ordermill.plans.integrity import publish_valid_rows
from ordermill.plans.rules import PUBLISHING_RULES
from ordermill.plans.updates import merge, purge, reprice
from ordermill.sources import Source, Target, open_store, open_tables
from ordermill.sources.store import StoredTable, TableStore


def enforce_rules_on_writes(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    withdrawn_category_id: int = domain.ROLL_ID
) -> DataFrame:
    """Publish the valid rows, then attempt six writes, each committed or rejected atomically.

    The writes are: `reprice` the desserts; `merge` the change log; `merge_rest`, the same log
    without the orders that failed validation; `append` the quarantined lines; `withdraw` one
    category's products without deleting their lines; and `purge` the cancelled orders. Each runs
    against the latest committed state. Returns one row per write with whether it was applied,
    its invalid row count, and the resulting table row counts and product price total.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    publish_valid_rows(spark, db, store)
    outcomes = []

    def attempt_write(
        name: str,
        staged: dict[str, StoredTable],
        tables_with_deletes: Container[str] = (),
    ) -> int:
        # The published tables and every write committed since have already passed these rules.
        invalid_count = try_write(
            store,
            PUBLISHING_RULES,
            name,
            staged,
            was_valid=True,
            shrunk=tables_with_deletes,
        )
        outcomes.append(_summarize_write(store, name, invalid_count))
        return invalid_count

    attempt_write("reprice", store.stage_all(reprice(store)))
    change_log = db["order_updates"]
    if attempt_write(
        "merge",
        store.stage_all(merge(store, change_log)),
        tables_with_deletes=["order_details"],
    ):
        invalid_orders = get_quarantine_store(store)["merge_delivery_orders"].select(
            "order_id"
        )
        change_log = skew_aware_join(change_log, invalid_orders, "order_id", "anti")
    attempt_write(
        "merge_rest",
        store.stage_all(merge(store, change_log)),
        tables_with_deletes=["order_details"],
    )

    quarantined = store.stage(
        "order_details", store["order_details_quarantine"].drop(BROKEN_RULES)
    )
    attempt_write(
        "append", {"order_details": store.stored["order_details"].plus(quarantined)}
    )
    remaining = delete_where(
        store["products"], col("category_id") == withdrawn_category_id
    )
    attempt_write(
        "withdraw",
        store.stage_all({"products": remaining}),
        tables_with_deletes=["products"],
    )
    attempt_write(
        "purge",
        store.stage_all(purge(store)),
        tables_with_deletes=["delivery_orders", "order_details"],
    )
    return stack(outcomes)


def _summarize_write(store: TableStore, name: str, invalid_count: int) -> DataFrame:
    """Summarize a write and the current snapshot.

    Stored files are immutable, so later writes do not affect the lazily evaluated result.
    """
    return store["products"].agg(
        lit(name).alias("write_name"),
        lit(invalid_count == 0).alias("applied"),
        lit(invalid_count).cast("long").alias("bad_rows"),
        lit(store.size("delivery_orders")).cast("long").alias("order_rows"),
        lit(store.size("order_details")).cast("long").alias("line_rows"),
        as_total(F.sum("price")).alias("price_total"),
    )
