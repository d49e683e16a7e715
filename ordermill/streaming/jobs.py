"""Structured Streaming jobs.

Each job reads a file stream, writes its tables and checkpoint to `target`, and returns the stored
result when it stops. Restarting with the same target resumes from the checkpoint and processes only
new files. Results are independent of arrival order and micro-batch boundaries.

`source` is a directory of tables or a stored database of either schema version. Streamed tables are
read from the `feed` directory if given, otherwise from `source`. Static tables are prefiltered to
each micro-batch's join keys before joining.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from ordermill import domain
from ordermill.functions.dates import hour_start
from ordermill.functions.money import as_total, decimal_lit
from ordermill.functions.orders import has_state, is_delivered, is_late
from ordermill.functions.text import full_name
from ordermill.operators.changes import delete_where
from ordermill.operators.constraints import BROKEN_RULES, validate_rows
from ordermill.operators.joins import skew_aware_join, prefilter_by_keys
from ordermill.operators.ranking import get_latest_per_key
from ordermill.plans import model, rules
from ordermill.plans.sales import summarize_orders
from ordermill.sources import StoredSource, Tables, Target, open_store, open_tables
from ordermill.sources.scratch import materialize
from ordermill.sources.store import StoredTable
from ordermill.sources.tables import overlay_tables
from ordermill.streaming.runner import Pace, run_stream
from ordermill.streaming.sinks import (
    RunningSums,
    create_keyed_table,
    append_and_compact,
    stage_append,
)

CATCH_UP = Pace()

LINE_PARENTS = (rules.LINE_ORDER_FK, rules.LINE_PRODUCT_FK)
LINE_RULES = (*LINE_PARENTS, rules.QUANTITY_RANGE)

_BIG_LINE = "order_id long, product_id long, quantity int, amount decimal(38,2)"
ALERT_TABLES = {
    "big_line_alerts": f"{_BIG_LINE}, full_name string",
    "waiting_lines": _BIG_LINE,
    "seen_orders": "order_id long, cust_id long",
}


def stream_order_totals(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    feed: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update `order_totals` from streamed order lines, writing only changed totals."""
    db = open_tables(spark, source)
    store = open_store(spark, target)
    schema_ddl = "order_id long, line_count long, order_total decimal(38,2)"
    totals = RunningSums(store, "order_totals", schema_ddl, ["order_id"])

    def stage_batch(batch: Tables, batch_id: int) -> dict[str, StoredTable]:
        products = prefilter_by_keys(
            db["products"], batch["order_details"], "product_id"
        )
        return totals.plus(model.order_sums({**batch, "products": products}), batch_id)

    run_stream(
        totals.name,
        open_tables(spark, feed or db),
        ["order_details"],
        store,
        stage_batch,
        pace,
    )
    return totals.rows()


def stream_daily_summary(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    feed: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Incrementally update `daily_summary` with order counts and revenue net of the late discount.

    Order lines are aggregated once per run and materialized sorted by `order_id`, so each
    micro-batch reads only a few of the files.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    totals = materialize(
        model.order_sums(db).drop("line_count").sort("order_id"), "order-totals"
    )
    schema_ddl = """order_day date, total_orders long, finished_orders long, cancelled_orders long,
        exact_revenue decimal(38,4)"""
    daily_sums = RunningSums(
        store,
        "daily_summary",
        schema_ddl,
        ["order_day"],
        revenue=as_total("exact_revenue"),
    )

    def stage_batch(batch: Tables, batch_id: int) -> dict[str, StoredTable]:
        orders = batch["delivery_orders"]
        orders_with_totals = orders.join(
            prefilter_by_keys(totals, orders, "order_id"), "order_id", "left"
        )
        by_day = orders_with_totals.groupBy(
            col("order_date").cast("date").alias("order_day")
        )
        return daily_sums.plus(summarize_orders(by_day), batch_id)

    run_stream(
        daily_sums.name,
        open_tables(spark, feed or db),
        ["delivery_orders"],
        store,
        stage_batch,
        pace,
    )
    return daily_sums.rows().drop("exact_revenue")


def stream_late_deliveries(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    feed: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update `hourly_deliveries` and return the hours and areas with late or undelivered orders."""
    db = open_tables(spark, source)
    store = open_store(spark, target)
    schema_ddl = """hour_start timestamp_ntz, area string, due_orders long, late_orders long,
        undelivered_orders long"""
    hourly_sums = RunningSums(
        store, "hourly_deliveries", schema_ddl, ["hour_start", "area"]
    )

    def stage_batch(batch: Tables, batch_id: int) -> dict[str, StoredTable]:
        due_orders = batch["delivery_orders"].dropna(subset="delivery_date")
        orders = delete_where(due_orders, has_state(domain.CANCELLED))
        locations = prefilter_by_keys(db["locations"], orders, "location_id")
        counts = (
            model.with_area(
                overlay_tables(db, {**batch, "locations": locations}), orders, "left"
            )
            .groupBy(hour_start("delivery_date").alias("hour_start"), "area")
            .agg(
                count("*").alias("due_orders"),
                count_if(is_late()).alias("late_orders"),
                count_if(~is_delivered()).alias("undelivered_orders"),
            )
        )
        return hourly_sums.plus(counts, batch_id)

    run_stream(
        hourly_sums.name,
        open_tables(spark, feed or db),
        ["delivery_orders"],
        store,
        stage_batch,
        pace,
    )
    return hourly_sums.rows().filter(
        (col("late_orders") > 0) | (col("undelivered_orders") > 0)
    )


def stream_order_updates(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    feed: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert a change log into `latest_orders`, handling out-of-order and duplicate events.

    Each order keeps the record with the highest `update_id`. Deleted orders are retained as
    tombstones so that a late-arriving older version cannot reinsert them.
    """
    feed_tables = open_tables(spark, feed or source)
    store = open_store(spark, target)
    table_name = "latest_orders"
    key_cols = ["order_id"]
    version_col = "update_id"
    create_keyed_table(
        store, table_name, feed_tables["order_updates"].schema, key_cols, version_col
    )

    def stage_batch(batch: Tables, batch_id: int) -> dict[str, StoredTable]:
        latest_updates = get_latest_per_key(
            batch["order_updates"], key_cols, version_col
        )
        return stage_append(store, table_name, latest_updates, batch_id)

    run_stream(table_name, feed_tables, ["order_updates"], store, stage_batch, pace)
    return store[table_name].select(
        "order_id", "update_id", "is_deleted", "emp_id", "exec_date", "order_state"
    )


def stream_line_validation(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    feed: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Validate streamed order lines and route them to `accepted_lines` or `quarantined_lines`.

    A valid line references an existing order and product and has a quantity in the allowed range.
    Quarantined lines list their failed rules in `verdict`. Returns the count and total quantity of
    the stored lines per verdict.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    feed_tables = open_tables(spark, feed or db)
    accepted = feed_tables["order_details"]
    quarantined = accepted.withColumn("verdict", lit(""))
    schemas = {
        "accepted_lines": accepted.schema,
        "quarantined_lines": quarantined.schema,
    }

    def stage_batch(batch: Tables, batch_id: int) -> dict[str, StoredTable]:
        lines = batch["order_details"]
        parent_tables = {
            rule.parent: prefilter_by_keys(db[rule.parent], lines, rule.column)
            for rule in LINE_PARENTS
        }
        validated = validate_rows(lines, LINE_RULES, parent_tables).withColumnRenamed(
            BROKEN_RULES, "verdict"
        )
        splits = store.stage_split(
            "judged_lines", validated, col("verdict") == "", lines.columns
        )
        return {
            name: append_and_compact(store, name, split, batch_id)
            for name, split in zip(schemas, splits)
        }

    store.create(schemas)
    run_stream(
        "line_validation", feed_tables, ["order_details"], store, stage_batch, pace
    )
    return (
        store["accepted_lines"]
        .withColumn("verdict", lit("accepted"))
        .unionByName(store["quarantined_lines"])
        .groupBy("verdict")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("total_quantity"))
    )


def stream_big_line_alerts(
    spark: SparkSession,
    source: StoredSource,
    target: Target = None,
    *,
    threshold: Decimal = domain.LARGE_LINE_THRESHOLD,
    feed: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append a row to `big_line_alerts` once a large order line and its order have both arrived.

    Either side of the join may arrive first, with unbounded delay. The join state is therefore
    persisted: `seen_orders` holds the order and customer IDs of every order, and `waiting_lines`
    buffers unmatched large lines until their order arrives.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)

    def stage_batch(batch: Tables, batch_id: int) -> dict[str, StoredTable]:
        lines = batch["order_details"]
        orders = batch["delivery_orders"].select("order_id", "cust_id")
        products = prefilter_by_keys(db["products"], lines, "product_id")
        large_lines = model.with_prices({**batch, "products": products}, lines)
        large_lines = large_lines.filter(
            col("amount") >= decimal_lit(threshold)
        ).select(*store["waiting_lines"].columns)
        candidates = materialize(
            store["waiting_lines"].unionByName(large_lines), "big-lines"
        )

        known_orders = orders.unionByName(
            prefilter_by_keys(store["seen_orders"], lines, "order_id")
        )
        joined = skew_aware_join(
            candidates, known_orders.withColumn("found", lit(True)), "order_id", "left"
        )
        joined = materialize(joined, "joined-lines")

        matched = joined.filter("found")
        unmatched = joined.filter(isnull("found"))
        customers = prefilter_by_keys(db["customers"], matched, "cust_id")
        customer_names = customers.select("cust_id", full_name().alias("full_name"))
        alerts = skew_aware_join(matched, customer_names, "cust_id")
        return {
            "waiting_lines": store.stage(
                "waiting_lines", unmatched.select(*candidates.columns)
            ),
            **stage_append(store, "seen_orders", orders, batch_id),
            **stage_append(store, "big_line_alerts", alerts.drop("cust_id"), batch_id),
        }

    store.create(
        {
            name: StructType.fromDDL(schema_ddl)
            for name, schema_ddl in ALERT_TABLES.items()
        }
    )
    table_names = ["order_details", "delivery_orders"]
    run_stream(
        "big_line_alerts",
        open_tables(spark, feed or db),
        table_names,
        store,
        stage_batch,
        pace,
    )
    return store["big_line_alerts"]
