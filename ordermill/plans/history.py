"""Order version history (SCD Type 2) for point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, struct, when

from ordermill.operators.running import with_preceding_max, with_running_metrics
from ordermill.sources import Source, Target, open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V1
from ordermill.sources.scratch import materialize

HISTORY_TABLE = "order_history"
ORDER_COLUMNS = SCHEMAS_V1["delivery_orders"].names[1:]


def order_version_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    feed: str | None = None
) -> DataFrame:
    """Publish `order_history` with one row per order version and its validity interval.

    The base row comes first, followed by change log entries in `update_id` order. No-op updates
    are skipped, and deletes become tombstones with null values. To tolerate clock skew between
    writers, `valid_from` is the running maximum of `changed_at`. It is null for the base row,
    and `valid_to` is null for the latest version. The change log is read from the `feed`
    directory if given, otherwise from the source.
    """
    db = open_tables(spark, source)
    change_log = open_tables(spark, feed or db)["order_updates"]
    updated_ids = change_log.select("order_id").distinct()
    base_orders = db["delivery_orders"].withColumn("is_deleted", lit(False))

    changed = _versions(base_orders.join(updated_ids, "order_id", "semi"), change_log)
    # Most orders never change, so handle them separately to avoid sorting them.
    unchanged = base_orders.join(updated_ids, "order_id", "anti").withColumn(
        "version", lit(1)
    )
    history = changed.unionByName(unchanged, allowMissingColumns=True).select(
        *changed.columns
    )
    return open_store(spark, target).publish({HISTORY_TABLE: history})[HISTORY_TABLE]


def orders_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the orders as of the given wall-clock time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_effective = ~(
        (col("valid_from") > as_of_ts) | (col("valid_to") <= as_of_ts)
    ).eqNullSafe(True)
    return history.filter(is_effective & ~col("is_deleted")).select(
        "order_id", *ORDER_COLUMNS
    )


def _versions(base_orders: DataFrame, change_log: DataFrame) -> DataFrame:
    masked_columns = [
        when(~col("is_deleted"), col(name)).alias(name) for name in ORDER_COLUMNS
    ]
    values = struct("is_deleted", *masked_columns).alias("values")
    sort_keys = ["is_update", "update_id"]
    entries = (
        base_orders.withColumns({"is_update": lit(False), "update_id": lit(0)})
        .unionByName(
            change_log.distinct().withColumn("is_update", lit(True)),
            allowMissingColumns=True,
        )
        .select("order_id", *sort_keys, "changed_at", values)
    )
    with_previous = with_preceding_max(
        materialize(entries, "order-entries"),
        "order_id",
        sort_keys,
        last_entry=struct(*sort_keys, "values"),
        clock=col("changed_at"),
    )
    changes = with_previous.filter(
        ~col("values").eqNullSafe(col("last_entry.values"))
    ).select(
        "order_id",
        *sort_keys,
        "values",
        greatest("changed_at", "clock").alias("valid_from")
    )
    changes = materialize(changes, "order-changes").withColumn("one", lit(1))
    numbered = with_running_metrics(changes, "order_id", sort_keys, total_of="one")
    key = ["order_id", "version"]
    numbered = numbered.withColumnRenamed("position", "version")
    versions = materialize(
        numbered.select(*key, "valid_from", "values"), "order-versions"
    )
    end_times = versions.select("order_id", col("version") - 1, "valid_from").toDF(
        *key, "valid_to"
    )
    return versions.join(end_times, key, "left").select(
        *key, "valid_from", "valid_to", "values.*"
    )
