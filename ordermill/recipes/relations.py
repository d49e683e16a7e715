"""Recipes for tables, views and intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ordermill import domain
from ordermill.functions.money import above_mean, as_total
from ordermill.functions.orders import has_state
from ordermill.operators.changes import prepare_insert_rows
from ordermill.plans import model
from ordermill.plans.normalization import denormalize_employees
from ordermill.sources import Source, StoredSource, Target, open_store, open_tables
from ordermill.sources.schemas import SCHEMAS_V1

CONTACT_SCHEMA = (
    "contact_id bigint, emp_id bigint, cust_id bigint, last_name string, phone string"
)


def table_rows(
    spark: SparkSession, source: Source, *, table: str = "delivery_orders"
) -> DataFrame:
    """Return all rows of a source table after schema validation."""
    return open_tables(spark, source)[table]


def archive_cancelled_orders(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create, register, populate and return the `cancelled_orders` catalog table."""
    store = open_store(spark, target)
    archive_table = "cancelled_orders"
    store.create({archive_table: SCHEMAS_V1["delivery_orders"]})
    database = store.name_tables([archive_table])
    orders = open_tables(spark, source)["delivery_orders"]
    store.publish({archive_table: orders.filter(has_state(domain.CANCELLED))})
    return database.table(archive_table)


def collect_contacts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Append employees and then customers to `contacts`, filling missing columns with null."""
    db = open_tables(spark, source)
    store = open_store(spark, target)
    store.create({"contacts": StructType.fromDDL(CONTACT_SCHEMA)})
    contacts = store.stored["contacts"]
    for people in (
        denormalize_employees(db).select("emp_id", "last_name", "phone"),
        db["customers"].select("cust_id", "last_name"),
    ):
        new_contacts = prepare_insert_rows(
            store.read(contacts), people, serial="contact_id"
        )
        contacts = contacts.plus(store.stage("contacts", new_contacts))
    store.commit({"contacts": contacts})
    return store["contacts"]


def view_open_orders(
    spark: SparkSession, source: StoredSource, target: Target = None
) -> DataFrame:
    """Create and read a view of the orders that are neither delivered nor cancelled."""
    store = open_store(spark, target)
    store.borrow(open_tables(spark, source), ["delivery_orders"])
    database = store.name_tables(["delivery_orders"])
    database.define_view(
        "open_orders",
        f"""SELECT order_id, emp_id, delivery_date FROM {database.qualified("delivery_orders")}
            WHERE exec_date IS NULL AND NOT order_state <=> '{domain.CANCELLED}'""",
    )
    return database.table("open_orders")


def order_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count customers by the number of orders they placed, using a two-level aggregation."""
    orders = open_tables(spark, source)["delivery_orders"].dropna(subset="cust_id")
    order_counts = orders.groupBy("cust_id").agg(count("*").alias("orders"))
    return order_counts.groupBy("orders").agg(count("*").alias("customers"))


def orders_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with an above-average total, reusing the totals to compute the mean."""
    totals = model.order_sums(open_tables(spark, source)).dropna(subset="order_id")
    above_average = totals.filter(above_mean("order_total", among=totals))
    return above_average.select(
        "order_id", as_total("order_total").alias("order_total")
    )
