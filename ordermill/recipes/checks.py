"""Individual integrity checks, using rules defined inline or taken from the standard rule set."""

from pyspark.sql import DataFrame, SparkSession

from ordermill import domain
from ordermill.operators.constraints import in_order, not_empty, not_null, one_of
from ordermill.plans import rules
from ordermill.sources import Source, open_tables


def lines_without_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines that reference a nonexistent order."""
    return rules.LINE_ORDER_FK.violations(open_tables(spark, source))


def missing_managers(spark: SparkSession, source: Source) -> DataFrame:
    """Return manager ids with no matching employee, and the number of direct reports for each."""
    return rules.MANAGER_FK.offending_keys(open_tables(spark, source))


def orders_without_deadline(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders with a null deadline (`delivery_date`)."""
    return not_null("delivery_orders", "delivery_date").violations(
        open_tables(spark, source)
    )


def empty_house_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return locations with an empty house number, which the standard rules allow."""
    return not_empty("locations", "house_number").violations(open_tables(spark, source))


def orders_in_unknown_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose state is not one of the allowed values."""
    allowed_states = (*domain.IN_PROGRESS, domain.FINISHED, domain.CANCELLED)
    rule = one_of("delivery_orders", "known_state", "order_state", allowed_states)
    return rule.violations(open_tables(spark, source))


def lines_with_bad_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines whose quantity is outside the allowed range."""
    return rules.QUANTITY_RANGE.violations(open_tables(spark, source))


def delivered_before_ordered(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose delivery time is earlier than their order time."""
    rule = in_order("delivery_orders", "exec_after_ordered", "order_date", "exec_date")
    return rule.violations(open_tables(spark, source))
