"""Column expressions for order and product business logic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from ordermill import domain
from ordermill.functions.money import decimal_lit
from ordermill.functions.text import contains_ignore_case


def is_on_time() -> Column:
    """Check whether delivery was at or before the deadline; null if either timestamp is null."""
    return col("exec_date") <= col("delivery_date")


def is_late() -> Column:
    """Check whether delivery was after the deadline; null if either timestamp is null."""
    return col("exec_date") > col("delivery_date")


def is_delivered() -> Column:
    """Check whether the order has a delivery timestamp, regardless of its state."""
    return col("exec_date").isNotNull()


def has_state(state: str, ignore_case: bool = False) -> Column:
    """Check whether the order state equals `state`. Whitespace is never trimmed."""
    if ignore_case:
        return lower("order_state") == state.lower()
    return col("order_state") == state


def state_mentions(state: str) -> Column:
    """Check whether the order state contains `state`, ignoring case."""
    return contains_ignore_case("order_state", state)


def delivery_status() -> Column:
    """Return the delivery status label. Deliveries without a deadline count as on time."""
    return (
        when(~is_delivered(), domain.UNDELIVERED)
        .when(is_late(), domain.LATE)
        .otherwise(domain.ON_TIME)
    )


def earned(
    amount: Column, late: Column, late_factor: Decimal = domain.LATE_DISCOUNT_FACTOR
) -> Column:
    """Return the unrounded amount after any late-delivery discount; null if `late` is null."""
    return when(late, amount * decimal_lit(late_factor)).when(~late, amount)


def is_flagged(flag: str) -> Column:
    """Check whether a product flag is set. Invalid values are treated as unset."""
    return col(flag) == domain.FLAG_SET


def is_hot_or_vegan() -> Column:
    """Check whether the `hot` or `vegan` flag is set."""
    return is_flagged("hot") | is_flagged("vegan")
