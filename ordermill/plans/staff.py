"""Reports on employees, their posts and the management hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    when,
)

from ordermill import domain
from ordermill.functions.dates import age, current_day
from ordermill.functions.orders import is_delivered, is_on_time
from ordermill.functions.text import starts_with_ignore_case, full_name, count_char
from ordermill.operators.hierarchy import compute_subtree_totals, find_roots
from ordermill.operators.joins import skew_aware_join, get_single_value
from ordermill.plans import model
from ordermill.plans.normalization import (
    get_employee_posts,
    get_employees_by_post,
    with_post_tables,
)
from ordermill.sources import Source, open_tables


def staff_by_name_pattern(
    spark: SparkSession,
    source: Source,
    *,
    post: str = domain.COURIER,
    letter: str = "а",
    suffix: str = "ва",
    last_name_first: bool = False,
) -> DataFrame:
    """Return the employees in `post` whose names match a pattern, labelling top-level managers.

    The last name must end with `suffix`, and the first name, last name or patronymic must contain
    `letter` once or twice. Matching is case-sensitive, and the defaults are Cyrillic.
    """
    first_matches, last_matches, patronymic_matches = (
        count_char(column, letter).between(1, 2)
        for column in ("name", "last_name", "patronymic")
    )
    manager_suffix = when(col("manager_id").isNull(), domain.MANAGER_SUFFIX).otherwise(
        ""
    )
    return (
        get_employees_by_post(open_tables(spark, source), post)
        .filter(
            col("last_name").endswith(suffix)
            & (first_matches | last_matches | patronymic_matches)
        )
        .select(
            concat(full_name(last_name_first), manager_suffix).alias("display_name")
        )
    )


def staff_with_manager(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first name of each employee and of their manager.

    A null `manager_id` yields the `domain.CHIEF` label. An orphaned `manager_id` yields null.
    """
    employees = open_tables(spark, source)["employees"]
    managers = employees.select(
        col("emp_id").alias("manager_id"), col("name").alias("manager")
    )
    manager_name = when(col("manager_id").isNull(), domain.CHIEF).otherwise(
        col("manager")
    )
    joined = skew_aware_join(
        employees.select("name", "manager_id"), managers, "manager_id", "left"
    )
    return joined.select("name", manager_name.alias("manager_name"))


def team_orders(
    spark: SparkSession,
    source: Source,
    *,
    leader: str = "баранов",
    delivered_only: bool = False,
) -> DataFrame:
    """Return the orders assigned to a team leader or their direct reports, with courier and area.

    The leader is the employee whose last name starts with `leader`. Multiple matches raise an error.
    """
    db = open_tables(spark, source)
    candidates = db["employees"].filter(starts_with_ignore_case("last_name", leader))
    description = f"employee whose last name starts with {leader!r}"
    leader_id = lit(get_single_value(candidates, "emp_id", description))
    team = db["employees"].filter(leader_id.isin(col("emp_id"), col("manager_id")))

    orders = db["delivery_orders"]
    if delivered_only:
        orders = orders.filter(is_delivered())
    assigned_orders = model.with_courier(db, orders, team.select("emp_id", "name"))
    return model.with_area(db, assigned_orders).select(
        "order_id", "name", coalesce("area", lit(domain.NO_AREA)).alias("area")
    )


def age_by_post(
    spark: SparkSession,
    source: Source,
    *,
    today: date | None = None,
    exact_age: bool = False,
) -> DataFrame:
    """Return the average (rounded down), minimum and maximum employee age for each post.

    Age is the current year minus the birth year or, with `exact_age`, completed years as of today.
    Posts come from the version 2 link tables, so an employee with multiple posts counts under
    each. Version 1 tables are normalized on the fly.
    """
    db = with_post_tables(open_tables(spark, source))
    age_in_years = age("birthday", today or current_day(spark), exact_age)
    ages = db["employees"].select("emp_id", age_in_years.alias("age"))
    return (
        get_employee_posts(db)
        .join(ages, "emp_id")
        .groupBy(col("post").alias("vacancy"))
        .agg(
            floor(avg("age")).cast("int").alias("avg_age"),
            F.min("age").alias("min_age"),
            F.max("age").alias("max_age"),
        )
    )


def management_chain(spark: SparkSession, source: Source) -> DataFrame:
    """Find the root of each employee's management chain, flagging broken chains and cycles."""
    return find_roots(open_tables(spark, source)["employees"], "emp_id", "manager_id")


def team_totals_all_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up headcount, assigned orders and on-time orders over each employee's subtree."""
    db = open_tables(spark, source)
    assigned_count = count("*").alias("assigned_orders")
    on_time_count = count_if(is_on_time()).alias("on_time_orders")
    order_counts = (
        db["delivery_orders"].groupBy("emp_id").agg(assigned_count, on_time_count)
    )
    employee_metrics = (
        db["employees"]
        .select("emp_id", "manager_id", lit(1).cast("long").alias("team_size"))
        .join(order_counts, "emp_id", "left")
        .fillna({"assigned_orders": 0, "on_time_orders": 0})
    )
    measures = ["team_size", "assigned_orders", "on_time_orders"]
    return compute_subtree_totals(employee_metrics, "emp_id", "manager_id", measures)
