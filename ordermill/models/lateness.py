"""Predict the probability that an order misses its deadline.

Uses logistic regression on features known at order time: the time allowed, the hour, the weekday,
and the historical late rates of the area and the courier. The model is stored as three tables
and applied as a column expression, so scoring needs neither training nor Python workers.
"""

from datetime import date, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    rint,
    when,
)

from ordermill.functions.dates import current_day, start_of_day
from ordermill.functions.money import null_to_zero
from ordermill.functions.orders import is_late
from ordermill.operators.joins import skew_aware_join
from ordermill.plans import model
from ordermill.sources import Source, Tables, Target, open_store, open_tables
from ordermill.sources.scratch import materialize
from ordermill.sources.store import TableStore

# Model tables: the weights, and the lateness history tables mapped to their key columns.
WEIGHTS_TABLE = "lateness_weights"
HISTORY_TABLE_KEYS = {"lateness_by_area": "area", "lateness_by_courier": "emp_id"}

# Bucket boundaries, in minutes, for the time between order and deadline.
ALLOWANCE_THRESHOLDS = (0, 30, 45, 55, 75, 120, 240, 1440)

# Regression features, as SQL expressions.
FEATURE_EXPRESSIONS = (
    *(f"double(allowance >= {minutes})" for minutes in ALLOWANCE_THRESHOLDS),
    *(f"double(hour = {hour})" for hour in range(24)),
    *(f"double(weekday = {weekday})" for weekday in range(7)),
    *HISTORY_TABLE_KEYS,
)

# Pseudo-count of orders that smooths each historical late rate towards the overall rate.
PRIOR_ORDERS = 30

REGULARIZATION = 1e-3


def predict_late_delivery(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    cutoff: date | None = None,
) -> DataFrame:
    """Train on the deliveries ordered before `cutoff`, store the model and score later orders.

    `cutoff` defaults to today. `is_late` is returned for comparison only and does not affect
    `late_probability`.
    """
    db = open_tables(spark, source)
    store = open_store(spark, target)
    cutoff = cutoff or current_day(spark)
    train_lateness_model(db, store, cutoff)
    return score_late_delivery(spark, db, store, since=cutoff)


def score_late_delivery(
    spark: SparkSession, source: Source, target: Target, *, since: date | None = None
) -> DataFrame:
    """Score orders placed on or after `since` (default: today) with the model stored in `target`."""
    db = open_tables(spark, source)
    store = open_store(spark, target)
    weights = dict(store[WEIGHTS_TABLE].collect())
    orders = _build_order_features(
        db, col("order_date") >= start_of_day(since or current_day(spark))
    )
    log_odds = sum(
        (expr(term) * weights[term] for term in FEATURE_EXPRESSIONS),
        lit(weights["intercept"]),
    )
    return _with_target_encoding(db, orders, store, weights["late_share"]).select(
        "order_id", "is_late", (1 / (1 + exp(-log_odds))).alias("late_probability")
    )


def train_lateness_model(db: Tables, store: TableStore, cutoff: date) -> None:
    """Fit the model to the delivered orders placed before `cutoff` and publish it."""
    training_filter = (col("order_date") < start_of_day(cutoff)) & is_late().isNotNull()
    history = materialize(
        _build_order_features(db, training_filter).drop("order_id"), "deliveries"
    )
    count_exprs = count("*").alias("orders"), count_if("is_late").alias("late")
    totals = history.agg(*count_exprs).first()
    base_rate = (totals.late + 1) / (totals.orders + 2)
    groups = {
        name: history.dropna(subset=key).groupBy(key)
        for name, key in HISTORY_TABLE_KEYS.items()
    }
    staged = store.stage_all(
        {name: group.agg(*count_exprs) for name, group in groups.items()}
    )

    # Fitting requires both classes; otherwise every order is scored with the base rate.
    intercept, coefficients = log(base_rate / (1 - base_rate)), [0.0] * len(
        FEATURE_EXPRESSIONS
    )
    if 0 < totals.late < totals.orders:
        history_tables = {name: store.read(table) for name, table in staged.items()}
        fitted = _fit(
            _with_target_encoding(
                db, history, history_tables, base_rate, leave_out_own=True
            )
        )
        intercept, coefficients = fitted.intercept, fitted.coefficients

    # Round to hide nondeterminism from floating-point summation order across tasks.
    weights = [round(float(value), 6) for value in (intercept, *coefficients)]
    weights_by_term = map_from_arrays(
        lit(["late_share", "intercept", *FEATURE_EXPRESSIONS]),
        lit([base_rate, *weights]),
    )
    weights_df = store.spark.range(0, 1, numPartitions=1).select(
        explode(weights_by_term)
    )
    store.commit(
        {
            **staged,
            WEIGHTS_TABLE: store.stage(
                WEIGHTS_TABLE, weights_df.toDF("term", "weight")
            ),
        }
    )


def _fit(orders: DataFrame) -> LogisticRegressionModel:
    """Fit on distinct examples weighted by count, so duplicates add no cost per iteration."""
    examples = orders.groupBy(
        "allowance", "hour", "weekday", *HISTORY_TABLE_KEYS, "is_late"
    ).count()
    examples = examples.select(
        array_to_vector(expr(f"array({', '.join(FEATURE_EXPRESSIONS)})")).alias(
            "features"
        ),
        col("is_late").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(regParam=REGULARIZATION, tol=1e-3, weightCol="count").fit(
        examples
    )


def _build_order_features(db: Tables, condition: Column) -> DataFrame:
    """Return features and labels for the orders that match `condition` and have a deadline."""
    orders = db["delivery_orders"].filter(condition).dropna(subset="delivery_date")
    time_allowed = col("delivery_date") - col("order_date")
    buckets = [
        when(time_allowed >= timedelta(minutes=minutes), minutes)
        for minutes in ALLOWANCE_THRESHOLDS
    ]
    return model.with_area(db, orders, "left").select(
        "order_id",
        *HISTORY_TABLE_KEYS.values(),
        greatest(lit(-1), *buckets).alias("allowance"),
        F.hour("order_date").alias("hour"),
        F.weekday("order_date").alias("weekday"),
        is_late().alias("is_late"),
    )


def _with_target_encoding(
    db: Tables,
    orders: DataFrame,
    history_tables: Tables,
    base_rate: float,
    leave_out_own: bool = False,
) -> DataFrame:
    """Add the smoothed log-odds of lateness for the order's area and courier, rounded to 0.1.

    Set `leave_out_own` when training to use leave-one-out encoding and avoid target leakage.
    """
    key_sources = {
        "area": model.get_locations_with_area(db),
        "emp_id": db["delivery_orders"],
    }
    for name, key in HISTORY_TABLE_KEYS.items():
        total, late = col("orders"), col("late")
        if leave_out_own:
            total = total - 1
            late = late - col("is_late").cast("int")
        rate = (null_to_zero(late) + PRIOR_ORDERS * base_rate) / (
            null_to_zero(total) + PRIOR_ORDERS
        )
        joined = skew_aware_join(
            orders, history_tables[name], key, "left", skew_from=key_sources[key]
        )
        log_odds = rint(10 * F.log(rate / (1 - rate))) / 10
        orders = joined.select(*orders.columns, log_odds.alias(name))
    return orders
