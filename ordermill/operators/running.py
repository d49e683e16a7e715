"""Skew-aware running aggregates per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lag,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from ordermill.operators.skew import sample_of, get_shuffle_partitions

# Slices are hash-partitioned, so several per task are needed to balance the load.
SLICES_PER_TASK = 8
MAX_SLICES = 8192
SAMPLED_ROWS_PER_SLICE = 16

# JSON defaults to millisecond precision, which would prevent splitting rows that share a timestamp.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_running_metrics(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    total_of: str,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add `position`, `running_total` and `previous` columns, computed per key.

    `position` is the 1-based row number, `running_total` sums `total_of` through the current row,
    and `previous` is the preceding row's value in the first `order_by` column. The key and
    `total_of` must not be null, and `order_by` must be unique within each key.

    A window partitioned only by key would sort a hot key in one task. Instead, hot keys are split
    into ordered slices smaller than an average partition. The window runs per key and slice, and
    its results are combined with the count, sum and last value of the preceding slices.

    Slice boundaries are sampled from `df`. Pass `skew_from` to sample a cheaper source instead.
    """
    sort_keys_df = (df if skew_from is None else skew_from).select(key, *order_by)
    is_hot, slice_id = _build_slice_exprs(sort_keys_df)
    sliced_df = df.withColumn("_slice", when(is_hot, slice_id).otherwise(0))

    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_df = sliced_df.withColumns(
        {
            "_position": count("*").over(running_window),
            "_total": F.sum(total_of).over(running_window),
            "_previous": lag(order_by[0]).over(slice_window),
        }
    )

    # The offsets are safe to broadcast: fewer than 2 * MAX_SLICES rows for any input size.
    key_window = Window.partitionBy(key).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sliced_df.filter(is_hot)
        .groupBy(key, "_slice")
        .agg(
            count("*").alias("_rows"),
            F.sum(total_of).alias("_sum"),
            F.max(order_by[0]).alias("_last"),
        )
        .select(
            key,
            "_slice",
            F.sum("_rows").over(preceding_window).alias("_rows_before"),
            F.sum("_sum").over(preceding_window).alias("_sum_before"),
            lag("_last").over(key_window).alias("_last_before"),
        )
    )

    is_first_row = col("_position") == 1
    return partial_df.join(broadcast(offsets_df), [key, "_slice"], "left").select(
        *df.columns,
        (col("_position") + coalesce("_rows_before", lit(0))).alias("position"),
        (col("_total") + coalesce("_sum_before", lit(0))).alias("running_total"),
        when(is_first_row, col("_last_before"))
        .otherwise(col("_previous"))
        .alias("previous"),
    )


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a column per measure with its maximum over the key's preceding rows, or null if none.

    See `with_running_metrics` for the `key` and `order_by` requirements and hot key handling.
    """
    is_hot, slice_id = _build_slice_exprs(df.select(key, *order_by))
    sliced_df = df.withColumns(
        {"_slice": when(is_hot, slice_id).otherwise(0), **measures}
    )

    def build_max_exprs(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.max(name).over(preceding_window) for name in measures}

    partial_df = sliced_df.withColumns(
        build_max_exprs(Window.partitionBy(key, "_slice").orderBy(*order_by))
    )
    # Safe to broadcast: fewer than 2 * MAX_SLICES rows for any input size.
    preceding_max_df = (
        sliced_df.filter(is_hot)
        .groupBy(key, "_slice")
        .agg(*[F.max(name).alias(name) for name in measures])
        .withColumns(build_max_exprs(Window.partitionBy(key).orderBy("_slice")))
        .withColumnsRenamed({name: f"_carried_{name}" for name in measures})
    )
    return partial_df.join(broadcast(preceding_max_df), [key, "_slice"], "left").select(
        *df.columns,
        *[greatest(name, f"_carried_{name}").alias(name) for name in measures],
    )


def _build_slice_exprs(sort_keys_df: DataFrame) -> tuple[Column, Column]:
    """Return a predicate for hot keys (larger than one slice) and a slice id expression.

    Slice boundaries are evenly spaced rows of a sorted sample. They are serialized to JSON so they
    form a single literal regardless of type. Each row's slice is found by binary search.
    """
    key = sort_keys_df.columns[0]
    sort_key = struct(*sort_keys_df.columns)
    num_slices = min(
        get_shuffle_partitions(sort_keys_df.sparkSession) * SLICES_PER_TASK, MAX_SLICES
    )
    sample_df, _ = sample_of(sort_keys_df, num_slices * SAMPLED_ROWS_PER_SLICE)
    sorted_df = sample_df.repartition(1).sortWithinPartitions(*sort_keys_df.columns)
    samples = sorted_df.select(key, to_json(sort_key, JSON_TIMESTAMP_OPTIONS)).collect()
    quantiles = (
        [samples[(len(samples) - 1) * n // num_slices] for n in range(num_slices + 1)]
        if samples
        else []
    )

    hot_keys = {
        lower
        for (lower, _), (upper, _) in zip(quantiles, quantiles[1:])
        if lower == upper
    }
    json_bounds = [bound for key_value, bound in quantiles if key_value in hot_keys]
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"), ArrayType(sort_keys_df.schema)
    )
    strides = [1 << bit for bit in range(len(json_bounds).bit_length(), -1, -1)]

    def advance_search(index: Column, stride: Column) -> Column:
        return index + when(
            get(bounds, index + stride - 1) <= sort_key, stride
        ).otherwise(0)

    return col(key).isin(hot_keys), aggregate(lit(strides), lit(0), advance_search)
