"""Generate gap-free sequential ids without a single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ordermill.operators.skew import fits_broadcast
from ordermill.sources.scratch import materialize

# `monotonically_increasing_id` stores the position within a partition in its lower 33 bits.
POSITION_BITS = 33


def add_sequential_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive ids, ordered by `order_by` ascending with nulls last.

    Rows are range-partitioned and sorted. Each id is `start` plus the row's position in its
    partition plus the row counts of all preceding partitions. Only those counts, one per shuffle
    partition, are collected. The sorted rows are materialized once so that the sampled range
    boundaries stay the same across both reads and after executor loss. A table within the
    broadcast threshold uses a single partition.

    Ties are broken by input partition, so a large group of duplicates spans several partitions.
    The result is deterministic as long as only identical rows tie on `order_by`.
    """
    sort_exprs = [asc_nulls_last(column) for column in order_by]
    position = monotonically_increasing_id().bitwiseAND((1 << POSITION_BITS) - 1)
    if fits_broadcast(df):
        sorted_df = df.coalesce(1).sortWithinPartitions(*sort_exprs)
        return materialize(
            sorted_df.select((position + start).alias(id_column), "*"), "numbers"
        )
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*sort_exprs, "_origin")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            position.alias("_position")
        ),
        "ranges",
    )
    counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(n, 0) for n in range(max(counts, default=0))), initial=start
    )
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<bigint>"), "_range")
    return partitioned_df.select(
        (offset + col("_position")).alias(id_column), *df.columns
    )
