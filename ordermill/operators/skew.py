"""Detect hot keys and size partitions to avoid overloading individual tasks.

Sampling only affects partitioning. Every row is still processed, and results never depend on
which rows are sampled.
"""

from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, grouping, when

SAMPLE_SEED = 7
SAMPLED_ROWS_PER_TASK = 200
MAX_HOT_KEYS = 1000
ROWS_PER_TASK = 500_000
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

_row_count_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def row_count(rows: DataFrame) -> int:
    """Return the row count, cached per DataFrame for reuse across joins."""
    if rows not in _row_count_cache:
        _row_count_cache[rows] = rows.count()
    return _row_count_cache[rows]


def record_statistics(
    rows: DataFrame, count: int | None, parent_df: DataFrame | None = None
) -> None:
    """Cache known statistics for a DataFrame to avoid rescanning it.

    `count` is the row count, if known from a write. If `rows` is a subset of `parent_df`, it
    inherits the parent's cached hot keys, since no other key can have gained rows.
    """
    if count is not None:
        _row_count_cache[rows] = count
    if parent_df is not None:
        _hot_key_cache[rows] = _hot_key_cache.get(parent_df, {}) | _hot_key_cache.get(
            rows, {}
        )


def get_task_count(rows: DataFrame) -> int:
    """Return the shuffle task count: Spark's setting, or more if `ROWS_PER_TASK` requires it."""
    return max(
        get_shuffle_partitions(rows.sparkSession), ceil(row_count(rows) / ROWS_PER_TASK)
    )


def get_bucket_count(rows: DataFrame) -> int:
    """Return a bucket count that uses every core and limits buckets to about `ROWS_PER_TASK`."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(max(num_cores, ceil(row_count(rows) / ROWS_PER_TASK)), MAX_BUCKETS)


def repartition_by_row_count(rows: DataFrame, *keys: str, like: DataFrame) -> DataFrame:
    """Repartition by `keys`, with one partition per `ROWS_PER_TASK` rows of `like`.

    AQE coalesces shuffle partitions by compressed size, which can leave one task sorting or hashing
    millions of narrow rows. Spark preserves an explicit partition count and repartitions the other
    side of a join to match. The input is returned unchanged if default parallelism is sufficient.
    """
    if fits_broadcast(like):
        return rows
    spark = rows.sparkSession
    num_tasks = ceil(row_count(like) / ROWS_PER_TASK)
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return rows
    # Add one if the count equals Spark's shuffle partition setting. Otherwise, the repartition
    # would be optimized away after an aggregation on the same keys.
    return rows.repartition(
        num_tasks + (num_tasks == get_shuffle_partitions(spark)), *keys
    )


def largest(*tables: DataFrame) -> DataFrame:
    """Return the table with the most rows. Broadcastable tables rank as empty to skip a count."""
    return max(tables, key=lambda rows: 0 if fits_broadcast(rows) else row_count(rows))


def aggregate_by_key(
    rows: DataFrame, key: str, *agg_exprs: Column, like: DataFrame
) -> DataFrame:
    """Group by `key` and apply `agg_exprs`, returning one row per key, including null.

    Map-side aggregation keeps an entry for every key in an input partition, which can mean tens of
    millions. To avoid this, rows are first repartitioned based on the size of `like`, a table with
    the same keys. Only its few hot keys are still partially aggregated before the shuffle.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(key).agg(*agg_exprs) if agg_exprs else df.select(key).distinct()
        )

    repartitioned_df = repartition_by_row_count(rows, key, like=like)
    if repartitioned_df is rows or not _get_hot_keys(like, key):
        return aggregate(repartitioned_df)
    is_hot = col(key).isin(hot_keys(like, key)) | col(key).isNull()
    non_hot_df = repartition_by_row_count(rows.filter(~is_hot), key, like=like)
    return aggregate(rows.filter(is_hot)).unionByName(aggregate(non_hot_df))


def sample_of(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return a uniform sample of about `size` rows and its expected row count."""
    total_rows = row_count(rows)
    if total_rows <= size:
        return rows, total_rows
    return rows.sample(size / total_rows, SAMPLE_SEED), size


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null keys that would each fill over half of an average shuffle partition.

    Results are cached per DataFrame and key column. Keys outside the top `MAX_HOT_KEYS` each
    account for under 0.1% of the rows and are left to Spark's adaptive skew join.
    """
    return [value for value in _get_hot_keys(rows, key) if value is not None]


def is_null_hot(rows: DataFrame, key: str) -> bool:
    """Return whether null is frequent enough to be a hot key."""
    return None in _get_hot_keys(rows, key)


def precompute_hot_keys(rows: DataFrame, *columns: str) -> None:
    """Find the hot keys of several columns in one scan and cache them for later joins."""
    cache = _hot_key_cache.setdefault(rows, {})
    keys = [key for key in dict.fromkeys(columns) if key not in cache]
    if len(keys) < 2 or fits_broadcast(rows):
        return
    num_tasks = get_task_count(rows)
    sample_df, sample_size = sample_of(rows, num_tasks * SAMPLED_ROWS_PER_TASK)
    grouping_column = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    counts_df = sample_df.groupingSets([[key] for key in keys], *keys).agg(
        grouping_column.alias("_column"), F.count("*").alias("_rows")
    )
    hot_keys_df = counts_df.filter(col("_rows") > max(1, sample_size / num_tasks / 2))
    top_rows = hot_keys_df.orderBy(desc("_rows"), *keys).take(MAX_HOT_KEYS * len(keys))
    for key in keys:
        cache[key] = [row[key] for row in top_rows if row["_column"] == key][
            :MAX_HOT_KEYS
        ]


def _get_hot_keys(rows: DataFrame, key: str) -> list:
    cache = _hot_key_cache.setdefault(rows, {})
    if key not in cache:
        cache[key] = _sample_hot_keys(rows, key)
    return cache[key]


def _sample_hot_keys(rows: DataFrame, key: str) -> list:
    num_tasks = get_task_count(rows)
    sample_df, sample_size = sample_of(rows, num_tasks * SAMPLED_ROWS_PER_TASK)
    counts_df = sample_df.groupBy(key).agg(F.count("*").alias("_rows"))
    hot_keys_df = counts_df.filter(col("_rows") > max(1, sample_size / num_tasks / 2))
    return [
        row[key] for row in hot_keys_df.orderBy(desc("_rows"), key).take(MAX_HOT_KEYS)
    ]
