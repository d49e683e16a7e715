"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Callable, Iterable
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    count,
    explode,
    first,
    lit,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    when,
)

from ordermill.errors import AmbiguousMatchError
from ordermill.operators.skew import (
    get_bucket_count,
    fits_broadcast,
    hot_keys,
    is_null_hot,
    repartition_by_row_count,
    get_task_count,
)
from ordermill.sources.scratch import materialize_bucketed

JoinType = Literal["inner", "left", "semi", "anti"]

# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4


def skew_aware_join(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    how: JoinType = "inner",
    *,
    skew_from: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Return the same result as `df.join(parents, key, how)`, salting hot keys when needed.

    Uses a regular join, with all of Spark's optimisations, unless both sides exceed the broadcast
    threshold and a key is hot. Hot keys are sampled from `df`; if it is expensive to compute, pass
    a table with the same keys as `skew_from`. If `df` has a nearly unique column, pass it as
    `spread_by` to preserve predicate pushdown even when the join is salted.

    The task count scales with the sampled table, which bounds the data each task has to sort.
    """
    if fits_broadcast(parents) or fits_broadcast(df):
        return df.join(parents, key, how)
    skew_source = df if skew_from is None else skew_from
    if hot_keys(skew_source, key) or (
        how in ("left", "anti") and is_null_hot(skew_source, key)
    ):
        return _salted_join(df, parents, key, how, skew_source, spread_by)
    return df.join(repartition_by_row_count(parents, key, like=skew_source), key, how)


def _salted_join(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    how: JoinType,
    skew_source: DataFrame,
    spread_by: str | None,
) -> DataFrame:
    """Join with hot keys salted across all tasks and their parent rows replicated per salt.

    Null keys are also salted but need no replication. Without `spread_by`, the salt is derived from
    the input partition ID. This distributes even identical rows and, unlike a random salt, is
    stable across task retries, but it blocks predicate pushdown.
    """
    hot_values = hot_keys(skew_source, key)
    num_salts = SALTS_PER_TASK * get_task_count(skew_source)
    replicated = repartition_by_row_count(
        _replicate_hot_keys(parents, key, hot_values, num_salts),
        key,
        "_salt",
        like=skew_source,
    )
    return (
        _add_salt(df, key, hot_values, num_salts, spread_by)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


def _add_salt(
    df: DataFrame, key: str, hot_values: list, num_salts: int, spread_by: str | None
) -> DataFrame:
    needs_salt = col(key).isin(hot_values) | col(key).isNull()
    salt_source = F.hash(spread_by) if spread_by else spark_partition_id()
    return df.withColumn(
        "_salt", when(needs_salt, pmod(salt_source, lit(num_salts))).otherwise(0)
    )


def _replicate_hot_keys(
    parents: DataFrame, key: str, hot_values: list, num_salts: int
) -> DataFrame:
    max_salt = when(col(key).isin(hot_values), num_salts - 1).otherwise(0)
    return parents.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def prepare_repeated_join(
    df: DataFrame, key: str, spread_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function for skew-aware inner joins of a stored `df` to parent tables.

    A large `df` is salted and bucketed once, so each join shuffles only the parent table.
    """
    if fits_broadcast(df):
        return lambda parents: skew_aware_join(df, parents, key)
    hot_values = hot_keys(df, key)
    num_buckets = get_bucket_count(df)
    num_salts = SALTS_PER_TASK * num_buckets
    join_keys = [key, "_salt"]
    salted = _add_salt(
        df.filter(col(key).isNotNull()), key, hot_values, num_salts, spread_by
    )
    bucketed = materialize_bucketed(salted, "buckets", num_buckets, *join_keys)
    return lambda parents: bucketed.join(
        _replicate_hot_keys(parents, key, hot_values, num_salts), join_keys
    ).drop("_salt")


def skew_split_join(
    df: DataFrame, parents: DataFrame, key: str, how: JoinType
) -> DataFrame:
    """Use a broadcast join for hot keys and a shuffle join for the remaining keys.

    Both sides are scanned twice, so this outperforms salting when they are stored tables and hot
    keys account for many of the rows. Parent keys must be unique, which limits the broadcast to
    at most `MAX_HOT_KEYS` rows.
    """
    is_hot = col(key).isin(hot_keys(df, key)) | col(key).isNull()
    hot_parents = broadcast(parents.filter(is_hot & col(key).isNotNull()))
    broadcast_joined = df.filter(is_hot).join(hot_parents, key, how)
    shuffle_joined = df.filter(~is_hot).join(
        repartition_by_row_count(parents, key, like=df), key, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def prefilter_by_keys(parents: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large parent table by the join keys of a small `df` to reduce shuffle size.

    A key range filter enables file skipping, and a semi join filters the remaining rows if the
    keys can be broadcast. A parent table small enough to broadcast is returned unchanged.
    """
    if fits_broadcast(parents):
        return parents
    keys = df.select(key)
    in_range = parents.filter(build_key_range_filter(df, key))
    return in_range.join(keys, key, "semi") if fits_broadcast(keys) else in_range


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate from the min and max keys of `df`, using literals for pushdown."""
    bounds = df.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return col(key).between(
        *[lit(bound).cast(df.schema[key].dataType) for bound in bounds]
    )


def filter_groups_with_match(
    df: DataFrame, key: str, condition: Column, skew_from: DataFrame
) -> DataFrame:
    """Return all rows for each non-null key that has at least one row matching the condition.

    A window reuses the partitioning of an earlier join on the key. It would send all rows of a hot
    key to one task, so large skewed tables use a semi join instead.
    """
    df = df.filter(col(key).isNotNull())
    if fits_broadcast(skew_from) or not hot_keys(skew_from, key):
        has_match = bool_or(condition).over(Window.partitionBy(key))
        return df.withColumn("_holds", has_match).filter("_holds").drop("_holds")
    return skew_aware_join(
        df,
        df.filter(condition).select(key).distinct(),
        key,
        "semi",
        skew_from=skew_from,
    )


def with_lookup_value(
    df: DataFrame, column: str, lookup_df: DataFrame, key: str, value: str, name: str
) -> DataFrame:
    """Add column `name` with the lookup `value` whose `key` equals `column`, or null if unmatched.

    Lookup keys need not be checked for uniqueness first: a duplicate key fails the job as soon as
    a row references it, whereas a plain join would silently duplicate that row.
    """
    entries = lookup_df.groupBy(col(key).alias(column)).agg(
        first(value).alias("_value"), count("*").alias("_matches")
    )
    message = concat(
        lit(f"several lookup rows have {key} "), col(column).cast("string")
    )
    lookup_value = when(col("_matches") > 1, raise_error(message)).otherwise(
        col("_value")
    )
    return skew_aware_join(df, entries, column, "left").select(
        *df.columns, lookup_value.alias(name)
    )


def flag_matches(
    df: DataFrame,
    keys: DataFrame,
    key: str,
    flag: str,
    *,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in `keys`, which must be unique."""
    flagged_keys = keys.select(key, lit(True).alias(flag))
    joined = skew_aware_join(df, flagged_keys, key, "left", skew_from=skew_from)
    return joined.select(*df.columns, col(flag).isNotNull().alias(flag))


def with_child_count(
    parents: DataFrame, children: DataFrame, key: str, name: str
) -> DataFrame:
    """Add each parent's child count, aggregating before the join to avoid skew from hot keys."""
    counts = children.groupBy(key).agg(count("*").alias(name))
    return parents.join(counts, key, "left").fillna({name: 0})


def get_single_value(matches: DataFrame, column: str, description: str) -> Any:
    """Return the column value of the single matching row, or None if there is no match.

    The value is collected to the driver, so filters on it can be pushed down and multiple matches
    raise `AmbiguousMatchError` before the job writes anything.
    """
    values = [row[column] for row in matches.select(column).orderBy(column).take(2)]
    if len(values) > 1:
        raise AmbiguousMatchError(
            f"expected one {description}, but several match, "
            f"among them {column} {values[0]} and {values[1]}"
        )
    return values[0] if values else None


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name.

    Each union reanalyses its entire plan, so inputs are combined as a balanced tree, not a chain.
    """
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    midpoint = len(dfs) // 2
    return stack(dfs[:midpoint]).unionByName(stack(dfs[midpoint:]))
