"""Select the top rows per group without shuffling a whole group to one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
)


def get_top_with_ties(
    df: DataFrame, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return all rows with their group's maximum non-null score. Null keys form a group."""
    max_scores_df = df.groupBy(*group_by).agg(F.max(score).alias(score))
    if not group_by:
        return df.filter(col(score) == max_scores_df.scalar())
    return _join_top_scores(df, max_scores_df, score, group_by)


def get_top_n_per_group(
    df: DataFrame, score: str, group_by: Sequence[str], n: int
) -> DataFrame:
    """Return the rows ranked in each group's top `n`, with their rank in `place`.

    Ties share a rank and leave gaps, as in SQL `RANK`. Only distinct scores are ranked, and Spark
    applies the limit within each task before the window shuffle, so neither a large group nor a
    large set of ties ends up in a single task.
    """
    rank_window = Window.partitionBy(*group_by).orderBy(desc(score))
    preceding_window = rank_window.rowsBetween(Window.unboundedPreceding, -1)
    top_scores_df = (
        df.groupBy(*group_by, score)
        .agg(count("*").alias("_tied"))
        .withColumn("_nth", row_number().over(rank_window))
        .filter(col("_nth") <= n)
        .withColumn(
            "place", coalesce(F.sum("_tied").over(preceding_window), lit(0)) + 1
        )
        .filter(col("place") <= n)
        .select(*group_by, score, col("place").cast("int"))
    )
    return _join_top_scores(df, top_scores_df, score, group_by)


def get_latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest version per key. Rows that tie must be exact duplicates."""
    payload = struct(*[column for column in df.columns if column not in keys])
    latest_df = df.groupBy(*keys).agg(max_by(payload, version).alias("_latest"))
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def _join_top_scores(
    df: DataFrame, top_scores_df: DataFrame, score: str, group_by: Sequence[str]
) -> DataFrame:
    """Inner-join rows to their group's top scores, using null-safe equality on the group keys."""
    aliases = {column: f"_winning_{column}" for column in (*group_by, score)}
    same_group = [col(column).eqNullSafe(col(aliases[column])) for column in group_by]
    same_score = col(score) == col(aliases[score])
    joined_df = df.join(
        top_scores_df.withColumnsRenamed(aliases), [*same_group, same_score]
    )
    return joined_df.drop(*aliases.values())
