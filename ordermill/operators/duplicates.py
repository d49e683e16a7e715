"""Deduplication of records that were inserted again under a different key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, sha2, to_json, unhex

from ordermill.operators.joins import skew_aware_join
from ordermill.sources.scratch import materialize


def find_duplicates(df: DataFrame, key: str, match_columns: Sequence[str]) -> DataFrame:
    """Return the key of each duplicate row, with the smallest key in its group as `first_id`.

    Rows are duplicates if all `match_columns` are equal, including nulls. Only a SHA-256 digest of
    those columns is shuffled, and each group is aggregated to its first key, not joined pairwise.
    """
    content = to_json(array(*[col(column).cast("string") for column in match_columns]))
    digest = unhex(sha2(content, 256)).alias("_digest")
    digests = materialize(df.select(key, digest), "digests")
    first_ids = (
        digests.groupBy("_digest")
        .agg(F.min(key).alias("first_id"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    duplicates = skew_aware_join(digests, first_ids, "_digest").filter(
        col(key) != col("first_id")
    )
    return duplicates.select(key, "first_id")


def remap_foreign_keys(
    children: DataFrame, column: str, duplicates: DataFrame
) -> DataFrame:
    """Remap foreign keys that reference duplicate rows to the corresponding original rows."""
    joined = skew_aware_join(
        children, duplicates.toDF(column, "_first"), column, "left"
    )
    return joined.withColumn(column, coalesce("_first", column)).select(
        *children.columns
    )
