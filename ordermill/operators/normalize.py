"""Normalize a column into separate child, link or lookup tables.

Surrogate ids start at 1 and follow natural key order, so they are deterministic across runs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.operators.changes import drop_column, rename_column, update_from_lookup
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.numbering import add_sequential_ids


class OneToMany(NamedTuple):
    """A parent table and the child table holding the extracted column."""

    owners: DataFrame
    children: DataFrame


class ManyToMany(NamedTuple):
    """A parent table, the extracted column's distinct values, and the link table between them."""

    owners: DataFrame
    values: DataFrame
    links: DataFrame


class ManyToOne(NamedTuple):
    """A table with a foreign key and the lookup table it references."""

    owners: DataFrame
    values: DataFrame


def normalize_to_child_table(
    df: DataFrame, key: str, column: str, child_id: str
) -> OneToMany:
    """Move a column to a child table with one row per parent row, including null values."""
    parent_df = drop_column(df, column)
    return OneToMany(
        parent_df, add_sequential_ids(df.select(column, key), child_id, [key])
    )


def normalize_to_link_table(
    df: DataFrame, key: str, column: str, *, value_id: str, link_id: str, owner_id: str
) -> ManyToMany:
    """Normalize a column into a table of distinct values and a link table.

    If the column contains nulls, the values table includes a null row that no link references.
    """
    parent_df = drop_column(df, column)
    values_df = add_sequential_ids(df.select(column).distinct(), value_id, [column])
    pairs_df = skew_aware_join(
        df.select(column, col(key).alias(owner_id)), values_df, column
    )
    links_df = add_sequential_ids(
        pairs_df.select(value_id, owner_id), link_id, [owner_id]
    )
    return ManyToMany(parent_df, values_df, links_df)


def normalize_to_lookup_table(
    df: DataFrame,
    column: str,
    *,
    value_id: str,
    value_name: str,
    id_type: str | None = None
) -> ManyToOne:
    """Move a column's non-null values to a lookup table and replace them with foreign keys.

    The foreign key column keeps the original column's type unless `id_type` is given.
    """
    renamed_df = rename_column(df, column, value_id)
    values_df = df.select(col(column).alias(value_name)).dropna().distinct()
    lookup_df = add_sequential_ids(values_df, value_id, [value_name])
    result_df = update_from_lookup(
        renamed_df, value_id, lookup_df, key=value_name, value=value_id
    )
    if id_type:
        result_df = result_df.withColumn(value_id, col(value_id).cast(id_type))
    return ManyToOne(result_df, lookup_df)
