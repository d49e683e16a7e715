"""Update, delete, insert and merge operations expressed as DataFrame transformations."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StructField

from ordermill.errors import SchemaError
from ordermill.operators.constraints import ForeignKey
from ordermill.operators.joins import skew_aware_join, with_lookup_value
from ordermill.operators.numbering import add_sequential_ids
from ordermill.operators.ranking import get_latest_per_key
from ordermill.sources import Tables


class UpdateResult(NamedTuple):
    """The full updated table and the new version of each matched row, whether or not it changed."""

    table: DataFrame
    returned: DataFrame


class MergeResult(NamedTuple):
    """The full merged table and the keys whose latest change was a delete."""

    table: DataFrame
    deleted_keys: DataFrame


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> UpdateResult:
    """Apply the assignments to rows where the condition is true, preserving column types.

    All expressions are evaluated against the original values. A value that cannot be cast to its
    column's type fails the job, whether or not ANSI mode is enabled.
    """
    require_columns(df, assignments)
    typed = {
        name: _cast_or_fail(value, df.schema[name])
        for name, value in assignments.items()
    }
    updates = {
        name: when(condition, new).otherwise(col(name)) for name, new in typed.items()
    }
    return UpdateResult(
        df.withColumns(updates), df.filter(condition).withColumns(typed)
    )


def update_from_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, key: str, value: str
) -> DataFrame:
    """Replace a column's values with their matches in a lookup table, preserving its type.

    Unmatched rows get null. A duplicate lookup key fails the job if any row references it.
    """
    require_columns(df, [column])
    joined = with_lookup_value(df, column, lookup_df, key, value, "_new")
    return joined.withColumn(column, col("_new").cast(df.schema[column].dataType)).drop(
        "_new"
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are retained."""
    return df.filter(~condition.eqNullSafe(True))


def delete_cascade(
    db: Tables, table: str, condition: Column, foreign_keys: Iterable[ForeignKey]
) -> dict[str, DataFrame]:
    """Delete matching rows, cascade along foreign keys and return the changed tables.

    Rows that were already orphaned are left unchanged. The foreign keys must not form a cycle.
    """
    foreign_keys = list(foreign_keys)
    changed = {table: delete_where(db[table], condition)}

    def cascade(deleted: DataFrame, path: tuple[str, ...]) -> None:
        for foreign_key in foreign_keys:
            if foreign_key.parent != path[-1]:
                continue
            if foreign_key.table in path:
                raise ValueError(
                    f"cannot cascade along {foreign_key.name}: it closes a cycle"
                )
            original = db[foreign_key.table]
            children = changed.get(foreign_key.table, original)
            keys = deleted.select(col(foreign_key.parent_key).alias(foreign_key.column))
            remaining_children, deleted_children = (
                skew_aware_join(
                    children, keys, foreign_key.column, how, skew_from=original
                )
                for how in ("anti", "semi")
            )
            changed[foreign_key.table] = remaining_children.select(*original.columns)
            cascade(deleted_children, (*path, foreign_key.table))

    cascade(db[table].filter(condition), (table,))
    return changed


def prepare_insert_rows(
    target: DataFrame, df: DataFrame, serial: str | None = None
) -> DataFrame:
    """Align new rows with the target table's schema, filling missing columns with null.

    The `serial` column, if given, gets sequential IDs starting after the target's maximum ID.
    """
    require_columns(target, df.columns)
    if serial:
        (max_id,) = target.agg(F.max(serial)).first()
        df = add_sequential_ids(df, serial, df.columns, start=(max_id or 0) + 1)
    provided = {name: col(name) for name in df.columns}
    return df.select(
        *[
            provided.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema
        ]
    )


def merge_change_log(
    target: DataFrame, log: DataFrame, key: str, version: str, deleted: str
) -> MergeResult:
    """Idempotently merge a change log of full rows, applying only the latest entry per key."""
    latest = get_latest_per_key(
        log.select(version, deleted, *target.columns), [key], version
    )
    unchanged = target.join(latest.select(key), key, "anti").select(*target.columns)
    upserts = latest.filter(~col(deleted)).select(*target.columns)
    return MergeResult(
        unchanged.unionByName(upserts), latest.filter(deleted).select(key)
    )


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Drop a column, raising if it is missing. Spark would silently ignore a misspelt name."""
    require_columns(df, [column])
    return df.drop(column)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column, keeping its position. The old name must exist and the new one must not."""
    require_columns(df, [old])
    if new in df.columns:
        raise SchemaError(f"column {new} already exists")
    return df.withColumnRenamed(old, new)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `SchemaError` if any of the columns is missing from the DataFrame."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise SchemaError(
            f"no column {', '.join(missing)} among {', '.join(df.columns)}"
        )


def _cast_or_fail(value: Column, field: StructField) -> Column:
    cast_value = value.try_cast(field.dataType)
    message_suffix = lit(f" does not fit {field.name} {field.dataType.simpleString()}")
    cast_error = raise_error(concat(value.cast("string"), message_suffix))
    return when(value.isNotNull() & cast_value.isNull(), cast_error).otherwise(
        cast_value
    )
