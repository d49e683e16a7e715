"""Cell-by-cell comparison of two versions of a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """List what changed: `row_id`, `difference`, `old_value` and `new_value`, values as text.

    `difference` is the name of a column whose value differs, with nulls equal to each other, or
    'deleted' or 'inserted' for a row that only one version has. The key must not be null.
    """
    columns = [column for column in old.columns if column != key]
    paired = old.select(key, struct(*columns).alias("old")).join(
        new.select(key, struct(*columns).alias("new")), key, "full"
    )
    before = col("old")
    after = col("new")
    nothing = lit(None)
    changed_cells = [
        when(
            ~before[name].eqNullSafe(after[name]),
            _entry(name, before[name], after[name]),
        )
        for name in columns
    ]
    entries = (
        when(after.isNull(), array(_entry("deleted", nothing, nothing)))
        .when(before.isNull(), array(_entry("inserted", nothing, nothing)))
        .otherwise(array(*changed_cells))
    )
    return (
        paired.filter(~before.eqNullSafe(after))
        .select(col(key).alias("row_id"), explode(entries).alias("entry"))
        .filter(col("entry").isNotNull())
        .select("row_id", "entry.*")
    )


def _entry(difference: str, old_value: Column, new_value: Column) -> Column:
    return struct(
        lit(difference).alias("difference"),
        old_value.cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )
