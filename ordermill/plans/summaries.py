"""Audit metrics that jobs return for the tables they write."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from ordermill.operators.joins import stack
from ordermill.sources import Tables


def count_rows_by_table(*extra_table_names: str, **versions: Tables) -> DataFrame:
    """Return one row per `table_name` with its row count in each version, or 0 where it is absent.

    `extra_table_names` are included even if no version has them. All tables are counted in a
    single aggregation.
    """
    table_names = list(dict.fromkeys(chain(*versions.values(), extra_table_names)))
    tagged_dfs = [
        df.select(
            lit(table_names.index(table)).alias("table"),
            lit(version_index).alias("version"),
        )
        for version_index, tables in enumerate(versions.values())
        for table, df in tables.items()
    ]
    table_indexes = tagged_dfs[0].sparkSession.range(
        0, len(table_names), numPartitions=1
    )
    tagged_dfs.append(
        table_indexes.select(col("id").alias("table"), lit(-1).alias("version"))
    )
    count_exprs = [
        count_if(col("version") == i).alias(name) for i, name in enumerate(versions)
    ]
    counts = stack(tagged_dfs).groupBy("table").agg(*count_exprs)
    return counts.select(lit(table_names)[col("table")].alias("table_name"), *versions)


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Return each column's position, row count and null count, computed in a single scan."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("column_number"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    ]
    profile = df.agg(array(*column_stats).alias("entries"))
    return profile.select(lit(table).alias("table_name"), inline("entries"))
