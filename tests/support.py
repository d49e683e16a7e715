"""Helpers for building small test tables and comparing unordered results."""

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.sources.schemas import INPUT_SCHEMAS

CATEGORIES = [
    {"category_id": 1, "category_name": "Пицца"},
    {"category_id": 2, "category_name": "Десерты"},
    {"category_id": 3, "category_name": "Напитки"},
]


def product(product_id, price="100", category_id=1, **columns) -> dict:
    price = None if price is None else Decimal(price)
    defaults = {"product_name": f"product {product_id}", "hot": "0", "vegan": "0"}
    return (
        defaults
        | {"product_id": product_id, "price": price, "category_id": category_id}
        | columns
    )


def order(
    order_id, placed=None, due=None, delivered=None, state="END", **columns
) -> dict:
    timestamps = {"order_date": placed, "delivery_date": due, "exec_date": delivered}
    parsed = {
        name: text and datetime.fromisoformat(text) for name, text in timestamps.items()
    }
    return {"order_id": order_id, "order_state": state} | parsed | columns


def order_line(order_id, product_id, quantity=1) -> dict:
    return {"order_id": order_id, "product_id": product_id, "quantity": quantity}


def person(full_name="Имя Фамилия Отчество", **columns) -> dict:
    """Build a customer or employee row. All names and phone numbers in the tests are synthetic."""
    return dict(zip(("name", "last_name", "patronymic"), full_name.split())) | columns


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are empty."""
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted((row[column] for row in df.collect()), key=lambda v: (v is None, v))


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a source directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_first_aggregate_tasks(df: DataFrame, key: str) -> int:
    """Return the explicit partition count feeding the first aggregation on `key`, or 0 if none."""
    child_node = (
        physical_plan(df).rpartition(f"HashAggregate(keys=[{key}#")[2].splitlines()[1]
    )
    exchange_match = re.search(
        rf"Exchange hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM",
        child_node,
    )
    return int(exchange_match[1]) if exchange_match else 0
