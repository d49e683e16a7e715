"""Shared Spark helpers for corpus operators: document keys, staging and Arrow UDFs."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)

from ordermill.llm.arrays import BATCH_SIZE, iter_batch_slices
from ordermill.sources.scratch import materialize

Tool = TypeVar("Tool")

# Composite key used to identify and sort documents.
KEY_COLUMNS = ["_id", "_content"]
KEY_SCHEMA = "_id long, _content long"
# Sentinel value for null ids.
MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or directory at `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Compute `KEY_COLUMNS` and pack all columns into a `_row` struct to avoid name collisions."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("_id"),
        xxhash64(null_to_empty()).alias("_content"),
        F.struct("*").alias("_row"),
    )


def select_keyed_texts(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the key, sanitized `text` and given columns from the output of `pack_with_key`."""
    return rows.select(*KEY_COLUMNS, sanitize_utf8("_row.text").alias("text"), *columns)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the `_row` struct and add `results`, overwriting columns with the same name."""
    result_struct = F.struct(*[value.alias(name) for name, value in results.items()])
    return _flatten_structs(rows.select("_row", result_struct.alias("_result")))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    return _flatten_structs(
        rows.select(F.struct("*").alias("_row"), struct_col.alias("_result"))
    )


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    The staged copy survives executor loss, so upstream shuffle files are cleaned up immediately
    instead of accumulating until the job ends.
    """
    conf = rows.sparkSession.conf
    was_disabled = conf.get(_SHUFFLE_CLEANUP_CONF, "false") == "false"
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label, "zstd")
    finally:
        if was_disabled:
            conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_SIZE,
) -> Column:
    """Apply `func` as an Arrow UDF to sanitized, non-null text, about `batch_bytes` at a time."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts, batch_bytes):
                yield func(texts[batch_slice])
            del texts
        _release_memory()

    return process_batches(sanitize_utf8(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that lazily builds and caches a bounded-size model per Python worker.

    A worker retains a broadcast value for as long as its tasks use it. Storing the model in that
    value lets later tasks reuse both the model and its internal caches.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = cloudpickle.loads(broadcast.value["build"])()
        return broadcast.value["tool"]

    return get_or_create


def map_arrow_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size_column: str = "text",
) -> DataFrame:
    """Map `func` over non-empty Arrow batches, each with a few megabytes of `size_column` data."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch[size_column]):
                yield func(batch[batch_slice])
            del batch
        _release_memory()

    return rows.mapInArrow(process_batches, schema)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    An expression referenced inside a higher-order function's lambda is re-evaluated per element.
    """
    return transform(array(value), lambda x: func(x))[0]


def _release_memory() -> None:
    """Return freed memory to the OS so idle workers do not compete with the executor's heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten all struct columns. Duplicate names keep the first position and the last value."""
    columns = {
        name.lower(): df[struct.name][name].alias(name)
        for struct in df.schema
        for name in struct.dataType.names
    }
    return df.select(*columns.values())
