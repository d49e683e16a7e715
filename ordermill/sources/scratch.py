"""Materialize intermediate results to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import ConfigurationError
from ordermill.sources.files import Folder, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_tracking_scopes: ContextVar[tuple[dict[str, DataFrame], ...]] = ContextVar(
    "tracking", default=()
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset, and then works in its warehouse.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/ordermill-{app_id}/{prefix}-{generate_unique_name()}"


def materialize(
    df: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate sizes for choosing later join strategies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression=compression)
    return _track_materialized(spark.read.schema(df.schema).parquet(path), path)


def materialize_bucketed(
    df: DataFrame, prefix: str, num_buckets: int, *keys: str
) -> DataFrame:
    """Materialize a DataFrame bucketed by `keys`, so joins and aggregations on them skip a shuffle.

    Spark reads bucketing metadata only from the catalog, so the table is registered just long
    enough to open it. It is external, so dropping it leaves the files in place.
    """
    spark = df.sparkSession
    table_name = f"ordermill_{generate_unique_name()}"
    path = new_scratch_path(spark, prefix)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    try:
        return _track_materialized(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def tidying() -> Iterator[Callable[..., None]]:
    """Yield a function that deletes this block's scratch data, except the DataFrames passed to it.

    Only folders created by this module inside the block are ever deleted.
    """
    tracked: dict[str, DataFrame] = {}

    def delete_except(*retained_dfs: DataFrame) -> None:
        for path in [path for path, df in tracked.items() if df not in retained_dfs]:
            Folder(tracked.pop(path).sparkSession, path).delete()

    token = _tracking_scopes.set((*_tracking_scopes.get(), tracked))
    try:
        yield delete_except
    finally:
        _tracking_scopes.reset(token)


def _track_materialized(df: DataFrame, path: str) -> DataFrame:
    for scope in _tracking_scopes.get():
        scope[path] = df
    return df
