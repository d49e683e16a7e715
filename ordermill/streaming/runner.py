"""Read tables as streams and commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.errors import ConfigurationError
from ordermill.sources import Tables
from ordermill.sources.files import Folder
from ordermill.sources.footers import validate_file_schemas
from ordermill.sources.store import (
    StoredTable,
    TableStore,
    resolve_table,
    build_glob_pattern,
)

# Takes a micro-batch (keyed by table name) and its ID, stages it, and returns the tables to publish.
Sink = Callable[[Tables, int], Mapping[str, StoredTable]]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    With an `interval`, such as '1 minute', the query keeps polling for new files. Without one, it
    processes all available files and stops. `files_per_batch` limits the size of a micro-batch.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    name: str,
    feed: Tables,
    table_names: Sequence[str],
    store: TableStore,
    sink: Sink,
    pace: Pace,
) -> None:
    """Stream tables from a directory or stored database into a store, resuming from its checkpoint.

    Each micro-batch's files are validated against the declared schema before the sink is called.
    The batch ID is committed together with the output tables, which makes writes idempotent: a
    batch that Spark replays after a restart is skipped.

    For a stored database, a run reads the rows published at startup and leaves later appends for
    the next run. An overwritten table is rejected, because all its rows would be counted again.
    """
    checkpoint_dir = f"_checkpoints/{name}"
    last_batch_key = f"{name}.last_batch"
    folders_key = f"{name}.folders"
    if last_batch_key in store.notes and not store.folder.exists(checkpoint_dir):
        raise ConfigurationError(
            f"{store.folder.path} holds {name} but not its checkpoint"
        )
    inputs = {table_name: resolve_table(feed, table_name) for table_name in table_names}
    folders = sorted(folder for table in inputs.values() for folder in table.folders)
    if missing_folders := set(store.notes.get(folders_key, ())) - set(folders):
        raise ConfigurationError(
            f"{name} has read {min(missing_folders)}, which its input no longer holds"
        )
    if not folders:
        return

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get(last_batch_key, -1):
            return
        batch_df.persist()
        try:
            files = batch_df.select("_table", "_file").distinct().collect()
            batch_tables = {}
            for table_name, table in inputs.items():
                table_files = [
                    file for source_table, file in files if source_table == table_name
                ]
                validate_file_schemas(
                    store.spark, table_name, table_files, table.struct
                )
                batch_tables[table_name] = batch_df.filter(
                    col("_table") == table_name
                ).select(*table.struct.names)
            store.commit(
                sink(batch_tables, batch_id),
                **{last_batch_key: batch_id, folders_key: folders},
            )
        finally:
            batch_df.unpersist()

    streams = [
        _read_stream(store.spark, *item, pace)
        for item in inputs.items()
        if item[1].folders
    ]
    stream_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", store.folder.child(checkpoint_dir)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _read_stream(
    spark: SparkSession, table_name: str, table: StoredTable, pace: Pace
) -> DataFrame:
    """Read a table as a stream with its declared schema, adding `_table` and `_file` columns."""
    path = build_glob_pattern(table.folders)
    parent, _, basename = path.rpartition("/")
    # The file source requires a directory or a glob, so wrap a single file name in a glob pattern.
    if len(table.folders) == 1 and Folder(spark, parent).is_file(basename):
        path = f"{parent}/{{{basename}}}"
    # With the default `maxFileAge`, Spark skips files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": pace.files_per_batch, "maxFileAge": "36500d"}
    stream_df = spark.readStream.schema(table.struct).options(**options).parquet(path)
    return stream_df.withColumns(
        {"_table": lit(table_name), "_file": col("_metadata.file_path")}
    )
