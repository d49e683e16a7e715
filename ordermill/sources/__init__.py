"""Read tables with declared schemas, publish results and register them in the catalog."""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import SparkSession

from ordermill.sources.store import RELEASE_LOG, TableStore
from ordermill.sources.tables import SourceFolder, Tables

# Job input: a folder of `<table>.parquet` entries, the target of an upstream job, or a mapping
# of table names to DataFrames.
Source = str | PathLike | Tables

# A file-backed source, as required by views and streams.
StoredSource = str | PathLike | SourceFolder | TableStore

# Job output: a folder, an open store, or None for a new scratch folder.
Target = str | PathLike | TableStore | None


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve any supported source to a mapping of table names to DataFrames."""
    if isinstance(source, Mapping):
        return source
    tables = SourceFolder(spark, source)
    return TableStore(spark, source) if tables.folder.exists(RELEASE_LOG) else tables


def open_store(spark: SparkSession, target: Target) -> TableStore:
    """Resolve any supported target to a `TableStore`."""
    return target if isinstance(target, TableStore) else TableStore(spark, target)
