"""Load and validate a job's input tables."""

from collections import ChainMap
from collections.abc import Iterator, Mapping
from os import PathLike
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.errors import MissingTableError
from ordermill.sources.files import Folder
from ordermill.sources.footers import validate_file_schemas
from ordermill.sources.schemas import INPUT_SCHEMAS, validate_schema

Tables = Mapping[str, DataFrame]


def get_entry_name(table: str) -> str:
    """Return the name of a table's file or folder within a source folder."""
    return f"{table}.parquet"


class SourceFolder(Tables):
    """The input tables in a folder. Tables are loaded lazily, so unused ones may be absent.

    Each table is read with its declared schema. Every file is validated against that schema first,
    since Spark would read a missing column as null. An empty folder is read as an empty table.
    """

    # (mtime, size) of validated single-file tables. For folders, these do not track changes.
    _checked: ClassVar[dict[str, tuple[int, int]]] = {}

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in INPUT_SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)

    def path(self, table: str) -> str:
        """Return the table's full path."""
        return self.folder.child(get_entry_name(table))

    def _open(self, table: str) -> DataFrame:
        if table not in INPUT_SCHEMAS or not self.folder.exists(get_entry_name(table)):
            raise MissingTableError(f"{self.folder.path} has no table {table}")
        path = self.path(table)
        entry = get_entry_name(table)
        schema = INPUT_SCHEMAS[table]
        df = self.spark.read.schema(schema).parquet(path)
        if not self.folder.is_file(entry):
            validate_file_schemas(self.spark, table, df.inputFiles(), schema)
        elif self._checked.get(path) != (version := self.folder.version(entry)):
            validate_schema(table, self.spark.read.parquet(path).schema, schema)
            self._checked[path] = version
        return df


def conform_to_schemas(
    db: Tables, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Select only the declared tables and columns, raising `SchemaError` on a mismatch."""
    tables = {name: db[name] for name in schemas}
    for name, df in tables.items():
        validate_schema(name, df.schema, schemas[name])
    return {name: df.select(*schemas[name].names) for name, df in tables.items()}


def overlay_tables(db: Tables, overrides: Tables) -> Tables:
    """Return a view of `db` with tables added or replaced by `overrides`."""
    return ChainMap(dict(overrides), db)
