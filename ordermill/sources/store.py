"""A Parquet table store with atomic commits.

Nothing is overwritten or deleted. Rows are staged in new folders, `<table>/<unique name>`, and
become visible once a release manifest, `_releases/<number>.json`, references them. A job that fails
before committing leaves the previous release intact, and a rerun does not duplicate rows.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from os import PathLike
from os.path import commonprefix
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import StructType

from ordermill.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from ordermill.operators.ranking import get_latest_per_key
from ordermill.session import run_concurrently
from ordermill.sources.catalog import Database
from ordermill.sources.files import Folder, is_uri, generate_unique_name
from ordermill.sources.scratch import new_scratch_path
from ordermill.sources.tables import SourceFolder, Tables

RELEASE_LOG = "_releases"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a stored table. Folders are relative to the store; external ones are URIs.

    If the table has a `key`, the same key may appear in several folders; the row with the highest
    value in the `version` column is current. `rows` is the row count, if recorded at write time.
    """

    schema: dict
    folders: list[str]
    key: list[str] = field(default_factory=list)
    version: str | None = None
    rows: int | None = None

    @property
    def struct(self) -> StructType:
        """The schema as a Spark `StructType`."""
        return StructType.fromJson(self.schema)

    def plus(self, other: "StoredTable") -> "StoredTable":
        """Return a copy of this table with the folders of `other` appended."""
        return replace(self, folders=self.folders + other.folders, rows=None)

    def appended_to(self, base: "StoredTable") -> "StoredTable | None":
        """Return the data appended since `base`, or None if the change is not append-only."""
        offset = len(base.folders)
        extends_base = (
            self.schema == base.schema and self.folders[:offset] == base.folders
        )
        if self.key or base.key or not extends_base:
            return None
        return StoredTable(self.schema, self.folders[offset:])


class TableStore(Tables):
    """The published tables under one folder, as of the latest release when the store was opened.

    A store supports one writer at a time. `notes` tracks that writer's progress and is committed
    atomically with the tables. `root` defaults to a new folder under `spark.checkpoint.dir`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike | None = None,
        log: str = RELEASE_LOG,
    ):
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark, "tables"))
        self._log = log
        self._lock = Lock()
        self.release = self._newest_release()
        self.stored, self.notes = (
            self._read_release(self.release) if self.release else ({}, {})
        )
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.stored:
            raise MissingTableError(f"{self.folder.path} has no table {name}")
        with self._lock:
            if name not in self._opened:
                self._opened[name] = self.read(self.stored[name])
            return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def read(self, table: StoredTable) -> DataFrame:
        """Read a staged or published table using the schema it was written with."""
        paths = [self.folder.child(folder) for folder in table.folders]
        df = self.spark.read.schema(table.struct).parquet(*paths)
        if table.key and len(paths) > 1:
            return get_latest_per_key(df, table.key, table.version)
        return df

    def size(self, name: str) -> int:
        """Return a published table's row count, using the count from its write if available."""
        row_count = self.stored[name].rows
        return self[name].count() if row_count is None else row_count

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Write a DataFrame to a new folder that is invisible to readers until committed."""
        folder = f"{name}/{generate_unique_name()}"
        metrics = Observation()
        observed_df = df.observe(metrics, count("*").alias("rows"))
        observed_df.write.parquet(
            self.folder.child(folder), partitionBy=list(partition_by) or None
        )
        return StoredTable(df.schema.jsonValue(), [folder], rows=metrics.get["rows"])

    def stage_all(self, tables: Tables) -> dict[str, StoredTable]:
        """Stage multiple tables concurrently."""
        staged = run_concurrently(
            self.spark, lambda name: self.stage(name, tables[name]), tables
        )
        return dict(zip(tables, staged))

    def stage_split(
        self, name: str, df: DataFrame, condition: Column, matched_cols: Sequence[str]
    ) -> tuple[StoredTable, StoredTable]:
        """Stage rows matching `condition` and the remaining rows as two tables in a single pass."""
        flagged_df = df.withColumn("kept", condition.eqNullSafe(True))
        metrics = Observation()
        observed_df = flagged_df.observe(metrics, count_if("kept").alias("kept"))
        staged = self.stage(name, observed_df, partition_by=["kept"])
        (folder,), matched_count = staged.folders, metrics.get["kept"]

        def partition_to_table(
            schema: StructType, path: str, row_count: int
        ) -> StoredTable:
            folders = [path] if self.folder.exists(path) else []
            return StoredTable(schema.jsonValue(), folders, rows=row_count)

        return (
            partition_to_table(
                df.select(*matched_cols).schema, f"{folder}/kept=true", matched_count
            ),
            partition_to_table(
                df.schema, f"{folder}/kept=false", staged.rows - matched_count
            ),
        )

    def commit(self, staged: Mapping[str, StoredTable], **notes) -> None:
        """Atomically publish staged tables and notes, leaving other tables unchanged."""
        with self._lock:
            stored, notes = self.stored | dict(staged), self.notes | notes
            manifest = {
                "tables": {name: asdict(t) for name, t in stored.items()},
                "notes": notes,
            }
            release = self.release + 1
            if not self.folder.create_text(
                self._release_file(release), json.dumps(manifest)
            ):
                raise ConcurrentWriteError(
                    f"{self.folder.path} changed after it was opened"
                )
            self.release, self.stored, self.notes = release, stored, notes
            self._opened = {
                name: df for name, df in self._opened.items() if name not in staged
            }
            registered_tables = [
                name for name in staged if name in notes.get("named_tables", ())
            ]
            if registered_tables:
                self._point(notes["database"], registered_tables)

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables with the given schemas, skipping any that already exist."""
        missing = [name for name in schemas if name not in self]
        if missing:
            self.commit(
                {name: StoredTable(schemas[name].jsonValue(), []) for name in missing}
            )

    def publish(self, tables: Tables, **notes) -> "TableStore":
        """Stage and commit the tables, atomically replacing their previous versions."""
        self.commit(self.stage_all(tables), **notes)
        return self

    def borrow(self, source: Tables, tables: Iterable[str]) -> None:
        """Publish shallow clones that share the source's files until modified (copy-on-write)."""
        if isinstance(source, TableStore) and source.folder.path == self.folder.path:
            return
        self.commit({name: resolve_table(source, name) for name in tables})

    def name_tables(
        self, tables: Iterable[str], database: str | None = None
    ) -> Database:
        """Register tables in the Spark catalog. Later commits keep the entries up to date.

        `database` defaults to the one used previously, or to a name derived from the store's path.
        """
        digest = hashlib.sha256(self.folder.path.encode()).hexdigest()[:12]
        database = database or self.notes.get("database") or f"ordermill_{digest}"
        registered_tables = sorted({*tables, *self.notes.get("named_tables", ())})
        catalog = self._point(database, registered_tables)
        self.commit({}, database=database, named_tables=registered_tables)
        return catalog

    def superseded_folders(self) -> list[str]:
        """List folders referenced only by earlier releases, which the store's owner may expire."""
        old_folders = set()
        for release in range(1, self.release):
            tables, _ = self._read_release(release)
            old_folders.update(*[table.folders for table in tables.values()])
        unreferenced = old_folders.difference(
            *[table.folders for table in self.stored.values()]
        )
        return sorted(
            self.folder.child(folder) for folder in unreferenced if not is_uri(folder)
        )

    def _point(self, database: str, tables: Iterable[str]) -> Database:
        catalog = Database(self.spark, database, owner=self.folder.path)
        for name in tables:
            table = self.stored[name]
            path = build_glob_pattern(
                map(
                    self.folder.child,
                    table.folders or [f"{name}/{generate_unique_name()}"],
                )
            )
            if table.key:
                catalog.point_at_latest(
                    name, path, table.struct, table.key, table.version
                )
            else:
                catalog.point(name, path, table.struct)
        return catalog

    def _release_file(self, release: int) -> str:
        return f"{self._log}/{release:010d}.json"

    def _read_release(self, release: int) -> tuple[dict[str, StoredTable], dict]:
        manifest = json.loads(self.folder.read_text(self._release_file(release)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return tables, manifest["notes"]

    def _newest_release(self) -> int:
        """Find the latest release. Numbers are consecutive, so galloping search avoids listing."""
        latest, stride = 0, 1
        while stride:
            if self.folder.exists(self._release_file(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def resolve_table(source: Tables, name: str) -> StoredTable:
    """Return metadata for a table in a source folder or store, with fully qualified paths."""
    if isinstance(source, SourceFolder):
        return StoredTable(source[name].schema.jsonValue(), [source.path(name)])
    if not isinstance(source, TableStore):
        raise ConfigurationError(f"{name} has to lie in a folder for this job")
    if name not in source:
        raise MissingTableError(f"{source.folder.path} has no table {name}")
    table = source.stored[name]
    return replace(
        table, folders=[source.folder.child(folder) for folder in table.folders]
    )


def build_glob_pattern(paths: Iterable[str]) -> str:
    """Build a glob pattern matching the given paths, which must be on the same file system."""
    paths = list(paths)
    if len(paths) == 1:
        return paths[0]
    parent = commonprefix(paths).rpartition("/")[0]
    return parent + "/{" + ",".join(path[len(parent) + 1 :] for path in paths) + "}"
