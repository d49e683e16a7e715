"""Register stored tables, and views over them, in the Spark catalog."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.errors import ConfigurationError


class Database:
    """A catalog database in which one store, the `owner`, registers its tables.

    The tables are external, so dropping them never deletes data files. Each table's comment
    records the owner's path, and tables without that comment are never modified.
    """

    def __init__(self, spark: SparkSession, name: str, owner: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ConfigurationError(f"{name!r} is not a valid database name")
        self.spark = spark
        self.name = name
        self.owner = owner
        location = _quote_sql_string(f"{owner}/_database")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {location}")

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        return self.spark.table(self.qualified(name))

    def point(self, name: str, path: str, schema: StructType) -> None:
        """Create or update an external Parquet table at `path`. Views reflect it immediately."""
        table = self.qualified(name)
        kind = self._own_kind(name)
        if (
            kind == "TABLE"
            and self.table(name).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(path)}"
            )
            return
        if kind:
            self.spark.sql(f"DROP {kind} {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(self.owner)}"
        )

    def point_at_latest(
        self,
        name: str,
        path: str,
        schema: StructType,
        key_cols: Sequence[str],
        version_col: str,
    ) -> None:
        """Register all rows as `<name>_versions`, and a view `name` of the latest row per key."""
        self.point(f"{name}_versions", path, schema)
        if self._own_kind(name) == "TABLE":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {_quote_sql_string(self.owner)} AS "
            f"SELECT latest.* FROM (SELECT max_by(struct(*), `{version_col}`) AS latest "
            f"FROM {self.qualified(f'{name}_versions')} GROUP BY `{'`, `'.join(key_cols)}`)"
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. It is not materialized, so the query runs on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _own_kind(self, name: str) -> str | None:
        """Return "TABLE", "VIEW" or None if absent. Raise if this store does not own the entry."""
        if not self.spark.catalog.tableExists(self.qualified(name)):
            return None
        entry = self.spark.catalog.getTable(self.qualified(name))
        if entry.description != self.owner:
            message = (
                f"{self.qualified(name)} exists and does not belong to {self.owner}"
            )
            raise ConfigurationError(message)
        return "VIEW" if entry.tableType == "VIEW" else "TABLE"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
