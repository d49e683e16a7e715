"""Incremental sinks whose write cost scales with the micro-batch size rather than the table size.

Late data is accepted with unbounded delay, so a watermark could never evict Spark-managed state.
The published tables are the only state instead, and each batch reads only the rows for its keys.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from ordermill.operators.joins import build_key_range_filter
from ordermill.sources.scratch import materialize
from ordermill.sources.store import StoredTable, TableStore

BATCH_COLUMN = "batch_id"

# Compaction fan-in: the number of similarly sized folders merged into one.
FOLD = 8


class RunningSums:
    """A stored table of running sums with one row per `key`, updated by each micro-batch.

    `schema_ddl` declares the key and sum columns, and `derived` columns are computed from those.
    Each batch writes only the rows it changes, versioned by `batch_id`.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema_ddl: str,
        key: Sequence[str],
        **derived: Column,
    ):
        self.store = store
        self.name = name
        self.key = list(key)
        self.derived = derived
        self.declared = StructType.fromDDL(schema_ddl)
        schema = self._completed(
            store.spark.createDataFrame([], self.declared), 0
        ).schema
        create_keyed_table(store, name, schema, key, BATCH_COLUMN)

    def plus(self, sums: DataFrame, batch_id: int) -> dict[str, StoredTable]:
        """Add a batch's per-key sums to the stored totals and return the staged table by name."""
        if self.store.stored[self.name].folders:
            sums = materialize(sums, self.name)
            combined = sums.unionByName(self._current(sums).select(*sums.columns))
            sum_exprs = [
                F.sum(name).alias(name) for name in sums.columns if name not in self.key
            ]
            sums = combined.groupBy(*self.key).agg(*sum_exprs)
        return stage_append(
            self.store, self.name, self._completed(sums, batch_id), batch_id
        )

    def rows(self) -> DataFrame:
        """Return the published rows without the batch ID column."""
        return self.store[self.name].drop(BATCH_COLUMN)

    def _current(self, sums: DataFrame) -> DataFrame:
        """Return the stored rows that match a batch's keys, including null keys.

        Spark applies the key filter before merging row versions.
        """
        leading_key = self.key[0]
        candidates = self.store[self.name].filter(
            build_key_range_filter(sums, leading_key) | isnull(leading_key)
        )
        batch_keys = sums.select(*[col(name).alias(f"_{name}") for name in self.key])
        return candidates.join(
            batch_keys, [col(k).eqNullSafe(col(f"_{k}")) for k in self.key], "semi"
        )

    def _completed(self, sums: DataFrame, batch_id: int) -> DataFrame:
        typed_sums = sums.select(
            *[col(field.name).cast(field.dataType) for field in self.declared]
        )
        return typed_sums.withColumns(
            self.derived | {BATCH_COLUMN: lit(batch_id).cast("long")}
        )


def create_keyed_table(
    store: TableStore,
    name: str,
    schema: StructType,
    key: Sequence[str],
    version_col: str,
) -> None:
    """Create an empty merge-on-read table (latest row per key) if it does not already exist."""
    if name not in store:
        store.commit(
            {name: StoredTable(schema.jsonValue(), [], list(key), version_col)}
        )


def stage_append(
    store: TableStore, name: str, rows: DataFrame, batch_id: int
) -> dict[str, StoredTable]:
    """Stage a batch's rows as an append and return `{name: updated table}`, ready to commit."""
    return {name: append_and_compact(store, name, store.stage(name, rows), batch_id)}


def append_and_compact(
    store: TableStore, name: str, staged: StoredTable, batch_id: int
) -> StoredTable:
    """Return the published table with a staged batch appended, applying tiered compaction.

    Every 8th batch compacts the last 8 folders into one, every 64th compacts 8 of those, and so on.
    Both the folder count and the write amplification grow logarithmically with the number of
    batches. Compaction also drops superseded rows.
    """
    table = store.stored[name].plus(staged)
    num_to_compact, tier_count = 1, batch_id + 1
    while tier_count % FOLD == 0:
        num_to_compact = num_to_compact + FOLD - 1
        tier_count = tier_count // FOLD
    if num_to_compact == 1:
        return table
    compacted = store.stage(
        name, store.read(replace(table, folders=table.folders[-num_to_compact:]))
    )
    return replace(table, folders=table.folders[:-num_to_compact] + compacted.folders)
