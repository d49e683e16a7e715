"""Validated writes that commit only if all integrity rules pass."""

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame

from ordermill.errors import IntegrityError
from ordermill.operators.constraints import (
    ForeignKey,
    RowRule,
    Rule,
    by_table,
    get_affected_rules,
    offending_rows,
)
from ordermill.operators.skew import (
    largest,
    record_statistics,
    repartition_by_row_count,
)
from ordermill.sources import Tables
from ordermill.sources.store import StoredTable, TableStore
from ordermill.sources.tables import overlay_tables

REFUSAL_LOG = "_refusals"


def try_write(
    store: TableStore,
    rules: Sequence[Rule],
    name: str,
    staged: Mapping[str, StoredTable],
    base_tables: Tables | None = None,
    *,
    was_valid: bool = False,
    shrunk: Container[str] = (),
    **notes,
) -> int:
    """Commit the staged tables together if they are valid, and return the invalid row count.

    Validation reads the staged files, so it checks exactly what readers would see. It covers the
    rules affected by the staged tables and reads other tables from the store or `base_tables`.
    A rejected write leaves the store's release unchanged and quarantines the invalid rows; see
    `get_quarantine_store`.

    With `was_valid`, the caller guarantees that the store contains all tables and that they
    currently satisfy the rules. Validation then finds the same invalid rows without rechecking
    unaffected data. `shrunk` names the staged tables whose only changes are deletes.
    """
    changed = {table: store.read(stored) for table, stored in staged.items()}
    for table, df in changed.items():
        record_statistics(
            df, staged[table].rows, store[table] if table in shrunk else None
        )
    after = overlay_tables(store if base_tables is None else base_tables, changed)
    rules, candidates = get_affected_rules(rules, staged), after
    if was_valid:
        rules = [
            r
            for r in rules
            if not (r.table in shrunk and _is_parent_unchanged(r, staged))
        ]
        candidates = {
            table: _get_rows_to_validate(table, table_rules, store, staged, after)
            for table, table_rules in by_table(rules).items()
        }
    invalid_rows = offending_rows(after, rules, candidates)
    report = store.stage_all(
        {f"{name}_{table}": df for table, df in invalid_rows.items()}
    )
    invalid_count = sum(table.rows for table in report.values())
    if invalid_count:
        get_quarantine_store(store).commit(report)
    else:
        store.commit(staged, **notes)
        for table, df in changed.items():
            record_statistics(store[table], staged[table].rows, df)
    return invalid_count


def write_or_fail(
    store: TableStore,
    rules: Sequence[Rule],
    name: str,
    staged: Mapping[str, StoredTable],
    base_tables: Tables | None = None,
    **notes,
) -> None:
    """Call `try_write` and raise `IntegrityError` if the write is rejected."""
    if invalid_count := try_write(store, rules, name, staged, base_tables, **notes):
        location = f"the tables {name}_* among the refusals of {store.folder.path}"
        raise IntegrityError(
            f"{name} was refused: {invalid_count} rows break a rule; see {location}"
        )


def get_quarantine_store(store: TableStore) -> TableStore:
    """Return the store of `<write>_<table>` tables holding invalid rows and their `broken_rules`."""
    return TableStore(store.spark, store.folder.path, log=REFUSAL_LOG)


def _get_rows_to_validate(
    table: str,
    rules: Sequence[Rule],
    store: TableStore,
    staged: Mapping[str, StoredTable],
    after: Tables,
) -> DataFrame:
    """Return the table's rows that could violate the rules after a write to a valid store."""
    df = after[table]
    if table not in staged:
        # Only its foreign keys are affected, and they stay valid unless a parent key was removed.
        return (
            df
            if any(_has_removed_parent_keys(rule, store, after) for rule in rules)
            else df.limit(0)
        )
    appended = (
        staged[table].appended_to(store.stored[table]) if table in store else None
    )
    old_rows_valid = all(
        isinstance(r, RowRule) or _is_parent_unchanged(r, staged) for r in rules
    )
    return store.read(appended) if appended and old_rows_valid else df


def _is_parent_unchanged(rule: Rule, staged: Container[str]) -> bool:
    """Return whether the rule is a foreign key whose parent table the write does not modify."""
    return isinstance(rule, ForeignKey) and rule.parent not in staged


def _has_removed_parent_keys(
    foreign_key: ForeignKey, before: Tables, after: Tables
) -> bool:
    """Return whether any key was removed from the foreign key's parent table."""
    larger_df = largest(before[foreign_key.parent], after[foreign_key.parent])
    remaining = repartition_by_row_count(
        foreign_key.parent_keys(after), foreign_key.column, like=larger_df
    )
    return (
        not foreign_key.parent_keys(before)
        .join(remaining, foreign_key.column, "anti")
        .isEmpty()
    )
