"""Declarative integrity rules and the jobs that find rows violating them.

As in SQL, a check fails only when its condition is false, and a null foreign key always passes.
"""

from abc import ABC, abstractmethod
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    to_json,
    when,
)

from ordermill.errors import IntegrityError
from ordermill.operators.joins import flag_matches, skew_aware_join, stack
from ordermill.operators.skew import (
    fits_broadcast,
    hot_keys,
    largest,
    aggregate_by_key,
    repartition_by_row_count,
    precompute_hot_keys,
)
from ordermill.sources import Tables

# Column added by `validate_rows`: the comma-separated names of the rules a row violates.
BROKEN_RULES = "broken_rules"


class RowRule(ABC):
    """A constraint evaluated independently for each row of a table."""

    table: str
    name: str

    @abstractmethod
    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""

    def violations(self, db: Tables) -> DataFrame:
        """Return the rows that violate the rule."""
        return db[self.table].filter(self.broken())


@dataclass(frozen=True)
class Check(RowRule):
    """A named check constraint written in Spark SQL."""

    table: str
    name: str
    condition: str

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return ~expr(self.condition)


@dataclass(frozen=True)
class OneOf(RowRule):
    """A constraint that restricts a column to a set of allowed values."""

    table: str
    name: str
    column: str
    values: tuple[str | int, ...]

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return col(self.column).isNotNull() & ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class MaxLength(RowRule):
    """A limit on the number of characters in a string column, ignoring trailing spaces."""

    table: str
    column: str
    limit: int

    @property
    def name(self) -> str:
        """The rule name used in reports."""
        return f"{self.column}_length"

    @property
    def length(self) -> str:
        """The Spark SQL length expression that is compared with the limit."""
        return f"char_length(rtrim({self.column}))"

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        return expr(self.length) > self.limit


@dataclass(frozen=True)
class PrimaryKey:
    """Non-null columns that together uniquely identify a row."""

    table: str
    columns: tuple[str, ...]
    name: str = "primary_key"

    def offending_keys(self, db: Tables) -> DataFrame:
        """Return each null or duplicate key with its `row_count` and `reason`."""
        has_null = array_contains(
            array(*[isnull(column) for column in self.columns]), True
        )
        reason = when(has_null, "null").when(col("row_count") > 1, "duplicate")
        counts = (
            db[self.table].groupBy(*self.columns).agg(F.count("*").alias("row_count"))
        )
        return counts.withColumn("reason", reason).dropna(subset="reason")

    def flag_offenders(
        self, df: DataFrame, table_df: DataFrame, flag: str
    ) -> DataFrame:
        """Add a boolean column marking rows whose key is null or duplicated in `table_df`."""
        key_json = to_json(
            array(*[col(column).cast("string") for column in self.columns])
        )
        invalid_keys = self.offending_keys({self.table: table_df}).select(
            key_json.alias("_key")
        )
        return flag_matches(
            df.withColumn("_key", key_json), invalid_keys, "_key", flag
        ).drop("_key")


@dataclass(frozen=True)
class ForeignKey:
    """A column that references a unique key of a parent table, which may be the same table."""

    table: str
    name: str
    column: str
    parent: str
    parent_key: str

    def parent_keys(self, db: Tables) -> DataFrame:
        """Return the parent table's keys, aliased to the foreign key column name."""
        return db[self.parent].select(col(self.parent_key).alias(self.column))

    def violations(self, db: Tables) -> DataFrame:
        """Return the rows that violate the rule."""
        children = db[self.table].filter(col(self.column).isNotNull())
        orphans = skew_aware_join(children, self.parent_keys(db), self.column, "anti")
        return orphans.select(*children.columns)

    def offending_keys(self, db: Tables) -> DataFrame:
        """Return each orphaned key with its `row_count`, aggregating before the join."""
        df = db[self.table]
        keys = self.parent_keys(db)
        column = self.column
        children = df.filter(col(column).isNotNull())
        count = F.count("*").alias("row_count")
        if fits_broadcast(keys):
            return children.groupBy(column).agg(count).join(keys, column, "anti")
        larger_df = largest(df, db[self.parent])
        if valid_hot_keys := self._harmless_hot_keys(db):
            non_hot_rows = children.filter(~col(column).isin(valid_hot_keys))
            counts = (
                repartition_by_row_count(non_hot_rows, column, like=larger_df)
                .groupBy(column)
                .agg(count)
            )
        else:
            counts = repartition_by_row_count(
                aggregate_by_key(children, column, count, like=df),
                column,
                like=larger_df,
            )
        return counts.join(
            repartition_by_row_count(keys, column, like=larger_df), column, "anti"
        )

    def _harmless_hot_keys(self, db: Tables) -> list:
        """Return the hot keys `aggregate_by_key` would scan separately, if all have a parent."""
        df, column = db[self.table], self.column
        needs_repartition = repartition_by_row_count(df, column, like=df) is not df
        hot_values = hot_keys(df, column) if needs_repartition else []
        if not hot_values:
            return []
        matched = (
            self.parent_keys(db)
            .filter(col(column).isin(hot_values))
            .distinct()
            .collect()
        )
        return hot_values if {key for (key,) in matched} == set(hot_values) else []


Rule = RowRule | PrimaryKey | ForeignKey


def not_null(table: str, column: str) -> Check:
    """Build a rule requiring a column to be non-null."""
    return Check(table, f"{column}_not_null", f"isnotnull({column})")


def not_empty(table: str, column: str, name: str | None = None) -> Check:
    """Build a rule requiring a non-empty string. Whitespace-only strings pass."""
    return Check(table, name or f"{column}_is_not_empty", f"{column} != ''")


def one_of(table: str, name: str, column: str, values: Iterable[str | int]) -> OneOf:
    """Build a rule restricting a column to the given values."""
    return OneOf(table, name, column, tuple(values))


def within(table: str, name: str, column: str, low: int, high: int) -> Check:
    """Build a rule requiring a value between `low` and `high`, inclusive."""
    return Check(table, name, f"{column} >= {low} AND {column} <= {high}")


def above(table: str, name: str, column: str, bound: int) -> Check:
    """Build a rule requiring a value strictly greater than `bound`."""
    return Check(table, name, f"{column} > {bound}")


def in_order(table: str, name: str, earlier: str, later: str) -> Check:
    """Build a rule requiring the `earlier` timestamp to be at or before the `later` one."""
    return Check(table, name, f"{earlier} <= {later}")


def by_table(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    """Group rules by table, preserving their order."""
    grouped: dict[str, list[Rule]] = {}
    for rule in rules:
        grouped.setdefault(rule.table, []).append(rule)
    return grouped


def sample_foreign_key_skew(
    df: DataFrame, rules: Iterable[Rule], parents: Tables
) -> None:
    """Precompute hot keys in one scan for all foreign keys with parents too large to broadcast."""
    foreign_keys = [rule for rule in rules if isinstance(rule, ForeignKey)]
    shuffle_keys = [
        fk.column for fk in foreign_keys if not fits_broadcast(fk.parent_keys(parents))
    ]
    precompute_hot_keys(df, *shuffle_keys)


def validate_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Tables,
    *,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add `broken_rules`, listing the violated rule names in rule order, or '' for a valid row."""
    skew_from = df if skew_from is None else skew_from
    sample_foreign_key_skew(skew_from, rules, parents)
    flagged, violation_names = df, []
    for index, rule in enumerate(rules):
        if isinstance(rule, ForeignKey):
            match_flag = f"_found_{index}"
            keys = rule.parent_keys(parents)
            flagged = flag_matches(
                flagged, keys, rule.column, match_flag, skew_from=skew_from
            )
            is_violated = col(rule.column).isNotNull() & ~col(match_flag)
        elif isinstance(rule, PrimaryKey):
            flagged = rule.flag_offenders(flagged, df, f"_offends_{index}")
            is_violated = col(f"_offends_{index}")
        else:
            is_violated = rule.broken()
        violation_names.append(when(is_violated, rule.name))
    return flagged.select(
        *df.columns, concat_ws(",", *violation_names).alias(BROKEN_RULES)
    )


def breaks_nothing() -> Column:
    """Return a predicate that is true for validated rows with no violations."""
    return col(BROKEN_RULES) == ""


def offending_rows(
    db: Tables, rules: Iterable[Rule], candidates: Tables | None = None
) -> dict[str, DataFrame]:
    """Return the invalid rows of each table that has rules, once each, with their `broken_rules`.

    If some rows are already known to be valid, pass each table's remaining rows in `candidates`.
    """
    candidates = db if candidates is None else candidates
    return {
        table: validate_rows(candidates[table], table_rules, db).filter(
            ~breaks_nothing()
        )
        for table, table_rules in by_table(rules).items()
    }


def get_affected_rules(rules: Iterable[Rule], tables: Container[str]) -> list[Rule]:
    """Return the rules that a change to the given tables could violate."""
    return [
        rule
        for rule in rules
        if rule.table in tables
        or (isinstance(rule, ForeignKey) and rule.parent in tables)
    ]


def count_violations(db: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Count the violating rows per rule, returning `table_name`, `rule` and `violations`.

    All row-level rules of a table share one scan, and all rules share one final aggregation.
    """
    rules, partial_counts = list(rules), []
    for table, row_rules in by_table(
        rule for rule in rules if isinstance(rule, RowRule)
    ).items():
        invalid_rows = db[table].filter(
            reduce(or_, [rule.broken() for rule in row_rules])
        )
        rule_indices = array(
            *[when(rule.broken(), rules.index(rule)) for rule in row_rules]
        )
        partial_counts.append(invalid_rows.select(explode(rule_indices), lit(1)))
    for rule_index, rule in enumerate(rules):
        if not isinstance(rule, RowRule):
            partial_counts.append(
                rule.offending_keys(db).select(lit(rule_index), "row_count")
            )
    all_rule_indices = partial_counts[0].sparkSession.range(
        0, len(rules), numPartitions=1
    )
    partial_counts.append(all_rule_indices.select("id", lit(0)))

    rule_index = col("number")
    return (
        stack(counts.toDF("number", "rows") for counts in partial_counts)
        .dropna()
        .groupBy("number")
        .agg(F.sum("rows").alias("violations"))
        .select(
            lit([rule.table for rule in rules])[rule_index].alias("table_name"),
            lit([rule.name for rule in rules])[rule_index].alias("rule"),
            "violations",
        )
    )


def require_valid(db: Tables, rules: Iterable[Rule]) -> None:
    """Raise `IntegrityError` listing all violated rules, if there are any."""
    violations = count_violations(db, rules).filter(col("violations") > 0).collect()
    if violations:
        details = sorted(
            f"{table}.{rule} ({count} rows)" for table, rule, count in violations
        )
        raise IntegrityError(f"the tables break their rules: {', '.join(details)}")
