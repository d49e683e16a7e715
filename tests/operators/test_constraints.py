"""Tests for violation detection and null handling in each constraint type."""

import pytest

from ordermill.errors import IntegrityError
from ordermill.operators.constraints import (
    ForeignKey,
    MaxLength,
    PrimaryKey,
    above,
    count_violations,
    in_order,
    validate_rows,
    not_empty,
    not_null,
    one_of,
    require_valid,
    within,
)
from tests.support import to_multiset


@pytest.mark.parametrize(
    "rule, kind, passing, failing",
    [
        (not_null("t", "x"), "string", [""], [None]),
        (not_empty("t", "x"), "string", [None, " "], [""]),
        (
            one_of("t", "r", "x", ["0", "it's"]),
            "string",
            [None, "0", "it's"],
            ["", "0 ", "2"],
        ),
        (within("t", "r", "x", 1, 100), "int", [None, 1, 100], [0, 101, 101]),
        (above("t", "r", "x", 0), "int", [None, 1], [0, -1]),
        (in_order("t", "r", "5", "x"), "int", [None, 5, 6], [4]),
        (
            MaxLength("t", "x", 2),
            "string",
            [None, "яя   ", "🙂🙂"],
            ["яяя", " яя", "яя\t"],
        ),
    ],
)
def test_row_level_rules(spark, rule, kind, passing, failing):
    df = spark.createDataFrame([(value,) for value in passing + failing], f"x {kind}")
    assert to_multiset(rule.violations({"t": df})) == to_multiset(
        (value,) for value in failing
    )


@pytest.fixture
def staff(spark):
    rows = [(1, None, 5), (2, 2, 5), (3, 9, 0), (4, 9, 5), (5, 3, 0)]
    return {"staff": spark.createDataFrame(rows, "id int, boss int, pay int")}


MANAGER_FOREIGN_KEY = ForeignKey("staff", "has_boss", "boss", "staff", "id")
POSITIVE_PAY_CHECK = above("staff", "is_paid", "pay", 0)


def test_foreign_key_allows_nulls_and_self_references(staff):
    assert to_multiset(MANAGER_FOREIGN_KEY.violations(staff)) == to_multiset(
        [(3, 9, 0), (4, 9, 5)]
    )
    assert to_multiset(MANAGER_FOREIGN_KEY.offending_keys(staff)) == to_multiset(
        [(9, 2)]
    )


def test_primary_key_rejects_duplicates_and_nulls(staff):
    invalid_keys_df = PrimaryKey("staff", ("boss",)).offending_keys(staff)
    assert to_multiset(invalid_keys_df) == to_multiset(
        [(None, 1, "null"), (9, 2, "duplicate")]
    )


def test_validate_rows_lists_all_violated_rules_per_row(staff):
    validated_df = validate_rows(
        staff["staff"], [MANAGER_FOREIGN_KEY, POSITIVE_PAY_CHECK], staff
    ).select("id", "broken_rules")
    assert to_multiset(validated_df) == to_multiset(
        enumerate(["", "", "has_boss,is_paid", "has_boss", "is_paid"], 1)
    )


def test_violation_counts_include_passing_rules(staff):
    primary_key = PrimaryKey("staff", ("id",))
    counts_df = count_violations(
        staff, [MANAGER_FOREIGN_KEY, POSITIVE_PAY_CHECK, primary_key]
    ).drop("table_name")
    assert dict(counts_df.collect()) == {"has_boss": 2, "is_paid": 2, "primary_key": 0}
    require_valid(staff, [primary_key])
    with pytest.raises(IntegrityError, match=r"staff.has_boss \(2 rows\)"):
        require_valid(staff, [primary_key, MANAGER_FOREIGN_KEY])
