"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    concat,
    lit,
    lower,
    lpad,
    ltrim,
    replace,
    rpad,
    when,
)


def contains_ignore_case(column: Column | str, term: str) -> Column:
    """Check whether the column contains `term`, ignoring case. Wildcards are not supported."""
    return lower(column).contains(term.lower())


def starts_with_ignore_case(column: Column | str, prefix: str) -> Column:
    """Check whether the column starts with `prefix`, ignoring case."""
    return lower(column).startswith(prefix.lower())


def count_char(column: Column | str, char: str) -> Column:
    """Count case-sensitive occurrences of a single character."""
    if len(char) != 1:
        raise ValueError(f"expected a single character, got {char!r}")
    return char_length(column) - char_length(replace(column, lit(char)))


def full_name(last_name_first: bool = False) -> Column:
    """Concatenate first name, last name and patronymic with spaces; null if any part is null."""
    first, second = ("last_name", "name") if last_name_first else ("name", "last_name")
    return concat(first, lit(" "), second, lit(" "), "patronymic")


def text_order(number: Column) -> Column:
    """Return a fixed-width decimal sort key that orders 64-bit integers lexicographically."""
    digits = ltrim(number.cast("string"), lit("-"))
    sign = when(number < 0, "0").otherwise("1")
    length = F.length(digits).cast("string")
    return concat(sign, rpad(digits, 19, "0"), lpad(length, 2, "0")).cast(
        "decimal(22,0)"
    )
