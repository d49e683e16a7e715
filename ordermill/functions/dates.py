"""Date and time expressions for timezone-naive timestamps (`timestamp_ntz`).

`date_trunc`, `date_format` and `timestampdiff` convert naive timestamps to the session time zone,
which can shift them around daylight-saving transitions. These expressions avoid that shift.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    dayofmonth,
    greatest,
    hour,
    length,
    lit,
    lpad,
    make_date,
    make_timestamp_ntz,
    rpad,
)

MONTH_NAME_WIDTH = len("September")


def current_day(spark: SparkSession) -> date:
    """Return today's date in the session time zone, read once so all job steps use one value."""
    return spark.sql("VALUES (current_date())").collect()[0][0]


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_months(ts: Column | str, months: Iterable[int]) -> Column:
    """Check whether the timestamp falls in one of `months` (1 to 12), in any year."""
    return F.month(ts).isin(*months)


def in_month_of(ts: Column, day: date) -> Column:
    """Check whether the timestamp is in the month of `day`, using a range to allow pushdown."""
    next_month = date(day.year + day.month // 12, day.month % 12 + 1, 1)
    return (ts >= start_of_day(day.replace(day=1))) & (ts < start_of_day(next_month))


def year_and_month(ts: Column | str) -> list[Column]:
    """Extract `year` and `month` columns from a timestamp."""
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def period_label(ts: Column | str) -> Column:
    """Format a timestamp as a year-month string, such as '2024-03'."""
    month = lpad(F.month(ts).cast("string"), 2, "0")
    year = F.year(ts).cast("string")
    return concat(lpad(year, greatest(length(year), lit(4)), "0"), lit("-"), month)


def month_name(month: Column | str) -> Column:
    """Return the English name for a month number, right-padded with spaces to a fixed width."""
    first_day = make_date(lit(2000), month, lit(1))
    return rpad(date_format(first_day, "MMMM"), MONTH_NAME_WIDTH, " ")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    parts = [extract(ts) for extract in (F.year, F.month, dayofmonth, hour)]
    return make_timestamp_ntz(*parts, lit(0), lit(0))


def seconds_between(start: str, end: str) -> Column:
    """Return the exact wall-clock seconds from `start` to `end`, including fractional seconds."""
    return (col(end) - col(start)).cast("decimal(20,6)")


def age(birthday: Column | str, today: date, completed_years: bool = False) -> Column:
    """Return the age reached in the year of `today`, or as of `today` if `completed_years`."""
    years = today.year - F.year(birthday)
    if not completed_years:
        return years
    before_birthday = (
        F.month(birthday) * 100 + dayofmonth(birthday) > today.month * 100 + today.day
    )
    return years - before_birthday.cast("int")
