"""Tests for column expressions, especially where they differ from similar Spark built-ins."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from ordermill.functions import dates, money, text


def time(value: str):
    return lit(value).cast("timestamp_ntz")


def price(value: str):
    return lit(D(value)).cast(money.PRICE_TYPE)


@pytest.fixture
def evaluate(cluster):
    return lambda *columns: list(cluster.range(1).select(*columns).first())


def test_matching_ignores_case_but_treats_homoglyphs_and_wildcards_literally(evaluate):
    sample = lit("СЫР и томаты")
    predicates = [
        text.contains_ignore_case(sample, term)
        for term in ("сыр", "Томат", "cыp", "с_р", "%")
    ]
    assert evaluate(*predicates) == [True, True, False, False, False]
    assert evaluate(
        text.starts_with_ignore_case(sample, "Сыр"),
        text.starts_with_ignore_case(sample, "и"),
    ) == [True, False]


def test_count_char_is_case_sensitive(evaluate):
    assert evaluate(
        *[text.count_char(lit(name), "а") for name in ("Анна", "Anna")]
    ) == [1, 0]
    with pytest.raises(ValueError):
        text.count_char("name", "ва")


def test_whole_units_rounds_half_away_from_zero_or_truncates(evaluate):
    amounts = [price("115.50"), price("-115.50"), price("0.49")]
    assert evaluate(*map(money.whole_units, amounts)) == [116, -116, 0]
    assert evaluate(*[money.whole_units(amount, "down") for amount in amounts]) == [
        115,
        -115,
        0,
    ]


def test_leading_place_value_is_exact_at_power_of_ten_boundaries(evaluate):
    powers = [D(10) ** exponent for exponent in range(-1, 10)]
    assert (
        evaluate(*[money.leading_place_value(price(power)) for power in powers])
        == powers
    )
    below_boundary = [
        money.leading_place_value(price(power - money.CENT)) for power in powers
    ]
    assert evaluate(*below_boundary) == [power / 10 for power in powers]
    assert evaluate(
        money.leading_place_value(price("0")), money.leading_place_value(price("-5"))
    ) == [None, None]


def test_mean_avoids_double_rounding(spark):
    prices_df = spark.range(20_001).select(
        when(col("id") < 10_000, price("1.01")).otherwise(price("1.00")).alias("price")
    )
    means = prices_df.agg(
        money.mean_amount("price"), money.mean_amount(-col("price"))
    ).first()
    assert list(means) == [D("1.00"), D("-1.00")]
    assert prices_df.agg(F.round(avg("price"), 2)).first()[0] == D("1.01")


def test_sum_line_amounts_is_exact_beyond_long_range(spark):
    lines = [(D("9999999999.99"), 2**31 - 1)] * 5000 + [(D("-1234567.89"), 7)]
    lines_with_nulls = [(None, 1), (D(1), None)]
    df = spark.createDataFrame(
        lines + lines_with_nulls, "price decimal(12,2), quantity int"
    )
    total = df.agg(money.sum_line_amounts()).first()[0]
    assert total == sum(amount * quantity for amount, quantity in lines)


def test_timestamp_ntz_functions_ignore_session_daylight_saving(cluster, evaluate):
    dst_gap_time = time("2024-03-10 02:30:00")
    assert evaluate(dates.hour_start(dst_gap_time)) == [datetime(2024, 3, 10, 2)]
    interval_df = cluster.range(1).select(
        dst_gap_time.alias("a"), time("2024-03-10 03:30:00.5").alias("b")
    )
    assert interval_df.select(dates.seconds_between("a", "b")).first()[0] == D("3600.5")


def test_month_range_includes_start_and_excludes_next_month(evaluate):
    timestamps = [
        "2023-11-30 23:59:59.999999",
        "2023-12-01",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
    ]
    predicates = [
        dates.in_month_of(time(value), date(2023, 12, 15)) for value in timestamps
    ]
    assert evaluate(*predicates) == [False, True, True, False]


def test_month_labels(evaluate):
    names = [dates.month_name(lit(month).cast("int")) for month in (3, 9, None)]
    assert evaluate(*names) == ["March    ", "September", None]
    assert evaluate(dates.period_label(time("0987-03-01"))) == ["0987-03"]


def test_age_before_and_on_birthday(evaluate):
    birth_date = lit(date(1980, 6, 16))
    as_of_dates = [date(2000, 6, 15), date(2000, 6, 16)]
    ages = [
        dates.age(birth_date, as_of, exact)
        for exact in (False, True)
        for as_of in as_of_dates
    ]
    assert evaluate(*ages) == [20, 20, 19, 20]


def test_text_order_sorts_numbers_lexicographically(spark):
    numbers = [0, 1, 9, 10, 100, 19, 2, -1, -10, -2, 2**63 - 1, -(2**63), 9 * 10**18]
    df = spark.createDataFrame([(number,) for number in numbers], "id long")
    sorted_rows = df.orderBy(text.text_order(col("id"))).collect()
    assert [row.id for row in sorted_rows] == sorted(numbers, key=str)
