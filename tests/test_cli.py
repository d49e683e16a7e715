"""Tests for the command-line interface."""

from datetime import date
from decimal import Decimal

import pytest

from ordermill import cli
from ordermill.plans.rules import VERSION_2_RULES
from ordermill.sources import open_tables
from tests.support import CATEGORIES, product, values, write_source


@pytest.fixture(scope="module")
def parser():
    return cli.build_parser(cli.find_jobs())


@pytest.fixture
def source(spark, tmp_path):
    return write_source(
        tmp_path / "in", categories=CATEGORIES, products=[product(1, "110", 2)]
    )


def test_options_are_parsed_as_declared_types(parser):
    args = parser.parse_args("large_orders in --months 1 2 --threshold 9.5".split())
    assert (args.months, args.threshold) == ([1, 2], Decimal("9.5"))
    args = parser.parse_args("copurchased_this_month in --no-include-anchors".split())
    assert (args.include_anchors, args.today) == (False, None)
    assert parser.parse_args("age_by_post in --today 2024-02-29".split()).today == date(
        2024, 2, 29
    )
    args = parser.parse_args(
        "merge_order_updates in --target out --rules version-2".split()
    )
    assert args.rules == VERSION_2_RULES


@pytest.mark.parametrize(
    "arguments",
    [
        "migrate_schema in",
        "large_orders in --threshold x",
        "monthly_summary in --count x",
    ],
)
def test_rejects_missing_target_or_invalid_value(parser, arguments):
    with pytest.raises(SystemExit, match="2"):
        parser.parse_args(arguments.split())


def test_every_job_prints_help(parser, capsys):
    for job_name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert job_name in capsys.readouterr().out


def test_job_writes_target_tables_and_output(spark, source, tmp_path):
    target = str(tmp_path / "out")
    output = str(tmp_path / "result")
    cli.main(
        [
            "reprice_category",
            source,
            "--target",
            target,
            "--factor",
            "2",
            "--output",
            output,
        ]
    )
    assert values(open_tables(spark, target)["products"], "price") == [220]
    assert values(spark.read.parquet(output), "updated") == [True]


def test_prints_results_to_stdout_and_errors_to_stderr(source, tmp_path, capsys):
    cli.main(["avg_price", source, "--category", "десерт"])
    assert "110.00" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        cli.main(["avg_price", str(tmp_path / "nowhere")])
    assert "has no table categories" in capsys.readouterr().err
