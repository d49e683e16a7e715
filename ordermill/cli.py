"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from importlib import import_module
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from ordermill import models, plans, recipes, streaming
from ordermill.errors import OrdermillError
from ordermill.operators.constraints import Rule
from ordermill.plans.rules import PUBLISHING_RULES, VERSION_2_RULES
from ordermill.session import build_session
from ordermill.streaming.runner import Pace

Job = Callable[..., DataFrame]

RULE_SETS = {"version-1": PUBLISHING_RULES, "version-2": VERSION_2_RULES}


def find_jobs() -> dict[str, Job]:
    """Return public functions whose first parameters are `spark` and `source`, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models, recipes):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if inspect.isfunction(member) and member.__module__ == module_info.name:
                    leading_params = list(inspect.signature(member).parameters)[:2]
                    if leading_params == ["spark", "source"] and not name.startswith(
                        "_"
                    ):
                        jobs[name] = member
    return jobs


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ordermill", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help="folder with the input tables")
        subparser.add_argument(
            "--output", help="new folder for the returned rows, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=40, help="without --output, rows to print"
        )
        for parameter in _get_option_parameters(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then print or write its result."""
    jobs = find_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    if "files_per_batch" in args:
        args.pace = Pace(args.files_per_batch, args.interval)
    job = jobs[args.job]
    options = {
        p.name: getattr(args, p.name)
        for p in _get_option_parameters(job)
        if p.name in args
    }

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        result = job(build_session(), args.source, **options)
    except OrdermillError as error:
        parser.exit(1, f"{args.job} failed: {error}\n")
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=80)


def _get_option_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _rule_set(name: str) -> Sequence[Rule]:
    if name not in RULE_SETS:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(RULE_SETS)}")
    return RULE_SETS[name]


_PARSERS = {
    int: int,
    str: str,
    str | None: str,
    Decimal: _decimal,
    date | None: date.fromisoformat,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter. Complex types, such as price caps, need the Python API."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.name == "target":
        parser.add_argument(
            flag, required=True, help="folder in which the job keeps its tables"
        )
    elif annotation is Pace:
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument(
            "--interval", help="keep watching for files, e.g. '1 minute'"
        )
    elif annotation == Sequence[Rule]:
        kwargs["help"] = " or ".join(RULE_SETS)
        parser.add_argument(flag, type=_rule_set, **kwargs)
    elif annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif get_origin(annotation) is Literal:
        parser.add_argument(flag, choices=get_args(annotation), **kwargs)
    elif annotation in _PARSERS:
        parser.add_argument(flag, type=_PARSERS[annotation], **kwargs)
    elif get_origin(annotation) is Sequence and get_args(annotation)[0] in _PARSERS:
        parser.add_argument(
            flag, nargs="+", type=_PARSERS[get_args(annotation)[0]], **kwargs
        )
