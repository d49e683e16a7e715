"""Apply one corpus operator to the tables of a folder, and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from ordermill.llm import queries
from ordermill.session import build_session

_OPTIONS = {
    "target": "new folder for the token files",
    "tokenizers": "folder with the vocabulary files; default: TOKENIZER_DIR",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m ordermill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("folder", help="folder with the input tables")
            subparser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            for option in _OPTIONS.keys() & inspect.signature(query).parameters:
                subparser.add_argument(f"--{option}", help=_OPTIONS[option])
    args = vars(parser.parse_args(argv))
    query = getattr(queries, args.pop("query"))
    output = args.pop("output")
    query(build_session(), **args).write.parquet(output)


if __name__ == "__main__":
    main()
