"""Command-line entry point: ``python -m rollbook.llm COMMAND FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from rollbook.llm import queries
from rollbook.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a predefined query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rollbook.llm",
        description="Prepare a text corpus for training with Spark.",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if tuple(inspect.signature(query).parameters) == ("spark", "folder"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "folder", help="the folder that holds the corpus tables"
            )
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        start_session(f"rollbook {args.query.__name__}"), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
