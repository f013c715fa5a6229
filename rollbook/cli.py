"""Command-line interface: ``python -m rollbook COMMAND SOURCE OUTPUT [options]``."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from operator import methodcaller
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from rollbook import jobs, models, reports, streaming
from rollbook.session import start_session
from rollbook.sources.database import open_database
from rollbook.sources.releases import publish

COMMON_JOB_PARAMS = ("spark", "source", "output")


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that take ``(spark, source, ...)`` and return a DataFrame, keyed by name."""
    commands = {}
    for package in (jobs, streaming, reports, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                takes_source = tuple(signature.parameters)[:2] == COMMON_JOB_PARAMS[:2]
                if (
                    takes_source
                    and signature.return_annotation is DataFrame
                    and not name.startswith("_")
                ):
                    commands[name] = function
    return commands


class _Pairs(argparse.Action):
    """Parse ``name=value ...`` into a dict. A bare name maps to ``None``, and ``const`` converts the values."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = (value.partition("=") for value in values)
        setattr(
            namespace,
            self.dest,
            {name: self.const(value) if value else None for name, _, value in pairs},
        )


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = (
        get_args(param.annotation)[0]
        if isinstance(param.annotation, UnionType)
        else param.annotation
    )
    if get_origin(param_type) is Mapping:
        converter = (
            methodcaller("split", ",")
            if get_origin(get_args(param_type)[1]) is Sequence
            else str
        )
        option_kwargs = {
            "action": _Pairs,
            "nargs": "+",
            "const": converter,
            "metavar": "NAME=VALUE",
        }
    else:
        option_kwargs = (
            {"nargs": "*"}
            if get_origin(param_type) is Sequence
            else {"type": param_type}
        )
    is_required = param.default is inspect.Parameter.empty
    default = None if is_required else param.default
    flag = f"--{param.name.replace('_', '-')}"
    help_text = f"default: {default}" if default else None
    parser.add_argument(
        flag, required=is_required, default=default, help=help_text, **option_kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Sync and report on college records with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source", help="a folder of <table>.parquet, or another command's output"
        )
        subparser.add_argument(
            "output", help="the folder under which releases are published"
        )
        for param in inspect.signature(function).parameters.values():
            if param.name not in COMMON_JOB_PARAMS:
                _add_option(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Reports and models do not write output, so their result is published under the command name."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    function = discover_commands()[name]
    spark = start_session(f"rollbook {name}")
    if "output" in inspect.signature(function).parameters:
        function(spark, **options)
    else:
        output = options.pop("output")
        publish(
            open_database(spark, options["source"]),
            output,
            {name: function(spark, **options)},
        )
