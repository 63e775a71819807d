"""Command-line interface for running a stage on a graph store or a job on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from mentionmesh.plans import (
    communities,
    learning,
    loading,
    news,
    records,
    storage,
    streams,
    structure,
    texts,
)
from mentionmesh.scratch import scratch_scope
from mentionmesh.session import build_session
from mentionmesh.stages import STAGES, run_stage

_JOB_MODULES = (
    records,
    news,
    storage,
    loading,
    texts,
    structure,
    communities,
    learning,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`mentionmesh.plans`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mentionmesh", description=__doc__)
    subparsers = parser.add_subparsers(dest="kind", required=True)
    _add_commands(
        subparsers.add_parser("stage", help="change or query a graph store"),
        STAGES,
        "store_dir",
    )
    _add_commands(
        subparsers.add_parser("job", help="run a job on a folder of input tables"),
        get_jobs(),
        "data_dir",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    kind = options.pop("kind")
    command = options.pop("command")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mentionmesh").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope():
        result = (
            run_stage(spark, command, **options)
            if kind == "stage"
            else get_jobs()[command](spark, **options)
        )
        if output:
            result.write.parquet(output)
        elif result is not None:
            result.show(truncate=False)


def _add_commands(
    parser: argparse.ArgumentParser, functions: dict[str, Callable], folder: str
) -> None:
    """Add a subcommand for each function, using its docstring as help text and its parameters as options."""
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="NAME")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(folder)
        type_hints = typing.get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name not in ("spark", "store", folder):
                _add_option(subparser, parameter, type_hints[parameter.name])
        if type_hints["return"] is DataFrame:
            subparser.add_argument(
                "--output",
                help="write the result to this new Parquet folder instead of showing it",
            )


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: type
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type = (typing.get_args(type_hint) or (type_hint,))[0]
    value_type = getattr(value_type, "parse", value_type)
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=value_type, required=True)
    else:
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )
