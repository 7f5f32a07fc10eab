"""Command-line interface: one subcommand per plan, with the plan's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tallyhouse.session import build_session

PLAN_MODULES = (
    "feeds",
    "rollups",
    "revenue",
    "dimensions",
    "sync",
    "comparisons",
    "monitoring",
    "upkeep",
    "streams",
)
MAX_DISPLAY_ROWS = 20

# Maps each parameter type to its argparse converter and metavar.
ARGUMENT_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "NUMBER"),
    date: (date.fromisoformat, "DATE"),
    datetime: (datetime.fromisoformat, "TIME"),
    timedelta: (lambda hours: timedelta(hours=float(hours)), "HOURS"),
}


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Discover the plan modules' public functions that take ``spark`` and return a DataFrame."""
    modules = [import_module(f"tallyhouse.plans.{name}") for name in PLAN_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
        and get_type_hints(function)["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Run one of the warehouse's plans."
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in plans().items():
        doc = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--master", help="such as 'local[8]'; not needed with spark-submit"
        )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        hints = get_type_hints(plan)
        for parameter in list(inspect.signature(plan).parameters.values())[1:]:
            _add_option(subparser, parameter, hints[parameter.name])
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type = (get_args(hint) or [hint])[0]
    if value_type is bool:
        parser.add_argument(flag, action="store_true")
    elif value_type in ARGUMENT_PARSERS:
        converter, metavar = ARGUMENT_PARSERS[value_type]
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=converter,
            metavar=metavar,
            nargs="*" if get_origin(hint) is Sequence else None,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan, then write its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    plan = plans()[options.pop("plan")]
    output = options.pop("output")
    logging.basicConfig(
        format="[%(asctime)s] %(levelname)s: %(message)s", datefmt="%F %T"
    )
    result = plan(build_session(options.pop("master")), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS)
