"""CLI commands that return rows from stored tables and predefined queries."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.cli.common import (
    ParserFactory,
    add_result_options,
    add_command,
    output_results,
)
from tillhouse.queries import Query, all_queries
from tillhouse.settings import utc_now
from tillhouse.storage.lake import CONTROL, TABLE_AREAS, Lake

# Help text for query parameters, keyed by parameter name.
PARAMETER_HELP = {
    "as_of": "the moment taken as now, in UTC",
    "previous": "when the earlier load ran",
    "cutoff": "the model learns only from orders before this day",
    "output": "the lake to store tables in; by default a new one in spark.checkpoint.dir",
    "columns": "the columns to hash",
    "days": "how many days to look back",
    "extracts": "the folder that the lake's next load will read",
    "limit": "how many rows to list",
    "quarters": "how many quarters to cover",
}


def show(spark: SparkSession, options: Namespace) -> None:
    """Read a stored table or log."""
    lake = Lake(spark, options.lake)
    if options.area == CONTROL:
        output_results(lake.control(options.table), options)
    else:
        output_results(lake.table(options.area, options.table).read(), options)


def run_query(query: Query, spark: SparkSession, options: Namespace) -> None:
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_optional_parameters(query)
    }
    output_results(query(spark, options.path, **kwargs), options)


def add_commands(parser_factory: ParserFactory) -> None:
    parser = add_command(parser_factory, "show", show)
    parser.add_argument("lake", help="the lake's root folder")
    parser.add_argument("area", choices=TABLE_AREAS)
    parser.add_argument("table")
    add_result_options(parser)

    help_text = "Run a ready-made query on a lake or on a folder of extracts."
    subparsers = parser_factory(
        "query", help=help_text, description=help_text
    ).add_subparsers(title="queries", metavar="NAME", required=True)
    for name, query in all_queries().items():
        parser = add_command(
            subparsers.add_parser,
            name,
            partial(run_query, query),
            inspect.getdoc(query),
        )
        parser.add_argument("path", help="the root of a lake, or a folder of extracts")
        for parameter in _get_optional_parameters(query):
            _add_parameter(parser, parameter)
        add_result_options(parser)


def _get_optional_parameters(query: Query) -> list[inspect.Parameter]:
    parameters = inspect.signature(query, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_parameter(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a query parameter as a CLI option.

    ``as_of`` defaults to the current UTC time. Other datetimes are required unless they allow None.
    """
    flag = "--" + parameter.name.replace("_", "-")
    add_option = partial(parser.add_argument, flag, help=PARAMETER_HELP[parameter.name])
    if parameter.name == "as_of":
        add_option(type=datetime.fromisoformat, default=utc_now())
    elif parameter.annotation in (datetime, datetime | None):
        add_option(
            type=datetime.fromisoformat, required=parameter.annotation is datetime
        )
    elif parameter.annotation == Sequence[str]:
        add_option(nargs="+", default=parameter.default)
    else:
        add_option(
            type=int if parameter.annotation is int else str, default=parameter.default
        )
