"""Shared CLI helpers for registering commands and writing their results."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

# A command returns False if it completed with failures.
Command = Callable[[SparkSession, Namespace], bool | None]
ParserFactory = Callable[..., ArgumentParser]


def add_command(
    add_parser: ParserFactory, name: str, command: Command, help_text: str = ""
) -> ArgumentParser:
    """Register a subcommand and return its parser. ``help_text`` defaults to its docstring."""
    help_text = help_text or command.__doc__
    parser = add_parser(name, help=help_text.partition("\n")[0], description=help_text)
    parser.set_defaults(command=command)
    return parser


def add_result_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("result")
    output_mode = group.add_mutually_exclusive_group()
    output_mode.add_argument(
        "--rows", type=int, default=100, help="how many rows to preview (100)"
    )
    output_mode.add_argument(
        "--json", action="store_true", help="print all rows, one JSON object each"
    )
    output_mode.add_argument(
        "--save", metavar="FOLDER", help="write all rows as Parquet to a new folder"
    )


def output_results(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
        return
    if "position" in df.columns:
        df = df.orderBy("position")
    if options.json:
        json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        for (json_line,) in json_df.toLocalIterator():
            print(json_line)
    else:
        df.show(options.rows, truncate=False)
