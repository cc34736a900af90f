"""Load, check, maintain and query a retail data lake."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.cli import jobs, reports
from tillhouse.jobs.quality import QualityGateError
from tillhouse.jobs.run import logger
from tillhouse.session import build_session
from tillhouse.storage.table import MissingTableError


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    jobs.add_commands(subparsers.add_parser)
    reports.add_commands(subparsers.add_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if any part of it failed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        succeeded = options.command(build_session(options.master), options)
    except (MissingTableError, PermissionError, QualityGateError) as error:
        logger.error("%s", error)
        return 1
    return 1 if succeeded is False else 0
