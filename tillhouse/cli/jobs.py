"""CLI commands that write to a lake."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from tillhouse.catalog import LakeCatalog
from tillhouse.cli.common import (
    Command,
    ParserFactory,
    add_result_options,
    add_command,
    output_results,
)
from tillhouse.jobs.bronze import validate_extracts
from tillhouse.jobs.compaction import compact_table
from tillhouse.jobs.drill import run_fault_injection
from tillhouse.jobs.gold import refresh_fact
from tillhouse.jobs.load import ALL, LAYERS, run_load
from tillhouse.jobs.logs import run_log_maintenance
from tillhouse.jobs.quality import get_active_rules
from tillhouse.jobs.run import Run
from tillhouse.operators.scd2 import current_versions
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.quality.rules import RULES_TABLE, read_rule_file
from tillhouse.settings import AUDIT_RETENTION_DAYS, Settings, WatermarkBasis, utc_now
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import ExtractFolder, Source
from tillhouse.sources.tables import SOURCES
from tillhouse.statuses import FAIL, FAILED
from tillhouse.storage.lake import BRONZE, CONTROL, TABLE_AREAS, Lake
from tillhouse.streaming.landing import STREAM_JOBS, LandingZone

# Read credentials from environment variables to keep them out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "TILLHOUSE_JDBC_USER",
    "password": "TILLHOUSE_JDBC_PASSWORD",
}


def load(spark: SparkSession, options: Namespace) -> bool:
    """Load source changes into bronze, silver and gold, and run data quality checks."""
    settings = Settings(
        retries=options.retries,
        parallel_tables=options.parallel_tables,
        strict_quality=options.strict_quality,
        watermark=WatermarkBasis(options.watermark),
        incremental_facts=options.incremental_facts,
        masked_columns=tuple(options.mask),
        erasure=options.erasure,
    )
    statuses = run_load(
        _create_run(spark, options, settings),
        _create_source(spark, options),
        layer=options.layer,
        tables=options.tables,
        fail_fast=options.fail_fast,
        skip_quality=options.skip_quality,
    )
    for stage, status in statuses.items():
        print(f"{stage:<14}{status}")
    return FAILED not in statuses.values()


def validate(spark: SparkSession, options: Namespace) -> bool:
    """Validate the schemas of a folder's extracts without loading them."""
    folder = ExtractFolder(spark, options.extracts)
    extracts = {name: (table, folder.extract(table)) for name, table in SOURCES.items()}
    results_df = validate_extracts(_create_run(spark, options), extracts)
    output_results(
        results_df.select("table_name", "missing_columns", "retyped_columns", "status"),
        options,
    )
    return results_df.filter(results_df.status == FAIL).isEmpty()


def stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in a landing folder."""
    settings = Settings(
        stream_interval=options.every, masked_columns=tuple(options.mask)
    )
    run = _create_run(spark, options, settings)
    STREAM_JOBS[options.job](
        run, LandingZone(spark, options.landing)
    ).awaitTermination()


def set_rules(spark: SparkSession, options: Namespace) -> None:
    """Replace the lake's data quality rules with those in a JSON Lines file."""
    _create_run(spark, options).publish(
        CONTROL, RULES_TABLE, read_rule_file(spark, options.file)
    )


def drill(spark: SparkSession, options: Namespace) -> None:
    """Inject known bad rows into a copy of a silver table and report whether the rules detect them."""
    run = _create_run(spark, options)
    catalog = LakeCatalog(run.lake, run.at)
    current_df = current_versions(catalog.silver(options.table))
    invalid_df = spark.read.json(options.file, current_df.schema, mode="FAILFAST")
    results_df = run_fault_injection(
        run, options.table, current_df, invalid_df, get_active_rules(catalog)
    )
    output_results(results_df.orderBy("rule_id"), options)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Incrementally refresh the fact table with recently landed orders and lines."""
    run = _create_run(spark, options)
    refresh_fact(run, LakeCatalog(run.lake, run.at), options.since)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files into fewer sorted files and report the file counts."""
    file_counts_df = compact_table(
        _create_run(spark, options), options.area, options.table, options.cluster_by
    )
    output_results(file_counts_df.orderBy(*file_counts_df.columns), options)


def upkeep(spark: SparkSession, options: Namespace) -> None:
    """Remove expired entries from the lake's logs and compact their small files."""
    run_log_maintenance(_create_run(spark, options), options.days)


def add_commands(add_parser: ParserFactory) -> None:
    def add_lake_command(name: str, command: Command) -> ArgumentParser:
        parser = add_command(add_parser, name, command)
        parser.add_argument("lake", help="the lake's root folder, on shared storage")
        parser.add_argument(
            "--at", type=datetime.fromisoformat, help="the run time in UTC (now)"
        )
        return parser

    _add_load_options(add_lake_command("load", load))

    parser = add_lake_command("validate", validate)
    parser.add_argument("extracts", help="a folder that holds <table>.parquet")
    add_result_options(parser)

    parser = add_lake_command("stream", stream)
    parser.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help=", ".join(STREAM_JOBS)
    )
    parser.add_argument(
        "landing", help="a folder with a subfolder of Parquet files per source"
    )
    parser.add_argument(
        "--every", help="such as '5 minutes'; without it, catch up and stop"
    )
    _add_mask_option(parser)

    add_lake_command("set-rules", set_rules).add_argument("file")

    parser = add_lake_command("drill", drill)
    parser.add_argument("table", choices=SILVER_TABLES)
    parser.add_argument("file", help="the bad rows, one JSON object per line")
    add_result_options(parser)

    add_lake_command("refresh", refresh).add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="take rows landed after this",
    )

    add_lake_command("upkeep", upkeep).add_argument(
        "--days",
        type=int,
        default=AUDIT_RETENTION_DAYS,
        help="how long entries are kept",
    )

    parser = add_lake_command("compact", compact)
    parser.add_argument("area", choices=TABLE_AREAS)
    parser.add_argument("table")
    parser.add_argument("--cluster-by", nargs="+", default=(), metavar="COLUMN")
    add_result_options(parser)


def _add_load_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--extracts", metavar="FOLDER", help="read <table>.parquet in this folder"
    )
    source_group.add_argument(
        "--jdbc-url",
        help=f"read this database, with {' and '.join(CREDENTIAL_VARIABLES.values())}",
    )
    add_arg = parser.add_argument
    add_arg(
        "--layer",
        choices=LAYERS,
        default=ALL,
        help="run only this layer and its checks",
    )
    add_arg("--tables", nargs="+", metavar="TABLE", help="extract only these sources")
    _add_mask_option(parser)
    add_arg(
        "--erasure",
        action="store_true",
        help="erase deactivated customers, from now on",
    )
    add_arg(
        "--fail-fast", action="store_true", help="skip every stage after one that fails"
    )
    add_arg("--skip-quality", action="store_true", help="run no quality checks")
    add_arg(
        "--strict-quality", action="store_true", help="halt if a critical rule fails"
    )
    add_arg(
        "--watermark",
        choices=[basis.value for basis in WatermarkBasis],
        default=Settings.watermark,
        help="mark the run time, the newest change, or the newest arrival, which misses no row",
    )
    add_arg(
        "--incremental-facts",
        action="store_true",
        help="rebuild only the facts that changed",
    )
    add_arg(
        "--retries",
        type=int,
        default=Settings.retries,
        help="further attempts at a failed stage",
    )
    add_arg(
        "--parallel-tables",
        type=int,
        default=Settings.parallel_tables,
        help="tables at a time",
    )


def _add_mask_option(parser: ArgumentParser) -> None:
    help_text = "hash these customer columns, from now on"
    parser.add_argument(
        "--mask", nargs="+", default=(), metavar="COLUMN", help=help_text
    )


def _create_run(
    spark: SparkSession, options: Namespace, settings: Settings | None = None
) -> Run:
    return Run(
        Lake(spark, options.lake), options.at or utc_now(), settings or Settings()
    )


def _create_source(spark: SparkSession, options: Namespace) -> Source | None:
    if options.extracts:
        return ExtractFolder(spark, options.extracts)
    if options.jdbc_url:
        if options.watermark == WatermarkBasis.ARRIVAL:
            raise SystemExit("--watermark arrival needs --extracts")
        env_vars = CREDENTIAL_VARIABLES.items()
        credentials = {
            key: os.environ[name] for key, name in env_vars if name in os.environ
        }
        return Database(spark, options.jdbc_url, credentials)
    if options.layer in (ALL, BRONZE):
        raise SystemExit("loading bronze needs --extracts or --jdbc-url")
    return None
