"""Run data quality checks and query the results of earlier runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_catalog
from tillhouse.jobs import quality
from tillhouse.jobs.quality import QUALITY_LOG, get_active_rules
from tillhouse.jobs.run import Run
from tillhouse.plans import quality_log
from tillhouse.quality.evaluation import OUTCOME_COLUMNS
from tillhouse.quality.standard_rules import standard_rules
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.storage.lake import BRONZE, GOLD, SILVER


def dq_bronze_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Validate the raw extracts before cleaning and log one result per valid rule."""
    return _run_layer_checks(Run.into(spark, output, as_of), path, BRONZE).select(
        "rule_id", *OUTCOME_COLUMNS
    )


def dq_silver_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Validate the silver tables and log one result per valid rule."""
    return _run_layer_checks(Run.into(spark, output, as_of), path, SILVER).select(
        "rule_id", *OUTCOME_COLUMNS
    )


def dq_gold_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Validate the gold tables and log one result per valid rule."""
    results = _run_layer_checks(Run.into(spark, output, as_of), path, GOLD)
    return results.select("rule_id", *OUTCOME_COLUMNS, "target_table")


def dq_standard_rules_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Validate the silver tables against the built-in rules, ignoring any stored rules."""
    run = Run.into(spark, output, as_of)
    catalog = open_catalog(spark, path, as_of)
    results = quality.check_layer(run, catalog, SILVER, standard_rules())
    return results.select("rule_id", "rule_name", "severity", *OUTCOME_COLUMNS)


def dq_critical_gate(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Validate silver, alert on failures and report per table whether a strict load would halt."""
    run = Run.into(spark, output, as_of)
    results = _run_layer_checks(run, path, SILVER)
    quality.enforce_quality_gate(run, SILVER, results)
    return quality_log.gate_summary(results)


def dq_failed_rows(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return the silver rows that violate each rule so they can be fixed at the source."""
    catalog = open_catalog(spark, path, as_of)
    return quality.list_failing_rows(
        Run.into(spark, output, as_of), catalog, get_active_rules(catalog)
    )


def approx_dq_uniqueness(spark: SparkSession, path: str) -> DataFrame:
    """Run a cheap, approximate duplicate check on raw columns that should be unique."""
    catalog = open_catalog(spark, path)
    return quality.estimate_raw_uniqueness(catalog, get_active_rules(catalog))


def dq_rule_catalog(spark: SparkSession, path: str) -> DataFrame:
    """List the quality rules in execution order, each with its latest logged result."""
    catalog = open_catalog(spark, path)
    return quality_log.rule_catalog(
        quality.get_rule_table(catalog), catalog.control(QUALITY_LOG)
    )


def dq_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Return result counts by status and the pass rate for the latest logged quality run."""
    return quality_log.latest_status_counts(
        open_catalog(spark, path).control(QUALITY_LOG)
    )


def dq_pass_rate_trend(spark: SparkSession, path: str) -> DataFrame:
    """Return each table's daily pass rate to show when its data quality began to degrade."""
    return quality_log.daily_pass_rates(open_catalog(spark, path).control(QUALITY_LOG))


def dq_log_recent(spark: SparkSession, path: str, limit: int = 100) -> DataFrame:
    """Return the most recent results from the quality log."""
    return quality_log.recent_results(
        open_catalog(spark, path).control(QUALITY_LOG), limit
    )


def _run_layer_checks(run: Run, path: str, layer: str) -> DataFrame:
    catalog = open_catalog(run.spark, path, run.at)
    return quality.check_layer(run, catalog, layer, get_active_rules(catalog))
