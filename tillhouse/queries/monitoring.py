"""Operations dashboard queries for job runs, errors and metrics, plus log retention."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.catalog import open_catalog
from tillhouse.jobs.logs import LOG_TIME_COLUMNS, import_logs, run_log_maintenance
from tillhouse.jobs.quality import QUALITY_LOG
from tillhouse.jobs.run import Run
from tillhouse.operators.frames import union_labelled
from tillhouse.plans import monitoring
from tillhouse.settings import AUDIT_RETENTION_DAYS, DEFAULT_AS_OF, SLA_DURATION
from tillhouse.storage.lake import Lake


def latest_runs(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    """Return the most recently started job runs. ``limit`` ranges from 1 to 200."""
    return monitoring.latest_runs(
        open_catalog(spark, path).control("execution_log"), limit
    )


def run_status_counts(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Count job runs by status over the last ``days`` days."""
    runs = open_catalog(spark, path).control("execution_log")
    return monitoring.status_counts(runs, as_of - timedelta(days=days))


def run_window_stats(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF, days: int = 1
) -> DataFrame:
    """Summarise runs, success rate, rows written and quality pass rate (default: last 24 hours)."""
    catalog = open_catalog(spark, path)
    runs = catalog.control("execution_log")
    quality_results = catalog.control(QUALITY_LOG)
    return monitoring.window_stats(runs, quality_results, as_of - timedelta(days=days))


def job_reliability(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Return failures, unfinished runs, success rate, typical duration and last success per job."""
    runs = open_catalog(spark, path).control("execution_log")
    return monitoring.reliability(runs, as_of - timedelta(days=days))


def runs_by_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate runs, failures and rows written by job and metadata key-value pair."""
    return monitoring.runs_by_metadata(
        open_catalog(spark, path).control("execution_log")
    )


def run_duration_series(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Return a time series of successful run durations per job over the last ``days`` days."""
    runs = open_catalog(spark, path).control("execution_log")
    return monitoring.duration_series(runs, as_of - timedelta(days=days))


def run_sla_breaches(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return finished and stuck runs that exceeded the six-hour SLA, with unresolved errors."""
    catalog = open_catalog(spark, path)
    runs = catalog.control("execution_log")
    errors = catalog.control("error_log")
    return monitoring.find_sla_breaches(runs, errors, as_of, SLA_DURATION)


def recent_errors(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 7,
    limit: int = 50,
) -> DataFrame:
    """Return the most recent errors from the last ``days`` days, with truncated messages."""
    errors = open_catalog(spark, path).control("error_log")
    return monitoring.recent_errors(errors, as_of - timedelta(days=days), limit)


def latest_errors(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    """Return the latest errors of any age, with full message, table and resolution status."""
    return monitoring.latest_errors(
        open_catalog(spark, path).control("error_log"), limit
    )


def row_metrics_series(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF, days: int = 7
) -> DataFrame:
    """Return a time series for each row count metric over the last ``days`` days."""
    metrics = open_catalog(spark, path).control("job_metrics")
    return monitoring.row_metric_series(metrics, as_of - timedelta(days=days))


def audit_log_retention(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = AUDIT_RETENTION_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Purge expired rows from a lake's four log tables and count the rows removed and retained.

    If ``path`` is an extract folder or a separate ``output`` is given, the logs are copied and
    only the copies are purged.
    """
    catalog = open_catalog(spark, path)
    logs = {name: catalog.control(name) for name in LOG_TIME_COLUMNS}
    run = Run.into(
        spark, output or (path if Lake(spark, path).exists() else None), as_of
    )
    if run.lake.root != path:
        import_logs(run.lake, logs)
    is_current_run = col("run_id").eqNullSafe(run_log_maintenance(run, days).run_id)
    summaries = {
        name: run.lake.control(name)
        .filter(~is_current_run)
        .agg(count("*").alias("rows_kept"), F.min(time_column).alias("oldest_kept"))
        .withColumn("rows_before", logs[name].groupBy().count().scalar())
        for name, time_column in LOG_TIME_COLUMNS.items()
    }
    rows_removed = (col("rows_before") - col("rows_kept")).alias("rows_removed")
    return union_labelled(summaries, "table_name").select(
        "table_name", "rows_before", rows_removed, "rows_kept", "oldest_kept"
    )
