"""Monitoring reports built from the run, error and metric logs. Time windows have no upper bound."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    substring,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import instant
from tillhouse.functions.json_text import extract_scalar_fields
from tillhouse.functions.numeric import percentage, rounded_mean
from tillhouse.operators.frames import top_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.timeline import Timeline, find_hot_keys
from tillhouse.plans.quality_log import pass_rate
from tillhouse.statuses import FAILED, RUNNING, SUCCESS

MAX_LISTED = 200
MESSAGE_PREVIEW_LENGTH = 100


def latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    """Return the most recently started runs, regardless of status."""
    projected = runs.select(
        "log_id",
        "run_id",
        "job_name",
        "layer",
        "status",
        "rows_read",
        "rows_written",
        "started_at",
        "completed_at",
        col("duration_seconds").cast("decimal(10,1)").alias("duration_secs"),
        "error_message",
    )
    return top_rows(
        projected, [desc("started_at"), desc("log_id")], _validate_limit(limit)
    )


def status_counts(runs: DataFrame, since: datetime) -> DataFrame:
    """Count runs started at or after ``since`` by status, ranked by descending count."""
    recent_runs = runs.filter(col("started_at") >= instant(since))
    counts = recent_runs.groupBy("status").agg(count("*").alias("run_count"))
    # An unpartitioned window is safe here: there is only one row per status.
    rank_window = Window.orderBy(desc("run_count"), "status")
    return counts.withColumn("position", row_number().over(rank_window))


def window_stats(runs: DataFrame, quality_log: DataFrame, since: datetime) -> DataFrame:
    """Summarise run and data quality metrics after ``since``. Always returns exactly one row."""
    check_stats = quality_log.filter(col("run_at") > instant(since)).agg(
        struct(count("*").alias("check_count"), pass_rate().alias("dq_pass_rate"))
    )
    succeeded = col("status") == SUCCESS
    totals = runs.filter(col("started_at") > instant(since)).agg(
        count("*").alias("run_count"),
        percentage(count_if(succeeded), count("*"), 1).alias("success_rate"),
        zeroifnull(F.sum(when(succeeded, col("rows_written")))).alias("rows_written"),
    )
    return totals.withColumn("checks", check_stats.scalar()).select(
        *totals.columns, "checks.*"
    )


def reliability(runs: DataFrame, since: datetime) -> DataFrame:
    """Summarise outcomes and average successful duration per job, for runs after ``since``."""
    status = col("status")
    succeeded = status == SUCCESS
    success_duration = when(succeeded, col("duration_seconds"))
    return (
        runs.filter(col("started_at") > instant(since))
        .groupBy("job_name")
        .agg(
            count("*").alias("run_count"),
            count_if(status == FAILED).alias("failed_count"),
            count_if(status == RUNNING).alias("open_count"),
            percentage(count_if(succeeded), count("*"), 1).alias("success_rate"),
            rounded_mean(success_duration, 10, 1).alias("avg_duration_secs"),
            F.max(when(succeeded, col("started_at"))).alias("last_success_at"),
        )
    )


def runs_by_metadata(runs: DataFrame) -> DataFrame:
    """Aggregate runs by job and each top-level string, integer or boolean JSON metadata field."""
    fields = inline(extract_scalar_fields(col("metadata"))).alias(
        "meta_key", "meta_value"
    )
    return (
        runs.select("*", fields)
        .groupBy("job_name", "meta_key", "meta_value")
        .agg(
            count("*").alias("run_count"),
            count_if(col("status") == FAILED).alias("failed_runs"),
            zeroifnull(F.sum("rows_written")).alias("rows_written"),
            F.max("started_at").alias("last_started_at"),
        )
    )


def count_entries_per_day(log: DataFrame, time_column: str) -> DataFrame:
    """Count log entries and distinct runs per day, grouping null timestamps under ``undated``."""
    day = coalesce(col(time_column).cast("date").cast("string"), lit("undated"))
    return log.groupBy(day.alias("log_day")).agg(
        count("*").alias("row_count"),
        count_distinct("run_id").alias("run_count"),
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
    )


def duration_series(runs: DataFrame, since: datetime) -> DataFrame:
    """Return the durations of successful runs started after ``since``, numbered per job."""
    points = runs.filter(
        (col("status") == SUCCESS) & (col("started_at") > instant(since))
    )
    points = points.select("log_id", "job_name", "started_at", "duration_seconds")
    return _numbered(points, "job_name", ["started_at", "log_id"])


def row_metric_series(metrics: DataFrame, since: datetime) -> DataFrame:
    """Return metrics with "rows" in their name recorded after ``since``, numbered per metric."""
    predicate = col("metric_name").contains("rows") & (
        col("recorded_at") > instant(since)
    )
    points = metrics.filter(predicate).select(
        "metric_id", "job_name", "metric_name", "metric_value", "recorded_at"
    )
    return _numbered(points, "metric_name", ["recorded_at", "metric_id"])


def find_sla_breaches(
    runs: DataFrame, errors: DataFrame, now: datetime, limit: timedelta
) -> DataFrame:
    """Return completed or open runs that exceeded ``limit``, with their unresolved error counts."""
    overrun = coalesce("completed_at", instant(now)) - col("started_at") - lit(limit)
    unresolved = (
        errors.filter(~col("is_resolved").eqNullSafe(True)).groupBy("run_id").count()
    )
    return lookup(
        runs.filter(overrun > lit(timedelta(0))), unresolved, "run_id"
    ).select(
        "log_id",
        "run_id",
        "job_name",
        "status",
        "started_at",
        col("completed_at").isNull().alias("is_open"),
        overrun.cast("bigint").alias("seconds_over"),
        zeroifnull("count").alias("open_errors"),
    )


def recent_errors(errors: DataFrame, since: datetime, limit: int) -> DataFrame:
    """Return the latest errors after ``since``, with truncated messages."""
    projected = errors.filter(col("occurred_at") > instant(since)).select(
        "error_id",
        "job_name",
        "error_type",
        "severity",
        substring("error_message", 1, MESSAGE_PREVIEW_LENGTH).alias("message"),
        "occurred_at",
    )
    return top_rows(
        projected, [desc("occurred_at"), desc("error_id")], _validate_limit(limit)
    )


def latest_errors(errors: DataFrame, limit: int) -> DataFrame:
    """Return the latest errors with full messages and no time filter. Null timestamps sort last."""
    projected = errors.select(
        "error_id",
        "run_id",
        "job_name",
        "error_type",
        "severity",
        "error_message",
        "source_table",
        "target_table",
        "record_count",
        "is_resolved",
        "occurred_at",
    )
    return top_rows(
        projected,
        [desc_nulls_last("occurred_at"), desc("error_id")],
        _validate_limit(limit),
    )


def _validate_limit(limit: int) -> int:
    if not 1 <= limit <= MAX_LISTED:
        raise ValueError(f"limit must be from 1 to {MAX_LISTED}, not {limit}")
    return limit


def _numbered(points: DataFrame, series_key: str, order_by: list[str]) -> DataFrame:
    """Add a ``point_no`` row number per series, handling the skew common with so few series."""
    timeline = Timeline(series_key, order_by, find_hot_keys(points, series_key))
    numbered = timeline.with_position(timeline.cut(points), "point_no")
    return numbered.select(*points.columns, "point_no")
