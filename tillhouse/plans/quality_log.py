"""Reports built from the data quality results log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tillhouse.functions.numeric import percentage
from tillhouse.operators.frames import top_rows
from tillhouse.quality.rules import run_order
from tillhouse.statuses import FAIL, PASS, WARNING


def pass_rate() -> Column:
    """Return the percentage of checks that passed. A null status counts as not passed."""
    return percentage(count_if(col("status") == PASS), count("*"), 1)


def latest_batch(log: DataFrame) -> DataFrame:
    """Return the results of the latest quality run, which all share the same ``run_at``."""
    return log.filter(col("run_at") == log.agg(F.max("run_at")).scalar())


def latest_pass_rate(log: DataFrame) -> Column:
    """Return the latest run's pass rate as a scalar subquery, which is null if no check passed."""
    any_passed = bool_or(col("status") == PASS)
    return latest_batch(log).agg(when(any_passed, pass_rate())).scalar()


def latest_status_counts(log: DataFrame) -> DataFrame:
    """Count the latest run's results by status, adding the run's total checks and pass rate."""
    counts = (
        latest_batch(log)
        .groupBy(coalesce("status", lit("UNKNOWN")).alias("status"), "run_at")
        .agg(count("*").alias("check_count"))
    )
    window = Window.partitionBy("run_at")
    total = F.sum("check_count").over(window)
    passed = F.sum(when(col("status") == PASS, col("check_count")).otherwise(0)).over(
        window
    )
    return counts.withColumns({"total_checks": total, "passed": passed}).select(
        "status",
        "check_count",
        "run_at",
        "total_checks",
        percentage(col("passed"), col("total_checks"), 1).alias("pass_rate"),
    )


def daily_pass_rates(log: DataFrame) -> DataFrame:
    """Compute the check count, failure count and pass rate per day and target table."""
    return (
        log.filter(col("run_at").isNotNull())
        .groupBy(to_date("run_at").alias("check_day"), "target_table")
        .agg(
            count("*").alias("check_count"),
            count_if(col("status") == FAIL).alias("fail_count"),
            pass_rate().alias("pass_rate"),
        )
    )


def recent_results(log: DataFrame, limit: int) -> DataFrame:
    """Return the latest check results. Null timestamps sort last."""
    projected = log.select(
        "log_id",
        "rule_id",
        "run_id",
        "target_table",
        "target_column",
        "rule_type",
        "total_records",
        "failed_records",
        col("pass_rate_pct").cast("decimal(6,2)"),
        "status",
        "severity",
        "run_at",
    )
    return top_rows(projected, [desc_nulls_last("run_at"), desc("log_id")], limit)


def rule_catalog(rules: DataFrame, log: DataFrame) -> DataFrame:
    """List every rule with its execution order, historical check counts and latest result."""
    recency_key = when(col("run_at").isNotNull(), struct("run_at", "log_id"))
    rule_stats = log.groupBy("rule_id").agg(
        count("*").alias("checks_logged"),
        count_if(col("status") == PASS).alias("checks_passed"),
        F.max("run_at").alias("last_run_at"),
        max_by("status", recency_key).alias("last_status"),
    )
    position = row_number().over(Window.partitionBy("is_active").orderBy(*run_order()))
    return rules.join(rule_stats, "rule_id", "left").select(
        "rule_id",
        "rule_name",
        "target_table",
        "rule_type",
        "severity",
        "is_active",
        when(col("is_active"), position).alias("run_order"),
        zeroifnull("checks_logged").alias("checks_logged"),
        zeroifnull("checks_passed").alias("checks_passed"),
        "last_run_at",
        "last_status",
    )


def gate_summary(results: DataFrame) -> DataFrame:
    """Summarise one run per table, flagging whether a failure in any table would halt the load."""
    status = col("status")
    failed_rules = collect_list(when(status == FAIL, struct("rule_id", "rule_name")))
    table_stats = results.groupBy("target_table").agg(
        count("*").alias("rules_checked"),
        count_if(status == PASS).alias("pass_count"),
        count_if(status == WARNING).alias("warning_count"),
        count_if(status == FAIL).alias("fail_count"),
        array_join(sort_array(failed_rules)["rule_name"], ",").alias("failed_rules"),
    )
    return table_stats.withColumn(
        "halted", results.agg(bool_or(status == FAIL)).scalar()
    )
