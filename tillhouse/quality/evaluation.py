"""Evaluate a table's checks, find failing rows and cheaply estimate uniqueness."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.numeric import percentage
from tillhouse.functions.records import record_array
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.keys import count_distinct_keys
from tillhouse.quality.checks import UNIQUE, Check, any_null
from tillhouse.quality.rules import RULE_SCHEMA, Rule
from tillhouse.statuses import CRITICAL, FAIL, PASS, WARNING

OUTCOME_COLUMNS = (
    "total_records",
    "passed_records",
    "failed_records",
    "pass_rate_pct",
    "status",
)

COUNT_SCHEMA = f"{RULE_SCHEMA}, total_records bigint, passed_records bigint"
FAILURE_SCHEMA = """
    rule_id bigint, record_id bigint, target_table string, target_column string,
    severity string"""
SCREEN_SCHEMA = """
    rule_id bigint, target_table string, target_column string, total_records bigint,
    null_records bigint, distinct_estimate bigint"""

# Gives a 32 kB HyperLogLog sketch per column, with a standard error of about 0.4%.
HLL_LG_CONFIG_K = 16


def compute_check_counts(
    table: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Return the rule columns and the total and passed counts for each check and ``by`` group.

    All checks run in one aggregation, so the table is scanned once regardless of the number of
    rules, and only columns with uniqueness rules are shuffled. For an ungrouped ``stored`` table,
    those columns are scanned separately to avoid shuffling the other rules' counts with each value.
    """

    def count_passed(check: Check) -> Column:
        if stored and not by and check.rule.rule_type == UNIQUE:
            distinct_count = count_distinct_keys(
                table, check.rule.target_column, "values"
            )
            return distinct_count.scalar() + any_null(_target_column(check.rule))
        return check.passed

    exprs = (struct(check.total, count_passed(check)) for check in checks)
    counts = array(*exprs).cast(
        "array<struct<total_records: bigint, passed_records: bigint>>"
    )
    return (
        table.groupBy(*by)
        .agg(counts.alias("counts"))
        .select(*by, posexplode("counts").alias("index", "counts"))
        .withColumn("rule", _rule_at_index(check.rule for check in checks))
        .select(*by, "rule.*", "counts.*")
    )


def with_check_outcome(counts: DataFrame) -> DataFrame:
    """Add the failed count, pass rate and status to the output of ``compute_check_counts``."""
    total = col("total_records")
    passed = col("passed_records")
    pass_rate = zeroifnull(percentage(passed, total, 4)).cast("decimal(7,4)")
    status = (
        when(col("pass_rate_pct") >= coalesce("threshold_pct", lit(100)), PASS)
        .when(col("severity") == CRITICAL, FAIL)
        .otherwise(WARNING)
    )
    metrics = counts.withColumns(
        {"failed_records": total - passed, "pass_rate_pct": pass_rate}
    )
    return metrics.withColumn("status", status)


def find_failing_rows(table: DataFrame, checks: Sequence[Check], key: str) -> DataFrame:
    """Return one row per check and failing record, identified by the table's unique ``key``.

    For uniqueness rules, all duplicates fail except the one with the smallest key.
    Table-level rules produce no failing rows.
    """
    row_id = col(key).cast("bigint").alias("record_id")
    failed = [
        when(c.breaks, index) for index, c in enumerate(checks) if c.breaks is not None
    ]
    failures = [
        table.select(row_id, explode(array(*failed).cast("array<int>")).alias("index"))
    ]
    for index, check in enumerate(checks):
        if check.rule.rule_type == UNIQUE:
            values = table.select(
                row_id, struct(_target_column(check.rule)).alias("value")
            )
            failures.append(_find_duplicates(values).withColumn("index", lit(index)))
    return (
        union_all(failures)
        .filter(col("index").isNotNull())
        .withColumn("rule", _rule_at_index(check.rule for check in checks))
        .select(
            "rule.rule_id",
            "record_id",
            "rule.target_table",
            "rule.target_column",
            "rule.severity",
        )
    )


def estimate_uniqueness(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each rule's column.

    Only fixed-size HyperLogLog sketches are shuffled, whereas the exact check shuffles every value.
    """

    def build_counts(column: Column) -> Column:
        # Hash first so that the sketch accepts any data type and null counts as one value.
        estimate = hll_sketch_estimate(
            hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K)
        )
        return struct(
            count("*"), count_if(column.isNull()), least(estimate, count("*"))
        )

    counts = array(*(build_counts(_target_column(rule)) for rule in rules)).cast(
        "array<struct<total_records: bigint, null_records: bigint, distinct_estimate: bigint>>"
    )
    return (
        table.agg(counts.alias("counts"))
        .select(posexplode("counts").alias("index", "counts"))
        .withColumn("rule", _rule_at_index(rules))
        .select("rule.rule_id", "rule.target_table", "rule.target_column", "counts.*")
    )


def _target_column(rule: Rule) -> Column:
    return col(f"`{rule.target_column}`")


def _rule_at_index(rules: Iterable[Rule]) -> Column:
    return record_array(map(asdict, rules), RULE_SCHEMA)[col("index")]


def _find_duplicates(values: DataFrame) -> DataFrame:
    """Return the ids of duplicate records, excluding the smallest id for each value.

    Uses an aggregation and a join to avoid skew: a window would send a hot key's rows to one task.
    """
    duplicate_values = (
        values.groupBy("value")
        .agg(F.min("record_id").alias("first_id"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    duplicate_rows = lookup(values, duplicate_values, "value", "inner")
    return duplicate_rows.filter(col("record_id") > col("first_id")).select("record_id")
