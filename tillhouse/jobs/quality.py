"""Run data quality rules against a layer, log the results, and enforce the quality gate."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from tillhouse.catalog import Catalog
from tillhouse.functions.dates import date_literal, instant
from tillhouse.functions.records import records_to_df
from tillhouse.jobs.run import Job, Run
from tillhouse.operators.frames import union_all
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.quality import evaluation
from tillhouse.quality.checks import UNIQUE, Check, bind_rule
from tillhouse.quality.rules import (
    RULES_TABLE,
    Rule,
    UnusableRuleError,
    active_rules,
    to_rule_table,
)
from tillhouse.quality.standard_rules import standard_rules
from tillhouse.statuses import ERROR, FAIL, PASS, WARNING
from tillhouse.storage.lake import BRONZE, CONTROL, SILVER
from tillhouse.storage.table import MissingTableError

QUALITY_LOG = "data_quality_log"


class QualityGateError(RuntimeError):
    """Raised when a critical rule fails and ``strict_quality`` is enabled."""


def get_rule_table(catalog: Catalog) -> DataFrame:
    """Return the catalog's rule table, falling back to the standard rules if it is missing."""
    try:
        return catalog.control(RULES_TABLE)
    except MissingTableError:
        return to_rule_table(catalog.spark, standard_rules())


def get_active_rules(catalog: Catalog) -> list[Rule]:
    return active_rules(get_rule_table(catalog))


def check_layer(
    run: Run, catalog: Catalog, layer: str, rules: Sequence[Rule]
) -> DataFrame:
    """Run ``check_tables`` on the tables in ``layer`` that the rules target."""
    return check_tables(
        run, layer, _get_target_tables(catalog, layer, rules), rules, catalog.is_stored
    )


def check_tables(
    run: Run,
    layer: str,
    tables: Mapping[str, DataFrame],
    rules: Iterable[Rule],
    stored: bool = False,
) -> DataFrame:
    """Evaluate the rules, log the results under one run id and timestamp, and return them."""
    log_table = run.lake.table(CONTROL, QUALITY_LOG)
    with run.job(f"quality_{layer}", layer, target=f"control/{QUALITY_LOG}") as job:
        table_checks = bind_rules(run, job, tables, rules, date_literal(run.at))
        dfs = [
            evaluation.compute_check_counts(tables[name], checks, stored=stored)
            for name, checks in table_checks.items()
        ]
        results = evaluation.with_check_outcome(
            _union_or_empty(run.spark, dfs, evaluation.COUNT_SCHEMA)
        )
        audit_columns = {
            "log_id": xxhash64(lit(job.run_id), "rule_id"),
            "run_id": lit(job.run_id),
            "job_name": lit(job.job_name),
            "layer": lit(layer),
            "run_at": instant(run.at),
        }
        job.rows_written = log_table.append(
            results.withColumns(audit_columns).coalesce(1)
        )
    return log_table.read().filter(col("run_id") == job.run_id)


def enforce_quality_gate(run: Run, layer: str, results: DataFrame) -> bool:
    """Alert on warnings and failures in the stored results, and return True if no rule failed.

    With ``strict_quality``, a failure raises ``QualityGateError`` to stop downstream stages.
    """
    rules_by_status = defaultdict(list)
    violations = results.filter(col("status") != PASS).select(
        "rule_id", "rule_name", "status"
    )
    for _, name, status in sorted(violations.collect()):
        rules_by_status[status].append(name)

    if rules_by_status[WARNING]:
        run.alert(
            f"Quality warnings in {layer}", ", ".join(rules_by_status[WARNING]), WARNING
        )
    if rules_by_status[FAIL]:
        failed_rules = ", ".join(rules_by_status[FAIL])
        run.alert(f"Critical quality rules failed in {layer}", failed_rules)
        if run.settings.strict_quality:
            raise QualityGateError(
                f"critical quality rules failed in {layer}: {failed_rules}"
            )
    return not rules_by_status[FAIL]


def list_failing_rows(run: Run, catalog: Catalog, rules: Sequence[Rule]) -> DataFrame:
    """Write and return the ids of the silver rows that fail each rule, for correction upstream."""
    tables = _get_target_tables(catalog, SILVER, rules)
    keys = {f"silver_{name}": table.source.key for name, table in SILVER_TABLES.items()}
    target = run.lake.table(CONTROL, "failed_rows")
    with run.job("quality_failed_rows", SILVER, target="control/failed_rows") as job:
        checks = bind_rules(run, job, tables, rules, date_literal(run.at))
        dfs = [
            evaluation.find_failing_rows(tables[name], checks[name], keys[name])
            for name in checks
        ]
        job.rows_written = target.replace(
            _union_or_empty(run.spark, dfs, evaluation.FAILURE_SCHEMA)
        )
    return target.read()


def estimate_raw_uniqueness(catalog: Catalog, rules: Sequence[Rule]) -> DataFrame:
    """Estimate distinct counts for the raw tables' uniqueness rules, without a shuffle."""
    rules = [rule for rule in rules if rule.rule_type == UNIQUE]
    tables = _get_target_tables(catalog, BRONZE, rules)
    estimates = []
    for name, df in tables.items():
        table_rules = [
            r for r in rules if r.target_table == name and r.target_column in df.columns
        ]
        estimates.append(evaluation.estimate_uniqueness(df, table_rules))
    return _union_or_empty(catalog.spark, estimates, evaluation.SCREEN_SCHEMA)


def bind_rules(
    run: Run,
    job: Job,
    tables: Mapping[str, DataFrame],
    rules: Iterable[Rule],
    today: Column,
) -> dict[str, list[Check]]:
    """Bind the rules to their target tables and return the checks by table name.

    Rules for other tables are ignored. Unusable rules are logged and skipped.
    """
    checks = defaultdict(list)
    for rule in rules:
        if rule.target_table not in tables:
            continue
        try:
            check = bind_rule(rule, tables[rule.target_table], today)
        except UnusableRuleError as error:
            job.rows_skipped += 1
            run.log_error(
                job, UnusableRuleError(f"rule {rule.rule_name}: {error}"), ERROR
            )
        else:
            checks[rule.target_table].append(check)
    return checks


def _get_target_tables(
    catalog: Catalog, layer: str, rules: Iterable[Rule]
) -> dict[str, DataFrame]:
    return catalog.rule_targets(layer, {rule.target_table for rule in rules})


def _union_or_empty(
    spark: SparkSession, dfs: Sequence[DataFrame], schema: str
) -> DataFrame:
    return union_all(dfs) if dfs else records_to_df(spark, [], schema)
