"""Data quality rules, stored as table rows so that adding one requires no code change."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_first, lit

from tillhouse.functions.records import records_to_df

RULES_TABLE = "data_quality_rules"
RULE_SCHEMA = """
    rule_id bigint, rule_name string, target_table string, target_column string,
    rule_type string, rule_params string, threshold_pct decimal(5,2), severity string"""


class UnusableRuleError(ValueError):
    """Raised when a rule cannot be applied as configured."""


@dataclass(frozen=True)
class Rule:
    """A data quality expectation for a single table.

    Attributes:
        target_table: A source name, or a table name prefixed with ``silver_`` or ``gold_``.
        rule_params: A JSON object with the parameters for the rule type.
        threshold_pct: The minimum pass rate. Defaults to 100.
        severity: Below the threshold, ``CRITICAL`` rules fail and all others warn.
    """

    rule_id: int
    rule_name: str
    target_table: str
    target_column: str | None
    rule_type: str
    rule_params: str | None = None
    threshold_pct: Decimal | None = None
    severity: str | None = None

    def params(self) -> dict[str, Any]:
        """Parse ``rule_params``, dropping null values and reading floats as exact decimals."""
        try:
            params_json = "null" if self.rule_params is None else self.rule_params
            params = json.loads(params_json, parse_float=Decimal)
        except ValueError as error:
            raise UnusableRuleError(f"rule_params is not JSON: {error}") from error
        if not isinstance(params, dict | None):
            raise UnusableRuleError("rule_params is not a JSON object")
        return {
            name: value for name, value in (params or {}).items() if value is not None
        }


def to_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    return records_to_df(spark, map(asdict, rules), RULE_SCHEMA).withColumn(
        "is_active", lit(True)
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a rule table from JSON Lines with ``Rule`` fields. ``is_active`` defaults to true."""
    rules = spark.read.json(path, f"{RULE_SCHEMA}, is_active boolean", mode="FAILFAST")
    return rules.fillna({"is_active": True})


def run_order() -> list[Column]:
    """Return sort keys for listing and running rules: severity (reverse alphabetical), then id."""
    return [desc_nulls_first("severity"), asc("rule_id")]


def active_rules(rules: DataFrame) -> list[Rule]:
    """Collect the active rules to the driver, as they are configuration used to build the plan."""
    columns = [field.name for field in fields(Rule)]
    df = (
        rules.filter("is_active")
        .select(*columns)
        .coalesce(1)
        .sortWithinPartitions(*run_order())
    )
    return [Rule(*row) for row in df.collect()]
