"""Aggregate expressions that evaluate each rule type against its target table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.quality.rules import Rule, UnusableRuleError

UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A rule bound to its target table.

    Attributes:
        total: Aggregate that counts the records evaluated by the rule.
        passed: Aggregate that counts the records that pass.
        breaks: Predicate that is true for failing rows. Only set for row-level rules.
    """

    rule: Rule
    total: Column
    passed: Column
    breaks: Column | None = None


@dataclass(frozen=True)
class _RuleBinding:
    """A rule, its table and the current date, with validated column and parameter accessors."""

    rule: Rule
    table: DataFrame
    today: Column

    def column(self, *allowed_types: type[DataType]) -> Column:
        name = self.rule.target_column
        if name not in self.table.columns:
            raise UnusableRuleError(f"{self.rule.target_table} has no column {name}")
        data_type = self.table.schema[name].dataType
        if allowed_types and not isinstance(data_type, allowed_types):
            raise UnusableRuleError(
                f"{name} is {data_type.simpleString()}, which does not suit"
            )
        return col(f"`{name}`")

    def number(self, name: str, default: int | None = None) -> Column | None:
        value = self.rule.params().get(name, default)
        if value is None:
            return None
        if isinstance(value, bool) or not isinstance(value, int | Decimal):
            raise UnusableRuleError(f"{name} must be a number, not {value!r}")
        digits = format(Decimal(value), "f")
        return lit(Decimal(digits) if len(digits) <= 38 else float(digits))


def bind_rule(rule: Rule, table: DataFrame, today: Column) -> Check:
    """Bind a rule to ``table`` without reading data, or raise ``UnusableRuleError`` if invalid."""
    if rule.rule_type not in RULE_TYPES:
        raise UnusableRuleError(f"unknown rule type {rule.rule_type}")
    rule.params()
    return RULE_TYPES[rule.rule_type](_RuleBinding(rule, table, today))


def any_null(column: Column) -> Column:
    """Return an aggregate that is 1 if the column contains a null and 0 otherwise."""
    return (count(column) < count("*")).cast("bigint")


def _build_not_null_check(binding: _RuleBinding) -> Check:
    column = binding.column()
    return Check(binding.rule, count("*"), count(column), column.isNull())


def _build_unique_check(binding: _RuleBinding) -> Check:
    """Build a check that passes one row per distinct value, counting null as a value."""
    column = binding.column()
    return Check(binding.rule, count("*"), count_distinct(column) + any_null(column))


def _build_range_check(binding: _RuleBinding) -> Check:
    column = binding.column(NumericType)
    min_value = binding.number("min")
    max_value = binding.number("max")
    in_range = column.isNotNull()
    if min_value is not None:
        in_range &= column >= min_value
    if max_value is not None:
        in_range &= column <= max_value
    return _build_value_check(binding.rule, column, in_range)


def _build_regex_check(binding: _RuleBinding) -> Check:
    column = binding.column(StringType)
    pattern = binding.rule.params().get("pattern", ".*")
    if not isinstance(pattern, str):
        raise UnusableRuleError(f"pattern must be text, not {pattern!r}")
    # Validate the pattern up front, as an invalid regex would fail the scan shared by all rules.
    try:
        validation_sql = "SELECT '' RLIKE pattern FROM VALUES (?) AS trial(pattern)"
        binding.table.sparkSession.sql(validation_sql, args=[pattern]).first()
    except PySparkException as error:
        raise UnusableRuleError(f"pattern {pattern!r} does not compile") from error
    return _build_value_check(binding.rule, column, column.rlike(pattern))


def _build_row_count_check(binding: _RuleBinding) -> Check:
    return _build_table_check(binding.rule, count("*") >= binding.number("min_rows", 1))


def _build_freshness_check(binding: _RuleBinding) -> Check:
    column = binding.column(DateType, TimestampType, TimestampNTZType)
    age_days = datediff(binding.today, F.max(column))
    return _build_table_check(
        binding.rule, age_days <= binding.number("max_age_days", 1)
    )


def _build_value_check(rule: Rule, column: Column, condition: Column) -> Check:
    """Build a row-level check that skips nulls, which not-null and completeness rules cover."""
    return Check(
        rule, count(column), count_if(condition), column.isNotNull() & ~condition
    )


def _build_table_check(rule: Rule, condition: Column) -> Check:
    """Build a table-level check, where all rows pass or fail together."""
    return Check(rule, count("*"), when(condition, count("*")).otherwise(0))


RULE_TYPES: dict[str, Callable[[_RuleBinding], Check]] = {
    "not_null": _build_not_null_check,
    "completeness": _build_not_null_check,
    UNIQUE: _build_unique_check,
    "range": _build_range_check,
    "regex": _build_regex_check,
    "row_count": _build_row_count_check,
    "freshness": _build_freshness_check,
}
