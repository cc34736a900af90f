"""Exact arithmetic for money and rates, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    nullif,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide integers or decimals, rounding half away from zero. Division by zero returns null.

    The quotient is truncated one digit past ``scale`` and rounded once. This avoids the double
    rounding of regular division, which can round up a value just below the midpoint.
    """
    unscaled = call_function(
        "div", numerator * Decimal(10 ** (scale + 1)), nullif(denominator, lit(0))
    )
    return (unscaled * Decimal(1).scaleb(-scale - 1)).cast(
        f"decimal({precision},{scale})"
    )


def percentage(part: Column, total: Column, scale: int) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``; null if ``total`` is zero."""
    return rounded_ratio(part * 100, total, scale + 3, scale)


def rounded_mean(value: Column | str, precision: int, scale: int) -> Column:
    """Return the exactly rounded mean of the non-null values, or null if there are none."""
    return rounded_ratio(F.sum(value), count(value), precision, scale)


def float_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions never match."""
    (condition, label), *remaining_cases = cases
    result = when(condition, label)
    for condition, label in remaining_cases:
        result = result.when(condition, label)
    return result.otherwise(default)
