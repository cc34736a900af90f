"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, dayofmonth, floor, format_string, lit


def instant(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(moment and moment.isoformat(" ")).cast("timestamp_ntz")


def date_literal(moment: datetime) -> Column:
    return lit(moment.date().isoformat()).cast("date")


def age_in_years(birth_date: Column | str, as_of_date: Column) -> Column:
    return floor(datediff(as_of_date, birth_date) / 365.25).cast("int")


def date_key(date: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a month label, e.g. 2024-03."""
    return format_string("%04d-%02d", year, month)


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a quarter label, e.g. 2024-Q1."""
    return format_string("%04d-Q%d", year, quarter)


def fiscal_label(year: Column | str, quarter: Column | str) -> Column:
    """Format a fiscal quarter label, e.g. FY2024Q1. The fiscal year is the calendar year."""
    return format_string("FY%04dQ%d", year, quarter)


def recent_quarter_starts(as_of: datetime, count: int) -> list[datetime]:
    """Return the last ``count`` quarter start dates on or before ``as_of``, oldest first."""
    current = _quarter_number(as_of)
    quarters = (divmod(number, 4) for number in range(current - count + 1, current + 1))
    return [datetime(year, quarter * 3 + 1, 1) for year, quarter in quarters]


def quarter_starts_spanning(start: datetime, as_of: datetime) -> list[datetime]:
    """Return quarter start dates from the last one before ``start`` through ``as_of``.

    The result always contains at least two dates.
    """
    span = _quarter_number(as_of) - _quarter_number(start - datetime.resolution)
    return recent_quarter_starts(as_of, max(span, 1) + 1)


def _quarter_number(moment: datetime) -> int:
    return moment.year * 4 + (moment.month - 1) // 3
