"""Dimension tables for the star schema."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    desc_nulls_last,
    last_day,
    lit,
    monthname,
    weekday,
    weekofyear,
)

from tillhouse.functions.dates import (
    date_key,
    fiscal_label,
    instant,
    month_label,
    quarter_label,
)
from tillhouse.functions.numeric import first_match
from tillhouse.operators.frames import top_rows
from tillhouse.operators.scd2 import current_versions

UNKNOWN = "Unknown"

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# The public holidays on which the chain's Greek stores close.
HOLIDAYS = (
    "2024-01-01",
    "2024-03-25",
    "2024-05-01",
    "2024-08-15",
    "2024-10-28",
    "2024-12-25",
    "2024-12-26",
    "2025-01-01",
    "2025-03-25",
    "2025-05-01",
)

# Age groups as (label, exclusive upper bound).
AGE_GROUPS = (("18-24", 25), ("25-34", 35), ("35-44", 45), ("45-54", 55), ("55-64", 65))
OLDEST_AGE_GROUP = "65+"

# Margin categories as (label, minimum margin percentage).
MARGIN_CATEGORIES = (("High Margin", 50), ("Mid Margin", 30), ("Low Margin", 10))


def dim_date(
    spark: SparkSession,
    as_of: datetime,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    holidays: Sequence[str] = HOLIDAYS,
) -> DataFrame:
    """Build the date dimension from ``start`` through ``end``. ``day_of_week`` is 1 for Sunday."""
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    first_day = lit(start.isoformat()).cast("date")
    days = offsets.select(
        date_add(first_day, col("id").cast("int")).alias("calendar_date")
    )

    day = col("calendar_date")
    year = F.year(day)
    quarter = F.quarter(day)
    month = F.month(day)
    is_weekend = weekday(day) >= 5
    return days.withColumns(
        {
            "date_key": date_key(day),
            "year": year,
            "quarter": quarter,
            "month": month,
            "month_name": date_format(day, "MMMM"),
            "month_name_short": monthname(day),
            "week_of_year": weekofyear(day),
            "day_of_month": dayofmonth(day),
            "day_of_week": dayofweek(day),
            "day_name": date_format(day, "EEEE"),
            "day_name_short": dayname(day),
            "is_weekend": is_weekend,
            "is_weekday": ~is_weekend,
            "fiscal_year": year,
            "fiscal_quarter": quarter,
            "fiscal_period": fiscal_label(year, quarter),
            "year_month": month_label(year, month),
            "year_quarter": quarter_label(year, quarter),
            "is_month_end": day == last_day(day),
            "is_holiday": day.cast("string").isin(*holidays),
            "is_current_month": (year == as_of.year) & (month == as_of.month),
            "is_current_year": year == as_of.year,
        }
    )


def dim_customer(
    customers: DataFrame, as_of: datetime, default_age_group: str = OLDEST_AGE_GROUP
) -> DataFrame:
    """Build the customer dimension from current versions, adding full name and age group.

    Minors fall into the youngest group. Customers without a birth date default to the oldest, for
    compatibility with existing reports; pass ``default_age_group=UNKNOWN`` to separate them.
    """
    age = col("age")
    cases = [
        (age.isNull(), default_age_group),
        *((age < end, label) for label, end in AGE_GROUPS),
    ]
    return current_versions(customers).select(
        "customer_id",
        "customer_sk",
        concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "first_name",
        "last_name",
        "email",
        "phone",
        "gender",
        "city",
        "country",
        "postal_code",
        "age",
        first_match(cases, OLDEST_AGE_GROUP).alias("age_group"),
        "date_of_birth",
        "loyalty_tier",
        "is_active",
        "created_at",
        instant(as_of).alias("dim_created_at"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension. Null or below-threshold margins get the ``UNKNOWN`` category."""
    cases = (
        (col("margin_pct") >= min_pct, label) for label, min_pct in MARGIN_CATEGORIES
    )
    return products.select(
        "product_id",
        "product_code",
        "product_name",
        "category",
        "subcategory",
        "brand",
        "unit_price",
        "cost_price",
        "margin_pct",
        first_match(cases, UNKNOWN).alias("margin_category"),
        "weight_kg",
        "is_active",
        "created_at",
    )


def dim_store(stores: DataFrame) -> DataFrame:
    return stores.select(
        "store_id",
        "store_code",
        "store_name",
        "store_type",
        "city",
        "region",
        "country",
        "manager_name",
        "open_date",
        "is_active",
    )


def top_margin_products(products: DataFrame, limit: int) -> DataFrame:
    """Return the top products by margin. Products with an unknown cost sort last."""
    projected = products.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "cost_price",
        "margin_pct",
    )
    return top_rows(
        projected, [desc_nulls_last("margin_pct"), asc("product_id")], limit
    )
