"""Sales reports over the star schema.

Each report takes ``sales``: fact rows already joined to the dimension attributes it needs, with
nulls where no dimension row matches. All groupings use partial aggregation before the shuffle, and
distinct counts shuffle by the counted id, so a dominant store or category does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    quarter,
    sequence,
    zeroifnull,
)

from tillhouse.functions.dates import fiscal_label, month_label
from tillhouse.functions.numeric import float_ratio, money_or_zero, money_sum
from tillhouse.operators.joins import lookup
from tillhouse.plans.dimensions import UNKNOWN
from tillhouse.plans.facts import MONTH
from tillhouse.plans.orders import is_booked, is_fulfilled
from tillhouse.session import materialize

MEASURES = ("units", "revenue", "gross_profit")


def by_category_month(sales: DataFrame) -> DataFrame:
    """Aggregate booked sales by month and product ``category``."""
    return (
        sales.filter(is_booked())
        .groupBy(*MONTH, _coalesce_unknown("category"))
        .agg(count_distinct("order_id").alias("order_count"), *_measure_aggregates())
        .select(
            month_label(*MONTH).alias("year_month"),
            "category",
            "order_count",
            *MEASURES,
        )
    )


def by_store_quarter(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate booked sales by store and fiscal quarter, counting shipping once per order."""
    group_cols = ("store_id", "order_year", "quarter")
    order_totals = (
        sales.filter(is_booked())
        .withColumn("quarter", quarter("order_date"))
        .groupBy(*group_cols, "order_id", "customer_id", "shipping_cost")
        .agg(*_measure_aggregates())
    )
    quarterly_totals = order_totals.groupBy(*group_cols).agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        money_sum("gross_profit").alias("gross_profit"),
        money_sum("shipping_cost").alias("shipping_total"),
    )
    return quarterly_totals.join(stores, "store_id", "left").select(
        "store_id",
        fiscal_label("order_year", "quarter").alias("fiscal_period"),
        "store_name",
        "store_type",
        "region",
        "order_count",
        "customer_count",
        *MEASURES,
        "shipping_total",
    )


def by_customer_profile(sales: DataFrame) -> DataFrame:
    """Aggregate booked sales by year, age group, loyalty tier, store type and margin category."""
    profile = map(
        _coalesce_unknown,
        ("age_group", "loyalty_tier", "store_type", "margin_category"),
    )
    return (
        sales.filter(is_booked())
        .groupBy("order_year", *profile)
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            *_measure_aggregates(),
        )
    )


def by_segment_category(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate fulfilled sales by segment and ``category``, with the share of segment revenue."""
    segment_revenue = F.sum("revenue").over(Window.partitionBy("segment"))
    segment_lookup = segments.select("customer_id", "segment")
    return (
        lookup(sales.filter(is_fulfilled()), segment_lookup, "customer_id")
        .groupBy("segment", _coalesce_unknown("category"))
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            *_measure_aggregates(),
        )
        .withColumn("revenue_share", float_ratio(col("revenue"), segment_revenue))
    )


def daily_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return daily booked sales by ``store_type``, zero-filled between the first and last sale."""
    dates = calendar.select(col("date_key").alias("order_date_key"), "calendar_date")
    daily_sales = materialize(
        sales.filter(is_booked())
        .groupBy("order_date_key", _coalesce_unknown("store_type"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            money_sum("line_amount").alias("revenue"),
        )
        .join(dates, "order_date_key")
    )
    date_span = daily_sales.agg(
        sequence(F.min("calendar_date"), F.max("calendar_date"))
    ).scalar()
    store_type_spans = (
        daily_sales.select("store_type").distinct().withColumn("span", date_span)
    )
    return (
        store_type_spans.select("store_type", explode("span").alias("calendar_date"))
        .join(daily_sales, ["calendar_date", "store_type"], "left")
        .join(calendar, "calendar_date")
        .select(
            "calendar_date",
            "store_type",
            "day_name",
            "is_weekend",
            "is_holiday",
            zeroifnull("order_count").alias("order_count"),
            zeroifnull("units").alias("units"),
            money_or_zero("revenue").alias("revenue"),
        )
    )


def _measure_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("units"),
        money_sum("line_amount").alias("revenue"),
        money_sum("gross_profit").alias("gross_profit"),
    ]


def _coalesce_unknown(name: str) -> Column:
    return coalesce(name, lit(UNKNOWN)).alias(name)
