"""Cohort retention: customers active in each month, grouped by their first-purchase month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    format_string,
    lit,
    make_date,
    map_from_entries,
    map_keys,
    month,
    months_between,
    struct,
    try_element_at,
    year,
    zeroifnull,
)

from tillhouse.functions.dates import month_label
from tillhouse.functions.numeric import first_match, percentage
from tillhouse.plans.orders import is_booked
from tillhouse.session import materialize

PERIOD = "order_period_months"

# Heat map bands as (label, minimum retention rate).
RETENTION_BANDS = (
    ("80+", 80),
    ("60-79", 60),
    ("40-59", 40),
    ("20-39", 20),
    ("0-19", 0),
)


def cohort_analysis(orders: DataFrame) -> DataFrame:
    """Compute retention from booked orders, by cohort month and months since first purchase.

    Each customer's orders are partially aggregated into a set of calendar months before the
    shuffle. The set stays small regardless of order count, and its minimum is the cohort month,
    so no join is needed.
    """
    months = collect_set(make_date("order_year", "order_month", lit(1))).alias("months")
    activity = (
        orders.filter(is_booked())
        .groupBy("customer_id")
        .agg(months)
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
    )
    # Every customer is active in their cohort month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.withColumn("cohort_size", cohort_size).select(
        year("cohort").alias("cohort_year"),
        month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias(PERIOD),
        month_label(year("cohort"), month("cohort")).alias("cohort_label"),
        "active_customers",
        "cohort_size",
        percentage(col("active_customers"), col("cohort_size"), 2).alias(
            "retention_rate"
        ),
    )


def cohort_matrix(cohorts: DataFrame) -> DataFrame:
    """Expand ``cohort_analysis`` output to a dense grid of all cohorts and all observed periods."""
    rates = map_from_entries(collect_list(struct(PERIOD, "retention_rate"))).alias(
        "rates"
    )
    rate = try_element_at("rates", PERIOD)
    band_cases = ((rate >= min_rate, label) for label, min_rate in RETENTION_BANDS)
    # An unpartitioned window is safe here: there is only one row per cohort month.
    all_periods = flatten(collect_list(map_keys("rates")).over(Window.partitionBy()))
    return (
        cohorts.groupBy("cohort_label", "cohort_size")
        .agg(rates)
        .withColumn("periods", array_distinct(all_periods))
        .withColumn(PERIOD, explode("periods"))
        .select(
            "cohort_label",
            PERIOD,
            "cohort_size",
            rate.alias("retention_rate"),
            first_match(band_cases, "none").alias("band"),
        )
    )


def cohort_pivot(cohorts: DataFrame) -> DataFrame:
    """Pivot retention to one row per cohort, with columns from ``month_0`` to the max period."""
    cohorts = materialize(cohorts)
    (max_period,) = cohorts.agg(zeroifnull(F.max(PERIOD))).first()
    return (
        cohorts.withColumn("heading", format_string("month_%d", PERIOD))
        .groupBy("cohort_label", "cohort_size")
        .pivot("heading", [f"month_{period}" for period in range(max_period + 1)])
        .agg(F.max("retention_rate"))
    )
