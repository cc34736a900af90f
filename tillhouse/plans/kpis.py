"""Monthly KPIs: orders, revenue, unique customers, basket size and customer lifetime value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    max_by,
    percentile_approx,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import month_label
from tillhouse.functions.numeric import (
    float_ratio,
    money_or_zero,
    money_sum,
    rounded_ratio,
)
from tillhouse.operators.keys import count_distinct_keys
from tillhouse.plans.facts import MONTH
from tillhouse.plans.lifetime import QUANTILE_ACCURACY, repeat_rate, value_by_group
from tillhouse.plans.orders import buyers, is_booked


def monthly_kpis(
    orders: DataFrame, lines: DataFrame, stored: bool = False
) -> DataFrame:
    """Compute KPIs for each month with booked orders, from silver or fact table ``lines``.

    Basket metrics include orders of any status. The last three columns are all-time metrics
    repeated on every row; the median is a single-pass approximation. If ``stored`` is set, orders
    are scanned once per aggregation so each shuffle includes only the columns it needs, and the
    join to ``lines`` is skipped when they already have the order month columns.
    """
    all_time = struct(
        repeat_rate().alias("repeat_purchase_rate"),
        zeroifnull(float_ratio(F.sum("monetary"), F.count("monetary"))).alias(
            "avg_customer_ltv"
        ),
        zeroifnull(
            percentile_approx("monetary", 0.5, QUANTILE_ACCURACY).cast("double")
        ).alias("median_customer_ltv"),
    )
    monthly = (_join_monthly_aggregates if stored else _aggregate_monthly_with_baskets)(
        orders, lines
    )
    return monthly.withColumn("all_time", buyers(orders).agg(all_time).scalar()).select(
        *MONTH,
        "year_month",
        "total_orders",
        "total_revenue",
        "unique_customers",
        float_ratio(col("total_revenue"), col("priced_orders")).alias(
            "avg_order_value"
        ),
        float_ratio(col("units"), col("baskets")).alias("avg_basket_size"),
        float_ratio(col("lines"), col("baskets")).alias("avg_basket_lines"),
        "all_time.*",
    )


def kpi_series(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``monthly_kpis`` for charts, with row numbers, exact rounding and an exact median."""
    overall = value_by_group(buyers(orders).withColumn("scope", lit("all")), ["scope"])
    all_time = overall.select(
        struct("repeat_purchase_rate", "avg_ltv", "median_ltv")
    ).scalar()
    monthly = _aggregate_monthly_with_baskets(orders, lines).withColumn(
        "all_time", all_time
    )
    return monthly.select(
        "year_month",
        # An unpartitioned window is safe here: there is only one row per month.
        row_number().over(Window.orderBy(*MONTH)).alias("position"),
        "total_orders",
        "total_revenue",
        "unique_customers",
        _rounded_order_value(),
        rounded_ratio(col("units"), col("baskets"), 18, 2).alias("avg_basket_size"),
        rounded_ratio(col("lines"), col("baskets"), 18, 2).alias("avg_basket_lines"),
        "all_time.repeat_purchase_rate",
        money_or_zero("all_time.avg_ltv").alias("avg_customer_ltv"),
        money_or_zero("all_time.median_ltv").alias("median_customer_ltv"),
    )


def latest_month_kpis(orders: DataFrame) -> DataFrame:
    """Compute the ``monthly_kpis`` order metrics for only the latest month with booked orders."""
    month_index = (col("order_year") * 12 + col("order_month")).alias("month")
    required_columns = *MONTH, "status", "customer_id", "total_amount"
    booked_orders = orders.filter(is_booked()).select(month_index, *required_columns)
    # Take the max of the full row so both scans read the same columns and can reuse one shuffle.
    latest_row = booked_orders.agg(F.max(struct("*"))).scalar()
    monthly = _aggregate_monthly(
        booked_orders.filter(col("month") == latest_row["month"])
    )
    avg_order_value = float_ratio(col("total_revenue"), col("priced_orders"))
    return monthly.withColumn("avg_order_value", avg_order_value)


def headline_kpis(monthly: DataFrame) -> DataFrame:
    """Return the latest ``monthly_kpis`` row, exactly rounded, or one all-null row if empty."""
    # The stored average is a double, but its denominator can be recovered exactly.
    count = F.round(float_ratio(col("total_revenue"), col("avg_order_value"))).cast(
        "bigint"
    )
    metrics = struct(
        "year_month",
        "total_orders",
        "unique_customers",
        "total_revenue",
        _rounded_order_value(),
    )
    monthly = monthly.withColumn("priced_orders", coalesce(count, lit(1)))
    return monthly.agg(max_by(metrics, struct(*MONTH)).alias("latest")).select(
        "latest.*"
    )


def _rounded_order_value() -> Column:
    avg_order_value = rounded_ratio(col("total_revenue"), col("priced_orders"), 28, 2)
    return avg_order_value.alias("avg_order_value")


def _order_aggregates() -> list[Column]:
    booked_amount = when(is_booked(), col("total_amount"))
    return [
        count_if(is_booked()).alias("total_orders"),
        money_sum(booked_amount).alias("total_revenue"),
        F.count(booked_amount).alias("priced_orders"),
    ]


def _unique_customers() -> Column:
    return count_distinct(when(is_booked(), col("customer_id"))).alias(
        "unique_customers"
    )


def _basket_aggregates() -> list[Column]:
    return [
        F.count("lines").alias("baskets"),
        F.sum("units").alias("units"),
        F.sum("lines").alias("lines"),
    ]


def _with_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    baskets = lines.groupBy("order_id").agg(
        F.sum("quantity").alias("units"), F.count("*").alias("lines")
    )
    return orders.join(baskets, "order_id", "left")


def _filter_booked_months(monthly: DataFrame) -> DataFrame:
    return monthly.filter(col("total_orders") > 0).withColumn(
        "year_month", month_label(*MONTH)
    )


def _aggregate_monthly(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    aggs = *_order_aggregates(), _unique_customers(), *extra_aggs
    return _filter_booked_months(orders.groupBy(*MONTH).agg(*aggs))


def _aggregate_monthly_with_baskets(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return _aggregate_monthly(_with_baskets(orders, lines), *_basket_aggregates())


def _join_monthly_aggregates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the result of ``_aggregate_monthly_with_baskets`` by joining three aggregates.

    The join key is a struct so that null months also match.
    """

    def agg_by_month(df: DataFrame, *aggs: Column) -> DataFrame:
        return (
            df.groupBy(*MONTH)
            .agg(*aggs)
            .withColumn("month", struct(*MONTH))
            .drop(*MONTH)
        )

    if set(MONTH) <= set(lines.columns):
        totals = agg_by_month(
            lines, F.sum("quantity").alias("units"), F.count("*").alias("lines")
        )
        keyed = lines.withColumn("month", struct(*MONTH))
        baskets = totals.join(
            count_distinct_keys(keyed, "order_id", "baskets", ["month"]), "month"
        )
    else:
        baskets = agg_by_month(_with_baskets(orders, lines), *_basket_aggregates())
    monthly = (
        agg_by_month(orders, *_order_aggregates())
        .join(agg_by_month(orders, _unique_customers()), "month")
        .join(baskets, "month", "left")
    )
    return _filter_booked_months(monthly.select("month.*", "*").drop("month"))
