"""Order status filters and the per-order and per-customer aggregates shared across plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.numeric import money_sum

# Statuses of dispatched orders. Only these count towards lifetime value and segmentation.
FULFILLED = ("Delivered", "Shipped")
# Statuses of confirmed sales. These count towards revenue and retention.
BOOKED = (*FULFILLED, "Processing")


def is_booked() -> Column:
    return col("status").isin(*BOOKED)


def is_fulfilled() -> Column:
    return col("status").isin(*FULFILLED)


def buyers(orders: DataFrame) -> DataFrame:
    """Aggregate fulfilled orders per customer: count, total spend, and first and last date."""
    return (
        orders.filter(is_fulfilled())
        .groupBy("customer_id")
        .agg(
            count("*").alias("frequency"),
            money_sum("total_amount").alias("monetary"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Count and sum silver lines per order, so the result joins one-to-one to orders."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        money_sum("line_total_calc").alias("lines_total"),
    )
