"""Approximate distinct buyers per store over any period, rolled up from monthly summaries.

Distinct counts are not additive, but HyperLogLog sketches can be merged. Each sketch takes at
most a few kilobytes regardless of cardinality, and has a standard error of about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.functions.dates import month_label, quarter_label
from tillhouse.plans.facts import MONTH
from tillhouse.plans.orders import is_booked

HLL_LG_CONFIG_K = 14
ALL_TIME = "ALL"


def monthly_summaries(orders: DataFrame) -> DataFrame:
    """Compute the booked order count and an HLL sketch of customer ids per store and month."""
    return (
        orders.filter(is_booked())
        .groupBy("store_id", *MONTH)
        .agg(
            count("*").alias("total_orders"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customer_sketch"),
        )
    )


def buyers_by_period(summaries: DataFrame) -> DataFrame:
    """Roll up each store's summaries by month, quarter, year and all time.

    Order counts are exact; distinct buyer counts are approximate.
    """
    periods = array(
        month_label(*MONTH),
        quarter_label("order_year", ceil(col("order_month") / 3)),
        format_string("%04d", "order_year"),
        lit(ALL_TIME),
    )
    return (
        summaries.withColumn("period", explode(periods))
        .groupBy("store_id", "period")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("customer_sketch")).alias(
                "unique_customers"
            ),
        )
    )
