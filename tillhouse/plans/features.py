"""Point-in-time correct purchase features for each customer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
)

from tillhouse.functions.dates import instant
from tillhouse.functions.numeric import money_sum
from tillhouse.operators.dedup import latest_at_cutoffs
from tillhouse.plans.orders import is_fulfilled
from tillhouse.plans.silver import clean_orders
from tillhouse.sources.tables import LANDED_AT, ORDERS

RECENT_DAYS = 90


def feature_snapshots(
    raw_orders: DataFrame, snapshots: Sequence[datetime]
) -> DataFrame:
    """Compute features per snapshot and customer from fulfilled orders placed before the snapshot.

    Each snapshot uses the order versions available at that time. Excluding late-arriving
    cancellations and corrections prevents data leakage and training-serving skew.
    """
    versions = latest_at_cutoffs(
        raw_orders, ORDERS.key, ORDERS.recency, LANDED_AT, snapshots
    )
    first = col("first_cutoff")
    last = col("last_cutoff")
    valid_snapshots = F.slice(
        array(*map(instant, snapshots)), first + 1, last - first + 1
    )
    order_age_days = datediff("snapshot", "order_date")
    return (
        clean_orders(versions)
        .filter(is_fulfilled())
        .withColumn("snapshot", explode(valid_snapshots))
        .filter(col("order_date") < col("snapshot"))
        .groupBy(col("snapshot").cast("date").alias("snapshot_date"), "customer_id")
        .agg(
            F.min(order_age_days).alias("recency_days"),
            F.max(order_age_days).alias("tenure_days"),
            count("*").alias("frequency"),
            count_if(order_age_days <= RECENT_DAYS).alias(f"orders_{RECENT_DAYS}d"),
            count_distinct("store_id").alias("store_count"),
            money_sum("total_amount").alias("monetary"),
        )
    )
