"""SCD Type 2 customer history, versioned by event time rather than load time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.dates import month_label
from tillhouse.functions.numeric import money_sum
from tillhouse.operators import scd2
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.operators.timeline import Timeline, find_hot_keys
from tillhouse.plans.dimensions import UNKNOWN
from tillhouse.plans.facts import MONTH
from tillhouse.plans.orders import is_booked
from tillhouse.plans.silver import standardise_customers
from tillhouse.session import materialize
from tillhouse.sources.tables import CUSTOMERS, LANDED_AT

CUSTOMER_TRACKING = scd2.ChangeTracking(
    key=CUSTOMERS.key,
    tracked=("email", "address_line1", "city", "country", "loyalty_tier"),
    refreshed=("first_name", "last_name", "phone"),
)
PERSONAL_COLUMNS = ("email", "phone")
NO_HISTORY = "No history"


def customer_states(raw: DataFrame) -> DataFrame:
    """Deduplicate by customer and change time, keeping the last ingested row, then standardise."""
    deduplicated = latest_per_key(
        raw, [CUSTOMERS.key, CUSTOMERS.changed_at], [LANDED_AT]
    )
    return standardise_customers(deduplicated)


def customer_history(raw: DataFrame) -> DataFrame:
    """Build the full SCD2 customer history from raw rows, with no gaps or overlaps."""
    return scd2.build_history(customer_states(raw), CUSTOMER_TRACKING, _timeline(raw))


def customer_change_log(raw: DataFrame) -> DataFrame:
    """Return the old and new values of the columns changed in each ``customer_history`` version."""
    return scd2.change_log(customer_states(raw), CUSTOMER_TRACKING, _timeline(raw))


def erasure_requests(raw: DataFrame) -> DataFrame:
    """Return the ids of customers whose latest row is inactive, which signals an erasure request."""
    return CUSTOMERS.latest(raw).filter(~col("is_active")).select(CUSTOMERS.key)


def erase(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Close each requester's current version at ``erased_at`` and flag all versions as erased."""
    is_erased = isnotnull("erased_at")
    should_close = is_erased & col(scd2.CURRENT)
    updates = {
        scd2.END: when(should_close, col("erased_at")).otherwise(col(scd2.END)),
        scd2.CURRENT: col(scd2.CURRENT) & ~is_erased,
        "is_erased": is_erased,
    }
    return (
        lookup(history, requests, CUSTOMERS.key).withColumns(updates).drop("erased_at")
    )


def sales_by_tier_at_order_time(
    orders: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Aggregate booked sales by month and the customer's loyalty tier as of the order time.

    Orders and tier changes are unioned into one timeline per customer and the tier is
    forward-filled. This avoids a range join, which would compare each of a customer's orders
    with each of their versions.
    """
    # Tier changes have a null order id, so they sort before orders with the same timestamp.
    tier_changes = customer_states(raw_customers).select(
        "customer_id",
        col(CUSTOMERS.changed_at).alias("at"),
        coalesce("loyalty_tier", lit(UNKNOWN)).alias("loyalty_tier"),
    )
    purchases = orders.filter(is_booked()).select(
        "customer_id", col("order_date").alias("at"), "order_id", "total_amount", *MONTH
    )
    events = materialize(purchases.unionByName(tier_changes, allowMissingColumns=True))
    timeline = Timeline(
        "customer_id", ["at", "order_id"], find_hot_keys(events, "customer_id")
    )
    return (
        timeline.fill_forward(timeline.cut(events), "loyalty_tier")
        .filter(col("order_id").isNotNull())
        .groupBy(
            *MONTH, coalesce("loyalty_tier", lit(NO_HISTORY)).alias("loyalty_tier")
        )
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customer_id").alias("unique_customers"),
            money_sum("total_amount").alias("total_revenue"),
        )
        .select(month_label(*MONTH).alias("year_month"), "*")
        .drop(*MONTH)
    )


def _timeline(raw: DataFrame) -> Timeline:
    return Timeline(
        CUSTOMERS.key, [CUSTOMERS.changed_at], find_hot_keys(raw, CUSTOMERS.key)
    )
