"""Customer analytics: segments, retention, lifetime value, reach, duplicates and features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from tillhouse.catalog import open_catalog
from tillhouse.functions.dates import quarter_starts_spanning, recent_quarter_starts
from tillhouse.jobs.run import Run
from tillhouse.plans import cohorts, lifetime, reach, segments
from tillhouse.plans.duplicates import duplicate_clusters
from tillhouse.plans.features import feature_snapshots
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.tables import CUSTOMERS, LANDED_AT, ORDERS
from tillhouse.storage.lake import GOLD


def segment_distribution(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the customer count and average RFM metrics for each segment."""
    return segments.segment_distribution(
        open_catalog(spark, path, as_of).gold("customer_segments")
    )


def segment_transitions(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count quarter-over-quarter segment transitions using point-in-time snapshots."""
    raw_orders = open_catalog(spark, path).raw(ORDERS)
    # Start from the last snapshot before any order had both been placed and landed.
    (first_order_ts,) = raw_orders.agg(F.min(greatest("order_date", LANDED_AT))).first()
    snapshots = quarter_starts_spanning(min(first_order_ts or as_of, as_of), as_of)
    return segments.segment_transitions(
        feature_snapshots(raw_orders, snapshots), snapshots
    )


def cohort_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Return a dense retention matrix (cohort by months since first order) with heat map bands."""
    return cohorts.cohort_matrix(open_catalog(spark, path).gold("cohort_analysis"))


def cohort_retention_pivot(spark: SparkSession, path: str) -> DataFrame:
    """Pivot retention to one row per cohort and one column per month for spreadsheet export."""
    return cohorts.cohort_pivot(open_catalog(spark, path).gold("cohort_analysis"))


def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Compute repeat purchase rate and exact mean and median LTV by loyalty tier and overall."""
    catalog = open_catalog(spark, path)
    return lifetime.value_by_tier(
        catalog.silver("sales_orders"), catalog.silver("customers")
    )


def approx_ltv_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Compute approximate lifetime value quantiles by first-purchase year and overall."""
    return lifetime.value_quantiles(open_catalog(spark, path).silver("sales_orders"))


def approx_unique_customers(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct buyers per store and period using only stored monthly summaries."""
    summaries = reach.monthly_summaries(
        open_catalog(spark, path).silver("sales_orders")
    )
    stored_summaries = Run.into(spark, output, as_of).publish(
        GOLD, "store_month_buyers", summaries
    )
    return reach.buyers_by_period(stored_summaries)


def duplicate_customer_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone number."""
    return duplicate_clusters(
        CUSTOMERS.latest(open_catalog(spark, path).raw(CUSTOMERS))
    )


def customer_feature_snapshots(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    quarters: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Publish quarterly point-in-time snapshots of each customer's purchase features."""
    raw_orders = open_catalog(spark, path).raw(ORDERS)
    features = feature_snapshots(raw_orders, recent_quarter_starts(as_of, quarters))
    run = Run.into(spark, output, as_of)
    return run.publish(GOLD, "customer_features", features, ["snapshot_date"])
