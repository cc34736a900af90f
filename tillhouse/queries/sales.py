"""Sales reports and business dashboard metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_catalog
from tillhouse.jobs.quality import QUALITY_LOG
from tillhouse.plans import dimensions, history, kpis, sales
from tillhouse.plans.quality_log import latest_pass_rate
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.tables import CUSTOMERS


def sales_by_category_month(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate orders, units, revenue and gross profit by product category and month."""
    return sales.by_category_month(
        open_catalog(spark, path).sales(product=["category"])
    )


def sales_by_store_quarter(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate orders, buyers, revenue, profit and shipping by store and fiscal quarter."""
    catalog = open_catalog(spark, path)
    return sales.by_store_quarter(catalog.sales(), catalog.gold("dim_store"))


def sales_by_customer_profile(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate sales by year, age group, loyalty tier, store type and margin category."""
    sales_df = open_catalog(spark, path, as_of).sales(
        product=["margin_category"],
        customer=["age_group", "loyalty_tier"],
        store=["store_type"],
    )
    return sales.by_customer_profile(sales_df)


def sales_by_segment_category(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate sales by customer segment and product category."""
    catalog = open_catalog(spark, path, as_of)
    sales_df = catalog.sales(product=["category"])
    return sales.by_segment_category(sales_df, catalog.gold("customer_segments"))


def sales_by_tier_at_order_time(spark: SparkSession, path: str) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier at order time."""
    catalog = open_catalog(spark, path)
    return history.sales_by_tier_at_order_time(
        catalog.silver("sales_orders"), catalog.raw(CUSTOMERS)
    )


def daily_sales_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Return daily sales per channel on a continuous date spine, with weekend and holiday flags."""
    catalog = open_catalog(spark, path)
    sales_df = catalog.sales(store=["store_type"], profit=False)
    return sales.daily_calendar(sales_df, catalog.gold("dim_date"))


def kpi_series(spark: SparkSession, path: str) -> DataFrame:
    """Return monthly KPIs, sorted and rounded for charting, with an exact median."""
    catalog = open_catalog(spark, path)
    return kpis.kpi_series(catalog.silver("sales_orders"), catalog.basket_lines())


def dashboard_overview(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest month's headline sales KPIs and the latest data quality pass rate."""
    catalog = open_catalog(spark, path)
    kpis_df = kpis.headline_kpis(catalog.latest_kpis())
    return kpis_df.withColumn(
        "dq_pass_rate", latest_pass_rate(catalog.control(QUALITY_LOG))
    )


def top_margin_products(spark: SparkSession, path: str, limit: int = 10) -> DataFrame:
    """Return the products with the highest margin."""
    return dimensions.top_margin_products(
        open_catalog(spark, path).silver("products"), limit
    )
