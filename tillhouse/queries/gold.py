"""Queries that build individual gold tables and incrementally refresh the stored fact table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tillhouse.catalog import open_catalog
from tillhouse.functions.numeric import money_sum
from tillhouse.jobs.gold import FACT, build_table, refresh_fact
from tillhouse.jobs.run import Run
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import KeyRanges
from tillhouse.plans.facts import MONTH, fact_sales
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.session import interim_scope
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.tables import landed_by
from tillhouse.storage.lake import GOLD


def gold_dim_customer(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the customer dimension from current records, with full name and age group."""
    return _build_gold_table(spark, path, "dim_customer", as_of, output)


def gold_dim_product(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the product dimension, with margin categories."""
    return _build_gold_table(spark, path, "dim_product", as_of, output)


def gold_dim_store(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the store dimension, including closed stores."""
    return _build_gold_table(spark, path, "dim_store", as_of, output)


def gold_fact_sales(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the sales fact at order line grain, with dimension keys, amount and gross profit."""
    return _build_gold_table(spark, path, "fact_sales", as_of, output)


def gold_agg_monthly_kpis(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build monthly KPIs for orders, revenue, buyers, baskets, repeat rate and lifetime value."""
    return _build_gold_table(spark, path, "agg_monthly_kpis", as_of, output)


def gold_cohort_analysis(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the table of monthly retention by first-purchase cohort."""
    return _build_gold_table(spark, path, "cohort_analysis", as_of, output)


def gold_customer_segments(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the table of each buyer's recency, frequency and monetary scores and RFM segment."""
    return _build_gold_table(spark, path, "customer_segments", as_of, output)


def fact_sales_month_refresh(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Apply the latest nightly extract to the prior day's fact table and compare monthly totals."""
    run = Run.into(spark, output, as_of)
    catalog = open_catalog(spark, path, as_of)
    yesterday = as_of - timedelta(days=1)
    raw_dfs = {
        table: catalog.raw(table.source).filter(landed_by(yesterday))
        for table in (SILVER_TABLES["order_lines"], SILVER_TABLES["sales_orders"])
    }
    key_ranges = KeyRanges.of("order_id", *raw_dfs.values())
    customers = catalog.silver("customers")
    products = catalog.silver("products")
    with interim_scope():
        lines, orders = (
            table.build(raw_dfs[table], yesterday, arranged=True) for table in raw_dfs
        )
        previous_fact = fact_sales(
            lines, orders, customers, products, key_ranges, stored=True
        )
        before = run.publish(
            GOLD, FACT, previous_fact, MONTH, arranged=bool(key_ranges)
        )
    refresh_fact(run, catalog, since=yesterday)
    after = run.lake.table(GOLD, FACT).read()

    is_after = col("moment") == "after"
    amount = col("line_amount")
    return (
        union_labelled({"before": before, "after": after}, "moment")
        .groupBy(*MONTH)
        .agg(
            count_if(~is_after).alias("lines_before"),
            count_if(is_after).alias("lines_after"),
            money_sum(when(~is_after, amount)).alias("revenue_before"),
            money_sum(when(is_after, amount)).alias("revenue_after"),
            count_if(is_after & (col("status") == "Delivered")).alias(
                "delivered_lines_after"
            ),
        )
    )


def _build_gold_table(
    spark: SparkSession, path: str, name: str, as_of: datetime, output: str | None
) -> DataFrame:
    return build_table(
        Run.into(spark, output, as_of), open_catalog(spark, path, as_of), name
    )
