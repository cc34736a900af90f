"""Initial loads and incremental merges for individual silver tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.catalog import LakeCatalog, open_catalog
from tillhouse.functions.dates import instant
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import CREATED_AT, UPDATED_AT, load_table
from tillhouse.operators.masking import mask_columns, masked_in
from tillhouse.operators.scd2 import CURRENT, END, START, VERSION, current_versions
from tillhouse.plans.history import CUSTOMER_TRACKING, PERSONAL_COLUMNS
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.settings import DEFAULT_AS_OF, DEFAULT_PREVIOUS_LOAD
from tillhouse.sources.tables import landed_by
from tillhouse.storage.lake import SILVER


def silver_customers(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load each customer's latest row, standardised, with email validity, age and surrogate key."""
    return _load_silver_table(spark, path, "customers", as_of, output)


def silver_products(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load each product's latest row if its price is valid, with margin and standardised text."""
    return _load_silver_table(spark, path, "products", as_of, output)


def silver_stores(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load one standardised row per store, including closed stores."""
    return _load_silver_table(spark, path, "stores", as_of, output)


def silver_sales_orders(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load each order's latest row, clean shipping and discount, and flag suspicious orders."""
    return _load_silver_table(spark, path, "sales_orders", as_of, output)


def silver_order_lines(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load each order line's latest row if its quantity and price are positive, with its total."""
    return _load_silver_table(spark, path, "order_lines", as_of, output)


def customers_scd2_merge(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Merge the current load into the SCD Type 2 customer history loaded at ``previous``."""
    tracking = CUSTOMER_TRACKING
    return _merge(spark, path, "customers", as_of, previous, output).select(
        tracking.key,
        VERSION,
        "customer_sk",
        *tracking.refreshed,
        *tracking.tracked,
        "postal_code",
        START,
        END,
        CURRENT,
    )


def products_upsert(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Upsert the current load and label each product as inserted, updated or kept."""
    return _merge(spark, path, "products", as_of, previous, output).select(
        "product_id",
        "product_code",
        "product_name",
        "category",
        "unit_price",
        "cost_price",
        "margin_pct",
        "is_active",
        "last_modified",
        "merge_action",
    )


def orders_upsert(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Upsert the current load and label each order as inserted, updated or kept."""
    return _merge(spark, path, "sales_orders", as_of, previous, output).select(
        "order_id",
        "order_number",
        "customer_id",
        "store_id",
        "order_date",
        "shipped_date",
        "status",
        "total_amount",
        "payment_method",
        "is_suspicious",
        "order_year",
        "order_month",
        "last_modified",
        "merge_action",
    )


def order_lines_upsert(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Upsert the current load and label each order line as inserted, updated or kept."""
    return _merge(spark, path, "order_lines", as_of, previous, output).select(
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amt",
        "line_total_calc",
        "last_modified",
        "merge_action",
    )


def customers_pii_masking(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    columns: Sequence[str] = PERSONAL_COLUMNS,
    output: str | None = None,
) -> DataFrame:
    """Publish customers with ``columns`` hashed so analysts can join on them without seeing PII."""
    customers = current_versions(
        open_catalog(spark, path, as_of).silver("customers")
    ).select(
        "customer_id", "email", "phone", "email_valid", "is_active", "last_modified"
    )
    run = Run.into(spark, output, as_of)
    unmasked_columns = set(columns) - masked_in(customers.schema)
    return run.publish(
        SILVER, "masked_customers", mask_columns(customers, unmasked_columns)
    )


def _load_silver_table(
    spark: SparkSession, path: str, name: str, as_of: datetime, output: str | None
) -> DataFrame:
    run = Run.into(spark, output, as_of)
    table = SILVER_TABLES[name]
    load_table(run, table, open_catalog(spark, path).raw(table.source))
    return LakeCatalog(run.lake).silver(name)


def _merge(
    spark: SparkSession,
    path: str,
    name: str,
    as_of: datetime,
    previous: datetime,
    output: str | None,
) -> DataFrame:
    first_run = Run.into(spark, output, previous)
    table = SILVER_TABLES[name]
    raw_df = open_catalog(spark, path).raw(table.source)
    load_table(first_run, table, raw_df.filter(landed_by(previous)))
    load_table(
        Run(first_run.lake, as_of),
        table,
        raw_df,
        arrivals=raw_df.filter(~landed_by(previous)),
    )
    merge_action = (
        when(col(CREATED_AT) == instant(as_of), "inserted")
        .when(col(UPDATED_AT) == instant(as_of), "updated")
        .otherwise("kept")
    )
    return (
        first_run.lake.table(SILVER, name)
        .read()
        .withColumn("merge_action", merge_action)
    )
