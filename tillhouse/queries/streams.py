"""Backfill each streaming job from archived rows and return its target table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import Catalog, open_catalog
from tillhouse.jobs.quality import get_active_rules
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import load_table
from tillhouse.operators.frames import drop_flagged_rows
from tillhouse.session import interim_scope, materialize
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.change_feed import DELETED
from tillhouse.sources.tables import CUSTOMERS, ORDER_LINES, ORDERS, SourceTable
from tillhouse.storage.lake import BRONZE, GOLD, SILVER
from tillhouse.streaming import customers, facts, ingest, kpis, orders, quality
from tillhouse.streaming.replay import Archive, get_change_feed_archive, replay

CHANGED_ORDER_COLUMNS = (
    "customer_id",
    "store_id",
    "order_date",
    "status",
    "total_amount",
)


def stream_bronze_ingest(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Append order line files to bronze with exactly-once semantics across restarts."""
    run = Run.into(spark, output, as_of)
    archive = _build_archive(open_catalog(spark, path), ORDER_LINES)
    replay(partial(ingest.ingest_files, run, ORDER_LINES), archive)
    bronze_df = run.lake.table(BRONZE, ORDER_LINES.name).read()
    return bronze_df.select(*archive.rows.columns, "_source_table", "_batch_id")


def stream_orders_upsert(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Clean each micro-batch and upsert it into the silver orders table."""
    run = Run.into(spark, output, as_of)
    replay(
        partial(orders.upsert_orders, run),
        _build_archive(open_catalog(spark, path), ORDERS),
    )
    silver_df = run.lake.table(SILVER, "sales_orders").read()
    return silver_df.select(
        "order_id",
        "order_number",
        "customer_id",
        "store_id",
        "order_date",
        "status",
        "shipping_cost",
        "discount_pct",
        "total_amount",
        "payment_method",
        "is_suspicious",
        "order_year",
        "order_month",
        "last_modified",
    )


def stream_customers_scd2(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Maintain the SCD Type 2 customer history from a stream, handling late-arriving changes."""
    run = Run.into(spark, output, as_of)
    replay(
        partial(customers.maintain_history, run),
        _build_archive(open_catalog(spark, path), CUSTOMERS),
    )
    return run.lake.table(SILVER, customers.HISTORY_TABLE).read()


def stream_change_feed_ingest(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Ingest order CDC messages and return each one's validation result and, if valid, payload."""
    run = Run.into(spark, output, as_of)
    replay(
        partial(ingest.ingest_change_feed, run),
        get_change_feed_archive(open_catalog(spark, path)),
    )
    valid_df = run.lake.table(BRONZE, ingest.ORDER_CHANGES).read()
    quarantined_df = run.lake.table(BRONZE, ingest.QUARANTINE).read()
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True).select(
        "message_id", "order_id", "verdict", "op", "lsn", *CHANGED_ORDER_COLUMNS
    )


def stream_change_feed_merge(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the silver orders table in LSN order."""
    run = Run.into(spark, output, as_of)
    catalog = open_catalog(spark, path, as_of)
    load_table(run, orders.SILVER_ORDERS, catalog.raw(ORDERS))
    replay(partial(orders.merge_change_feed, run), get_change_feed_archive(catalog))
    non_deleted_df = drop_flagged_rows(
        run.lake.table(SILVER, "sales_orders").read(), DELETED
    )
    return non_deleted_df.select(
        "order_id", *CHANGED_ORDER_COLUMNS, non_deleted_df["_lsn"].alias("lsn")
    )


def stream_fact_sales(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Maintain a sales fact table from line and order streams, regardless of arrival order."""
    run = Run.into(spark, output, as_of)
    catalog = open_catalog(spark, path, as_of)
    with interim_scope():
        product_costs = materialize(
            catalog.silver("products").select("product_id", "cost_price")
        )
        job = partial(facts.maintain_fact, run, products=product_costs)
        replay(
            job, _build_archive(catalog, ORDER_LINES), _build_archive(catalog, ORDERS)
        )
    return run.lake.table(GOLD, facts.LIVE_FACT_TABLE).read()


def stream_order_kpis(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Maintain daily orders, buyers and revenue per store, handling updates and cancellations."""
    run = Run.into(spark, output, as_of)
    replay(
        partial(kpis.maintain_daily_kpis, run),
        _build_archive(open_catalog(spark, path), ORDERS),
    )
    return run.lake.table(GOLD, kpis.DAILY_KPIS_TABLE).read()


def stream_dq_monitor(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Validate each incoming order extract against the stored data quality rules."""
    run = Run.into(spark, output, as_of)
    catalog = open_catalog(spark, path, as_of)
    job = partial(
        quality.monitor_extracts, run, ORDERS, rules=get_active_rules(catalog)
    )
    replay(job, _build_archive(catalog, ORDERS))
    return (
        quality.get_extract_results_table(run.lake, ORDERS)
        .read()
        .drop(quality.LANDED_ON)
    )


def _build_archive(catalog: Catalog, table: SourceTable) -> Archive:
    return Archive(catalog.raw(table), table.schema)
