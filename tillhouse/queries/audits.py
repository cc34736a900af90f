"""Audits of completeness and consistency between sources, layers and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_catalog
from tillhouse.jobs.watermarks import WATERMARKS
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.upsert import upsert
from tillhouse.plans import audits, watermarks
from tillhouse.plans.facts import sales_lines
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.settings import DEFAULT_PREVIOUS_LOAD
from tillhouse.sources.tables import landed_by


def row_count_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile each source's raw row count with duplicate, superseded, rejected and kept rows."""
    catalog = open_catalog(spark, path)
    counts_by_source = {
        table.source.name: audits.reconcile_row_counts(catalog.raw(table.source), table)
        for table in SILVER_TABLES.values()
    }
    return union_labelled(counts_by_source, "table_name")


def fk_orphans(spark: SparkSession, path: str) -> DataFrame:
    """Find silver orders and lines that reference a missing customer, store, order or product."""
    catalog = open_catalog(spark, path)

    def get_ids(table_name: str) -> DataFrame:
        table = SILVER_TABLES[table_name]
        return audits.known_ids(catalog.raw(table.source), table)

    order_refs = {
        "order_customer": get_ids("customers"),
        "order_store": get_ids("stores"),
    }
    line_refs = {
        "line_order": get_ids("sales_orders"),
        "line_product": get_ids("products"),
    }
    orphans = audits.find_orphan_keys(
        catalog.silver("sales_orders"), "order_id", order_refs
    )
    return orphans.unionByName(
        audits.find_orphan_keys(catalog.silver("order_lines"), "line_id", line_refs)
    )


def late_rows_audit(spark: SparkSession, path: str) -> DataFrame:
    """Report late-arriving rows per extract that a strict change-time watermark would miss."""
    return watermarks.late_rows(open_catalog(spark, path).all_raw())


def watermark_status(spark: SparkSession, path: str) -> DataFrame:
    """Report each source's stored watermark, latest change time and pending rows."""
    catalog = open_catalog(spark, path)
    return watermarks.watermark_status(catalog.control(WATERMARKS), catalog.all_raw())


def order_total_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Find orders whose total differs from the sum of their lines by more than 1."""
    catalog = open_catalog(spark, path)
    return audits.find_total_mismatches(
        catalog.silver("sales_orders"), catalog.silver("order_lines")
    )


def suspicious_orders(spark: SparkSession, path: str) -> DataFrame:
    """Find orders that have a zero total but are not cancelled."""
    return audits.suspicious_orders(open_catalog(spark, path).silver("sales_orders"))


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Break down the monthly revenue difference between order totals and line amounts."""
    catalog = open_catalog(spark, path)
    return audits.revenue_bridge(
        catalog.silver("sales_orders"), catalog.silver("order_lines")
    )


def profit_restatement(
    spark: SparkSession, path: str, previous: datetime = DEFAULT_PREVIOUS_LOAD
) -> DataFrame:
    """Restate the monthly profit reported at ``previous`` using costs that have arrived since."""
    catalog = open_catalog(spark, path)
    lines, orders, products = (
        table.build(catalog.raw(table.source).filter(landed_by(previous)), previous)
        for table in map(SILVER_TABLES.get, ("order_lines", "sales_orders", "products"))
    )
    # Upsert as a load does, so a product keeps its existing row if its update is rejected.
    updated_products = upsert(products, catalog.silver("products"), "product_id")
    return audits.profit_restatement(
        sales_lines(lines, orders), products, updated_products
    )
