"""Gold layer: the star schema and analytics tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import StructType

from tillhouse.catalog import GOLD_TABLES, Catalog, LakeCatalog, drop_metadata_columns
from tillhouse.jobs.masking import is_erasure_enabled
from tillhouse.jobs.run import Job, Run
from tillhouse.jobs.silver import WRITTEN_IN
from tillhouse.operators.frames import union_all, add_missing_columns, drop_flagged_rows
from tillhouse.operators.joins import KeyRanges
from tillhouse.operators.keys import KeySet
from tillhouse.operators.scd2 import WITHDRAWN
from tillhouse.operators.upsert import upsert
from tillhouse.plans.facts import (
    LINE_INPUT_COLUMNS,
    MONTH,
    fact_sales,
    find_stale_customer_keys,
    find_stale_profits,
)
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.session import interim_scope, materialize, run_concurrently
from tillhouse.sources.change_feed import DELETED
from tillhouse.sources.tables import ORDER_LINES, ORDERS, landed_by
from tillhouse.storage.lake import GOLD, SILVER
from tillhouse.storage.merge import replace_keys
from tillhouse.storage.table import COMPRESSION, Table

FACT, KPIS = "fact_sales", "agg_monthly_kpis"
# The silver tables that the fact table depends on.
FACT_INPUTS = ("order_lines", "sales_orders", "customers", "products")
# The silver table used for each gold job's rows_read metric.
MAIN_INPUTS = {
    "dim_customer": "customers",
    "dim_product": "products",
    "dim_store": "stores",
    FACT: "order_lines",
    KPIS: "sales_orders",
    "cohort_analysis": "sales_orders",
    "customer_segments": "sales_orders",
}
PII_COLUMNS = ("full_name", "first_name", "last_name", "date_of_birth")


def run_gold(run: Run) -> None:
    """Refresh all eight gold tables from the silver layer."""
    catalog = LakeCatalog(run.lake, run.at)

    def build_in_order(table_names: Sequence[str]) -> None:
        for name in table_names:
            if name == FACT:
                build_fact(run, catalog)
            else:
                build_table(run, catalog, name)

    # The KPIs read basket data from the stored fact table. All other tables depend only on silver.
    dependency_chains = [
        [FACT, KPIS],
        *([name] for name in GOLD_TABLES if name not in (FACT, KPIS)),
    ]
    run_concurrently(
        run.spark, build_in_order, dependency_chains, run.settings.parallel_tables
    )


def build_table(
    run: Run,
    inputs: Catalog,
    name: str,
    input_versions: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite and return a gold table, recording the silver ``input_versions`` as its lineage."""
    df = GOLD_TABLES[name](inputs)
    table = run.lake.table(GOLD, name).built_from(input_versions or {})
    if name == "dim_customer" and is_erasure_enabled(run):
        df = df.drop(*PII_COLUMNS)
    with _gold_job(run, name) as job:
        if name in MAIN_INPUTS:
            job.rows_read = inputs.rows_behind(MAIN_INPUTS[name])
        key_ranges = inputs.order_ranges() if name == FACT else None
        if key_ranges:
            df = fact_sales(
                *map(inputs.silver, FACT_INPUTS), key_ranges, inputs.is_stored
            )
        job.rows_written = table.replace(
            df, MONTH if name == FACT else (), arranged=bool(key_ranges)
        )
    return table.read()


def build_fact(run: Run, catalog: LakeCatalog) -> None:
    """Rebuild the fact table, or apply only silver's changes if ``incremental_facts`` is set.

    The table records the silver versions it was built from, so an update also covers loads that
    never reached gold. Without that lineage (e.g. after ``refresh_fact``), it is fully rebuilt.
    """
    latest_versions = {
        name: run.lake.table(SILVER, name).version().number for name in FACT_INPUTS
    }
    fact = run.lake.table(GOLD, FACT).built_from(latest_versions)
    applied = fact.version().inputs
    if not run.settings.incremental_facts or applied.keys() != latest_versions.keys():
        build_table(run, catalog, FACT, latest_versions)
        return
    with _gold_job(run, FACT) as job:
        job.metadata["incremental"] = True
        if applied != latest_versions:
            job.rows_read, job.rows_written = _update_fact(catalog, fact, applied)


@interim_scope()
def refresh_fact(run: Run, inputs: Catalog, since: datetime) -> None:
    """Merge the orders and order lines that landed after ``since`` into the fact table.

    Only changed lines and lines of changed orders are rebuilt. Their old rows are deleted from any
    month partition containing them, so a line can move or be removed. Other partitions are not
    rewritten. Cost and customer key changes propagate to older lines on the next load.
    """
    with run.job("gold_fact_sales_refresh", GOLD, target=f"gold/{FACT}") as job:
        raw_lines = inputs.raw(ORDER_LINES)
        raw_orders = inputs.raw(ORDERS)
        is_new = ~landed_by(since)
        changed_order_ids = KeySet(raw_orders.filter(is_new).select("order_id"))
        affected_lines = raw_lines.filter(is_new).unionByName(
            changed_order_ids.rows_in(raw_lines)
        )
        line_ids = KeySet(materialize(affected_lines.select("line_id")))

        lines = materialize(
            SILVER_TABLES["order_lines"].build(line_ids.rows_in(raw_lines), run.at)
        )
        matching_orders = KeySet(lines.select("order_id")).rows_in(raw_orders)
        orders = _apply_change_feed(
            run, SILVER_TABLES["sales_orders"].build(matching_orders, run.at)
        )
        updates_df = fact_sales(
            lines, orders, inputs.silver("customers"), inputs.silver("products")
        )
        job.rows_written = replace_keys(
            run.lake.table(GOLD, FACT), line_ids, updates_df
        )


@interim_scope()
def _update_fact(
    catalog: LakeCatalog, fact: Table, applied: Mapping[str, int]
) -> tuple[int, int]:
    """Rebuild the fact rows affected by silver changes since the ``applied`` versions.

    Customer and product changes affect only rows whose stored customer key or profit is stale.
    Return the number of rows read and written.
    """

    def get_changed_keys(name: str) -> DataFrame:
        df = catalog.lake.table(SILVER, name).read()
        df = add_missing_columns(
            df, StructType.fromDDL(f"{WRITTEN_IN} int, {WITHDRAWN} boolean")
        )
        is_changed = (col(WRITTEN_IN) > applied[name]) | col(WITHDRAWN)
        return df.filter(is_changed).select(SILVER_TABLES[name].source.key)

    lines, orders, customers, products = map(catalog.silver, FACT_INPUTS)
    filter_changed_customers = KeySet(get_changed_keys("customers")).rows_in
    candidate_dfs = (
        get_changed_keys("order_lines"),
        KeySet(get_changed_keys("sales_orders")).rows_in(lines),
        find_stale_customer_keys(
            filter_changed_customers(fact.read()), filter_changed_customers(customers)
        ),
        find_stale_profits(
            KeySet(get_changed_keys("products")).rows_in(fact.read()), products
        ),
    )
    line_ids_df = union_all(df.select("line_id") for df in candidate_dfs).distinct()
    line_ids = KeySet(materialize(line_ids_df, compression=COMPRESSION))
    affected_lines = materialize(
        line_ids.rows_in(lines).select(*LINE_INPUT_COLUMNS), compression=COMPRESSION
    )
    matching_orders = KeySet(affected_lines.select("order_id")).rows_in(orders)
    key_ranges = KeyRanges.of("order_id", affected_lines, matching_orders)
    matching_customers = KeySet(matching_orders.select("customer_id")).rows_in(
        customers
    )
    updates_df = fact_sales(
        affected_lines,
        matching_orders,
        matching_customers,
        products,
        key_ranges,
        stored=True,
    )
    return line_ids.size, replace_keys(
        fact, line_ids, updates_df, arranged=bool(key_ranges)
    )


@contextmanager
def _gold_job(run: Run, name: str) -> Iterator[Job]:
    source = f"{SILVER}/{MAIN_INPUTS[name]}" if name in MAIN_INPUTS else None
    with run.job(f"{GOLD}_{name}", GOLD, source, f"{GOLD}/{name}") as job:
        yield job
        run.log_metric(job, "rows_written", job.rows_written, "rows")


def _apply_change_feed(run: Run, orders: DataFrame) -> DataFrame:
    """Apply the CDC upserts and deletes recorded in silver to the extracted orders."""
    silver_table = run.lake.table(SILVER, "sales_orders")
    if DELETED not in silver_table.version().schema.names:
        return orders
    cdc_df = silver_table.read().filter(isnotnull(DELETED))
    return drop_metadata_columns(
        drop_flagged_rows(upsert(orders, cdc_df, ORDERS.key), DELETED)
    )
