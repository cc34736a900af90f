"""Registry of streaming jobs by name, each reading from its landing zone folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import LakeCatalog
from tillhouse.jobs.quality import get_active_rules
from tillhouse.jobs.run import Run
from tillhouse.sources.change_feed import CHANGE_FEED, MESSAGE_SCHEMA
from tillhouse.sources.tables import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    SOURCES,
    SourceTable,
)
from tillhouse.streaming import customers, facts, ingest, kpis, orders, quality
from tillhouse.streaming.micro_batch import read_file_stream


@dataclass(frozen=True)
class LandingZone:
    """A folder with a subfolder of Parquet files for each source and for the change feed."""

    spark: SparkSession
    path: str

    def rows(self, table: SourceTable) -> DataFrame:
        return read_file_stream(self.spark, f"{self.path}/{table.name}", table.schema)

    def messages(self) -> DataFrame:
        return read_file_stream(
            self.spark, f"{self.path}/{CHANGE_FEED}", MESSAGE_SCHEMA
        )


def _start_bronze_stream(
    table: SourceTable, run: Run, landing: LandingZone
) -> StreamingQuery:
    return ingest.ingest_files(run, table, landing.rows(table))


def _start_quality_stream(
    table: SourceTable, run: Run, landing: LandingZone
) -> StreamingQuery:
    rules = get_active_rules(LakeCatalog(run.lake))
    return quality.monitor_extracts(run, table, landing.rows(table), rules)


def _start_live_fact_stream(run: Run, landing: LandingZone) -> StreamingQuery:
    products_df = LakeCatalog(run.lake).silver("products")
    return facts.maintain_fact(
        run, landing.rows(ORDER_LINES), landing.rows(ORDERS), products_df
    )


STREAM_JOBS: dict[str, Callable[[Run, LandingZone], StreamingQuery]] = {
    **{
        f"bronze_{name}": partial(_start_bronze_stream, table)
        for name, table in SOURCES.items()
    },
    **{
        f"quality_{name}": partial(_start_quality_stream, table)
        for name, table in SOURCES.items()
    },
    "order_changes": lambda run, landing: ingest.ingest_change_feed(
        run, landing.messages()
    ),
    "silver_sales_orders": lambda run, landing: orders.upsert_orders(
        run, landing.rows(ORDERS)
    ),
    "customer_history": lambda run, landing: customers.maintain_history(
        run, landing.rows(CUSTOMERS)
    ),
    "daily_store_kpis": lambda run, landing: kpis.maintain_daily_kpis(
        run, landing.rows(ORDERS)
    ),
    "silver_order_changes": lambda run, landing: orders.merge_change_feed(
        run, landing.messages()
    ),
    "live_fact_sales": _start_live_fact_stream,
}
