"""Common interface for reading tables, whether stored in a lake or derived from extracts."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import add_missing_columns, drop_flagged_rows
from tillhouse.operators.joins import KeyRanges, lookup
from tillhouse.operators.scd2 import current_versions, create_initial_versions
from tillhouse.plans import cohorts, dimensions, facts, kpis, segments
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.change_feed import DELETED
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.sources.tables import CUSTOMERS, LANDED_AT, SOURCES, SourceTable
from tillhouse.storage.lake import BRONZE, GOLD, SILVER, Lake
from tillhouse.storage.table import MissingTableError

GOLD_TABLES: dict[str, Callable[[Catalog], DataFrame]] = {
    "dim_date": lambda c: dimensions.dim_date(c.spark, c.as_of),
    "dim_customer": lambda c: dimensions.dim_customer(c.silver("customers"), c.as_of),
    "dim_product": lambda c: dimensions.dim_product(c.silver("products")),
    "dim_store": lambda c: dimensions.dim_store(c.silver("stores")),
    "fact_sales": lambda c: facts.fact_sales(
        *map(c.silver, ("order_lines", "sales_orders", "customers", "products"))
    ),
    "agg_monthly_kpis": lambda c: kpis.monthly_kpis(
        c.silver("sales_orders"), c.basket_lines(), c.is_stored
    ),
    "cohort_analysis": lambda c: cohorts.cohort_analysis(c.silver("sales_orders")),
    "customer_segments": lambda c: segments.customer_segments(
        c.silver("sales_orders"), c.as_of
    ),
}


def drop_metadata_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop the underscore-prefixed audit and lineage columns, plus any ``extra_columns``."""
    return df.drop(
        *(name for name in df.columns if name.startswith("_")), *extra_columns
    )


def to_source_rows(table: SourceTable, bronze_df: DataFrame) -> DataFrame:
    """Drop audit columns from bronze rows and add any missing optional columns as nulls."""
    return add_missing_columns(drop_metadata_columns(bronze_df), table.declared_types)


class Catalog(ABC):
    """Read interface for the tables in every layer, excluding metadata columns.

    Attributes:
        is_stored: Whether silver tables are materialized, and therefore cheap to re-read.
    """

    is_stored = False

    def __init__(self, spark: SparkSession, as_of: datetime) -> None:
        self.spark = spark
        self.as_of = as_of

    @abstractmethod
    def raw(self, table: SourceTable) -> DataFrame:
        """Return all raw rows received from a source."""

    @abstractmethod
    def silver(self, name: str) -> DataFrame:
        """Return a cleaned silver table."""

    @abstractmethod
    def stored_behind(self, name: str) -> DataFrame:
        """Return the underlying stored rows scanned to produce a silver table."""

    @abstractmethod
    def gold(self, name: str) -> DataFrame:
        """Return a star schema or analytics table."""

    @abstractmethod
    def control(self, name: str) -> DataFrame:
        """Return a log or control table."""

    @abstractmethod
    def basket_lines(self) -> DataFrame:
        """Return the cheapest table to read with each valid line's ``order_id`` and ``quantity``.

        The order year and month are included only if they are consistent with the silver orders.
        """

    @abstractmethod
    def sales(
        self,
        product: Sequence[str] = (),
        customer: Sequence[str] = (),
        store: Sequence[str] = (),
        profit: bool = True,
    ) -> DataFrame:
        """Return sales facts with the requested dimension attributes, null where unmatched.

        If ``profit`` is False, the ``gross_profit`` column may be omitted.
        """

    def rows_behind(self, name: str) -> int:
        """Count the underlying stored rows scanned to produce a silver table."""
        return self.stored_behind(name).count()

    def order_ranges(self) -> KeyRanges | None:
        """Return the ``order_id`` ranges for joining lines to their orders, if there are any."""
        return KeyRanges.of(
            "order_id", *map(self.stored_behind, ("order_lines", "sales_orders"))
        )

    def all_raw(self) -> dict[SourceTable, DataFrame]:
        return {table: self.raw(table) for table in SOURCES.values()}

    def latest_kpis(self) -> DataFrame:
        """Return the cheapest table to read with the latest month's orders, customers and revenue."""
        return kpis.latest_month_kpis(self.silver("sales_orders"))

    def rule_targets(
        self, layer: str, target_names: Collection[str]
    ) -> dict[str, DataFrame]:
        """Return the current rows of the requested tables in a layer, keyed by rule target name."""
        table_names, read_table = {
            BRONZE: (SOURCES, lambda name: self.raw(SOURCES[name])),
            SILVER: (SILVER_TABLES, lambda name: current_versions(self.silver(name))),
            GOLD: (GOLD_TABLES, self.gold),
        }[layer]
        target_dfs = {}
        for name in table_names:
            target_name = name if layer == BRONZE else f"{layer}_{name}"
            if target_name in target_names:
                with suppress(MissingTableError):
                    target_dfs[target_name] = read_table(name)
        return target_dfs

    def _describe(
        self, df: DataFrame, dimension: str, attributes: Sequence[str]
    ) -> DataFrame:
        if not attributes:
            return df
        join_key = f"{dimension}_id"
        return lookup(
            df, self.gold(f"dim_{dimension}").select(join_key, *attributes), join_key
        )


class LakeCatalog(Catalog):
    """Catalog backed by the tables materialized in a lake."""

    is_stored = True

    def __init__(self, lake: Lake, as_of: datetime = DEFAULT_AS_OF) -> None:
        super().__init__(lake.spark, as_of)
        self.lake = lake

    def raw(self, table: SourceTable) -> DataFrame:
        return to_source_rows(table, self.lake.table(BRONZE, table.name).read())

    def silver(self, name: str) -> DataFrame:
        active_df = drop_flagged_rows(self.lake.table(SILVER, name).read(), DELETED)
        return drop_metadata_columns(active_df, LANDED_AT)

    def stored_behind(self, name: str) -> DataFrame:
        return self.lake.table(SILVER, name).read()

    def gold(self, name: str) -> DataFrame:
        return self.lake.table(GOLD, name).read()

    def control(self, name: str) -> DataFrame:
        return self.lake.control(name)

    def basket_lines(self) -> DataFrame:
        fact = self.lake.table(GOLD, "fact_sales")
        orders = self.lake.table(SILVER, "sales_orders")
        version = fact.version()
        is_current = version.inputs.get("sales_orders") == orders.version().number
        return (
            fact.read(version) if is_current else fact.read(version).drop(*facts.MONTH)
        )

    def latest_kpis(self) -> DataFrame:
        kpi_table = self.lake.table(GOLD, "agg_monthly_kpis")
        return kpi_table.read() if kpi_table.exists() else super().latest_kpis()

    def sales(
        self,
        product: Sequence[str] = (),
        customer: Sequence[str] = (),
        store: Sequence[str] = (),
        profit: bool = True,
    ) -> DataFrame:
        sales_df = self._describe(self.gold("fact_sales"), "product", product)
        return self._describe(
            self._describe(sales_df, "store", store), "customer", customer
        )


class ExtractCatalog(Catalog):
    """Catalog that derives each table from an extract folder as part of the caller's query plan."""

    def __init__(self, folder: ExtractFolder, as_of: datetime = DEFAULT_AS_OF) -> None:
        super().__init__(folder.spark, as_of)
        self.folder = folder

    def raw(self, table: SourceTable) -> DataFrame:
        return self.folder.declared(table)

    def silver(self, name: str) -> DataFrame:
        table = SILVER_TABLES[name]
        df = table.build(self.raw(table.source), self.as_of).drop(LANDED_AT)
        return (
            create_initial_versions(df, self.as_of) if table.source is CUSTOMERS else df
        )

    def stored_behind(self, name: str) -> DataFrame:
        return self.raw(SILVER_TABLES[name].source)

    def gold(self, name: str) -> DataFrame:
        return GOLD_TABLES[name](self)

    def control(self, name: str) -> DataFrame:
        return self.folder.read(name)

    def basket_lines(self) -> DataFrame:
        return self.silver("order_lines")

    def sales(
        self,
        product: Sequence[str] = (),
        customer: Sequence[str] = (),
        store: Sequence[str] = (),
        profit: bool = True,
    ) -> DataFrame:
        # Join each dimension once, before the join to order lines fans out the orders.
        lines_df = self.silver("order_lines")
        orders_df = self.silver("sales_orders")
        if profit or product:
            lines_df = facts.with_gross_profit(
                lines_df, self.gold("dim_product"), *product
            )
        orders_df = self._describe(
            self._describe(orders_df, "store", store), "customer", customer
        )
        return facts.sales_lines(lines_df, orders_df)


def open_catalog(
    spark: SparkSession, path: str, as_of: datetime = DEFAULT_AS_OF
) -> Catalog:
    """Return the catalog for ``path``, which is either a lake root or an extract folder."""
    lake = Lake(spark, path)
    if lake.exists():
        return LakeCatalog(lake, as_of)
    return ExtractCatalog(ExtractFolder(spark, path), as_of)
