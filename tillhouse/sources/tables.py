"""Table definitions for the order database's nightly extracts.

Each extract contains one version of each changed id and is stamped with its arrival time, so an
id can appear in many extracts. Rows with the same id and arrival time are exact duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.dates import instant
from tillhouse.operators.dedup import latest_per_key_clustered, latest_per_key

LANDED_AT = "landed_at"
DATABASE_SCHEMA = "dbo"


def landed_by(as_of: datetime) -> Column:
    """Return a predicate matching raw rows that arrived at or before ``as_of``."""
    return col(LANDED_AT) <= instant(as_of)


@dataclass(frozen=True)
class SourceTable:
    """Definition of a table in the order database.

    Attributes:
        key: Primary key column.
        required: Required columns. An extract missing any of them is rejected.
        schema: Expected extract schema, as DDL.
        changed_at: Column holding the row's last change time.
        partitioned: Whether the bronze table is partitioned by extraction year and month.
    """

    name: str
    key: str
    required: tuple[str, ...]
    schema: str
    changed_at: str = "last_modified"
    partitioned: bool = True

    @property
    def qualified_name(self) -> str:
        return f"{DATABASE_SCHEMA}.{self.name}"

    @property
    def watermark_name(self) -> str:
        return f"src_{self.name}"

    @property
    def recency(self) -> tuple[str, str]:
        """Version ordering columns. Arrival breaks ties, as some updates keep the change time."""
        return self.changed_at, LANDED_AT

    @property
    def declared_types(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def dated_by_arrival(self) -> SourceTable:
        """Return a copy that detects new rows by arrival time instead of change time."""
        return replace(
            self, changed_at=LANDED_AT, required=(*self.required, *self.recency)
        )

    def latest(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Return the latest row per key, clustered by key range for writing if ``arranged``."""
        if arranged:
            return latest_per_key_clustered(df, self.key, self.recency)
        return latest_per_key(df, [self.key], self.recency)


CUSTOMERS = SourceTable(
    name="customers",
    key="customer_id",
    required=("customer_id", "email", "last_modified"),
    schema="""
        customer_id bigint, first_name string, last_name string, email string, phone string,
        address_line1 string, address_line2 string, city string, country string,
        postal_code string, date_of_birth date, gender string, loyalty_tier string,
        created_at timestamp_ntz, last_modified timestamp_ntz, is_active boolean,
        landed_at timestamp_ntz""",
)

PRODUCTS = SourceTable(
    name="products",
    key="product_id",
    required=("product_id", "product_code", "unit_price"),
    schema="""
        product_id bigint, product_code string, product_name string, category string,
        subcategory string, brand string, unit_price decimal(10,2), cost_price decimal(10,2),
        weight_kg decimal(8,3), is_active boolean, created_at timestamp_ntz,
        last_modified timestamp_ntz, landed_at timestamp_ntz""",
)

STORES = SourceTable(
    name="stores",
    key="store_id",
    required=("store_id", "store_code"),
    schema="""
        store_id bigint, store_code string, store_name string, store_type string, city string,
        region string, country string, manager_name string, open_date date, is_active boolean,
        created_at timestamp_ntz, landed_at timestamp_ntz""",
    changed_at="created_at",
    partitioned=False,
)

ORDERS = SourceTable(
    name="sales_orders",
    key="order_id",
    required=("order_id", "customer_id", "order_date"),
    schema="""
        order_id bigint, order_number string, customer_id bigint, store_id bigint,
        order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz,
        status string, shipping_cost decimal(8,2), discount_pct decimal(5,2),
        tax_amount decimal(10,2), total_amount decimal(12,2), payment_method string,
        notes string, created_at timestamp_ntz, last_modified timestamp_ntz,
        landed_at timestamp_ntz""",
)

ORDER_LINES = SourceTable(
    name="sales_order_lines",
    key="line_id",
    required=("line_id", "order_id", "product_id", "quantity"),
    schema="""
        line_id bigint, order_id bigint, product_id bigint, quantity int,
        unit_price decimal(10,2), discount_amt decimal(10,2), created_at timestamp_ntz,
        last_modified timestamp_ntz, landed_at timestamp_ntz""",
)

# In load order: each table follows the tables it references.
SOURCES = {
    table.name: table for table in (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_LINES)
}
