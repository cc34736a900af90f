"""Silver transformations: deduplicate raw records to one standardised row per id."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, trim, when, year

from tillhouse.functions.dates import age_in_years, date_literal
from tillhouse.functions.numeric import rounded_ratio
from tillhouse.functions.text import (
    is_email,
    lower_case,
    surrogate_key,
    title_case,
    upper_case,
)
from tillhouse.operators.frames import insert_columns_after
from tillhouse.plans.facts import MONTH, line_total
from tillhouse.sources.tables import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    STORES,
    SourceTable,
)


def standardise(rows: DataFrame, **formatters: Callable[[str], Column]) -> DataFrame:
    """Apply the given formatter to each named string column."""
    return rows.withColumns(
        {name: formatter(name) for name, formatter in formatters.items()}
    )


def standardise_customers(rows: DataFrame) -> DataFrame:
    """Standardise customer strings, except phone and street, where case and spacing can matter."""
    return standardise(
        rows,
        first_name=title_case,
        last_name=title_case,
        email=lower_case,
        city=title_case,
        country=upper_case,
        gender=upper_case,
        loyalty_tier=title_case,
    )


def clean_customers(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Standardise strings and add a surrogate key, an email validity flag and age at ``as_of``."""
    return insert_columns_after(
        standardise_customers(rows),
        customer_id=surrogate_key("customer_id", "email").alias("customer_sk"),
        email=is_email("email").alias("email_valid"),
        date_of_birth=age_in_years("date_of_birth", date_literal(as_of)).alias("age"),
    )


def clean_products(rows: DataFrame) -> DataFrame:
    """Standardise strings and add margin as a percentage of price if cost and price are above 0."""
    price = col("unit_price")
    cost = col("cost_price")
    margin = when(
        (cost > 0) & (price > 0), rounded_ratio((price - cost) * 100, price, 18, 2)
    )
    rows = standardise(
        rows,
        product_code=upper_case,
        product_name=trim,
        category=title_case,
        subcategory=title_case,
        brand=trim,
    )
    return insert_columns_after(rows, cost_price=margin.alias("margin_pct"))


def clean_stores(rows: DataFrame) -> DataFrame:
    return standardise(
        rows,
        store_code=upper_case,
        store_name=trim,
        city=title_case,
        country=upper_case,
    )


def clean_orders(rows: DataFrame) -> DataFrame:
    """Standardise strings, reset out-of-range shipping and discounts to 0, and add date parts.

    An order is flagged as suspicious if its total is zero and it is not cancelled.
    """
    shipping = col("shipping_cost")
    discount = col("discount_pct")
    rows = standardise(
        rows, order_number=upper_case, status=title_case, payment_method=title_case
    )
    return rows.withColumns(
        {
            "shipping_cost": when(shipping < 0, 0)
            .otherwise(shipping)
            .cast("decimal(8,2)"),
            "discount_pct": (
                when(~discount.between(0, 100), 0)
                .otherwise(discount)
                .cast("decimal(5,2)")
            ),
            "is_suspicious": (col("status") != "Cancelled")
            & (col("total_amount") == 0),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
        }
    )


def clean_order_lines(rows: DataFrame) -> DataFrame:
    """Add the line total after discount, which is null if the discount is null."""
    return insert_columns_after(
        rows, discount_amt=line_total().alias("line_total_calc")
    )


@dataclass(frozen=True)
class SilverTable:
    """Specification for building a silver table from its source.

    Attributes:
        clean: Row-level cleaning function that takes the rows and the load time.
        positive: Columns that must be greater than zero, or the row is rejected.
        partition_by: Partition columns of the stored table.
    """

    name: str
    source: SourceTable
    clean: Callable[[DataFrame, datetime], DataFrame]
    positive: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def is_valid(self) -> Column:
        condition = lit(True)
        for name in self.positive:
            condition &= col(name) > 0
        return condition

    def build(
        self, raw: DataFrame, as_of: datetime, arranged: bool = False
    ) -> DataFrame:
        """Clean the latest row per id. Rejected rows do not fall back to an older version."""
        return self.from_latest(self.source.latest(raw, arranged), as_of)

    def from_latest(self, latest: DataFrame, as_of: datetime) -> DataFrame:
        return self.clean(latest.filter(self.is_valid()), as_of)


SILVER_TABLES = {
    table.name: table
    for table in (
        SilverTable("customers", CUSTOMERS, clean_customers),
        SilverTable(
            "products", PRODUCTS, lambda rows, _: clean_products(rows), ("unit_price",)
        ),
        SilverTable("stores", STORES, lambda rows, _: clean_stores(rows)),
        SilverTable(
            "sales_orders",
            ORDERS,
            lambda rows, _: clean_orders(rows),
            partition_by=MONTH,
        ),
        SilverTable(
            "order_lines",
            ORDER_LINES,
            lambda rows, _: clean_order_lines(rows),
            ("quantity", "unit_price"),
        ),
    )
}
