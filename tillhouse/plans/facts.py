"""Sales fact table: one row per valid order line with a matching order of any status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tillhouse.functions.dates import date_key
from tillhouse.functions.text import pack_digest, surrogate_key, unpack_digest
from tillhouse.operators.joins import KeyRanges, lookup
from tillhouse.operators.keys import KeySet
from tillhouse.operators.scd2 import current_versions

MONTH = ("order_year", "order_month")

# ``shipping_cost`` is an order-level value repeated on each line; sum it only once per order.
FACT_COLUMNS = (
    "line_id",
    "order_id",
    "order_number",
    "customer_id",
    "customer_sk",
    "store_id",
    "product_id",
    "order_date_key",
    "order_date",
    "order_year",
    "order_month",
    "status",
    "payment_method",
    "quantity",
    "unit_price",
    "discount_amt",
    "line_amount",
    "gross_profit",
    "shipping_cost",
)
# Silver order line columns required to build the fact table.
LINE_INPUT_COLUMNS = (
    "line_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amt",
)


def line_total() -> Column:
    """Return the line total net of discount, or null if the discount is null."""
    return (col("quantity") * col("unit_price") - col("discount_amt")).cast(
        "decimal(22,2)"
    )


def sales_lines(
    lines: DataFrame, orders: DataFrame, ranges: KeyRanges | None = None
) -> DataFrame:
    """Join silver lines to silver orders, keeping the line's column when names collide."""
    orders = orders.withColumn("order_date_key", date_key("order_date"))
    return _join_orders(
        lines.withColumn("line_amount", col("line_total_calc")), orders, ranges
    )


def with_gross_profit(
    lines: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Add gross profit and product attributes to silver lines, treating a null cost as 0."""
    lines = _with_cost(lines, products, *attributes)
    return lines.withColumn("gross_profit", _gross_profit(col("line_total_calc")))


def with_customer_key(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the current ``customer_sk``, falling back to a hash of the id for missing customers."""
    orders = _with_packed_key(orders, customers)
    return orders.withColumn("customer_sk", _unpacked_key()).drop("_packed_key")


def fact_sales(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    ranges: KeyRanges | None = None,
    stored: bool = False,
) -> DataFrame:
    """Build the sales fact from silver. Customers join to orders, which have fewer rows than lines.

    If ``ranges`` is given, the output is range-partitioned by order id. Ids increase over time, so
    each task covers few months and the wide result can be written by month without a shuffle.
    ``stored`` inputs are cheap to rescan, so lines and orders are range-partitioned directly.
    """
    if ranges and stored:
        keys = _packed_keys(customers)
        orders = ranges.spread_with(
            _drop_overlapping_columns(orders, lines), keys, "customer_id"
        )
        sales = _join_orders_and_costs_by_range(lines, orders, products, ranges)
    else:
        orders = _with_packed_key(orders, customers)
        sales = _join_orders(_with_cost(lines, products), orders, ranges)
    # Compute derived columns after the joins to avoid shuffling them.
    derived_columns = {
        "customer_sk": _unpacked_key(),
        "order_date_key": date_key("order_date"),
        "line_amount": line_total(),
        "gross_profit": _gross_profit(line_total()),
    }
    return sales.withColumns(derived_columns).select(*FACT_COLUMNS)


def find_stale_customer_keys(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return existing fact rows whose customer surrogate key has changed or no longer exists."""
    existing = facts.select(
        "line_id", "customer_id", col("customer_sk").alias("stored")
    )
    return with_customer_key(existing, customers).filter(
        col("customer_sk") != col("stored")
    )


def find_stale_profits(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return existing fact rows whose gross profit differs when recomputed at the current cost."""
    amounts = col("line_amount").alias("line_total_calc"), col("gross_profit").alias(
        "stored"
    )
    existing = facts.select("line_id", "product_id", "quantity", *amounts)
    return with_gross_profit(existing, products).filter(
        col("gross_profit") != col("stored")
    )


def _join_orders(
    lines: DataFrame, orders: DataFrame, ranges: KeyRanges | None = None
) -> DataFrame:
    orders = _drop_overlapping_columns(orders, lines)
    return (
        ranges.join(lines, orders)
        if ranges
        else lookup(lines, orders, "order_id", "inner")
    )


def _drop_overlapping_columns(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.drop(*set(lines.columns) & set(orders.columns) - {"order_id"})


def _join_orders_and_costs_by_range(
    lines: DataFrame,
    partitioned_orders: DataFrame,
    products: DataFrame,
    ranges: KeyRanges,
) -> DataFrame:
    """Join lines to orders and costs, shuffling lines once regardless of the product count."""
    costs = products.select("product_id", "cost_price")
    if KeySet(costs).is_small:
        sales = ranges.join_spread(ranges.spread(lines), partitioned_orders)
        return sales.join(broadcast(costs), "product_id", "left")
    return ranges.join_spread(
        ranges.spread_with(lines, costs, "product_id"), partitioned_orders
    )


def _with_cost(lines: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    return lookup(
        lines, products.select("product_id", "cost_price", *attributes), "product_id"
    )


def _gross_profit(amount: Column) -> Column:
    cost = coalesce(col("quantity") * col("cost_price"), lit(0))
    return (amount - cost).cast("decimal(23,2)")


def _with_packed_key(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup(orders, _packed_keys(customers), "customer_id")


def _packed_keys(customers: DataFrame) -> DataFrame:
    packed_key = pack_digest("customer_sk").alias("_packed_key")
    return current_versions(customers).select("customer_id", packed_key)


def _unpacked_key() -> Column:
    return coalesce(unpack_digest("_packed_key"), surrogate_key("customer_id"))
