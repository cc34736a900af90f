"""Audits that reconcile row counts and amounts between the sources and the reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import month_label
from tillhouse.functions.numeric import MONEY_TYPE, money_or_zero, money_sum
from tillhouse.operators.joins import lookup
from tillhouse.plans.facts import MONTH
from tillhouse.plans.orders import is_booked, is_fulfilled, line_totals
from tillhouse.plans.silver import SilverTable


def reconcile_row_counts(raw_df: DataFrame, table: SilverTable) -> DataFrame:
    """Return a one-row breakdown of raw rows into duplicate, superseded, rejected and kept counts.

    Rows with the same id and arrival time are duplicates, so no other columns are compared.
    """
    source = table.source
    versions = raw_df.groupBy(
        source.key, *source.recency, table.is_valid().alias("valid")
    ).count()
    latest_is_valid = (
        max_by("valid", struct(*source.recency)) if table.positive else lit(True)
    )
    key_stats = versions.groupBy(source.key).agg(
        F.sum("count").alias("rows"),
        count("*").alias("versions"),
        latest_is_valid.alias("valid"),
    )
    return key_stats.agg(
        zeroifnull(F.sum("rows")).alias("bronze_rows"),
        zeroifnull(F.sum("rows") - F.sum("versions")).alias("copy_rows"),
        zeroifnull(F.sum("versions") - count("*")).alias("superseded_rows"),
        (count("*") - count_if("valid")).alias("rejected_rows"),
        count_if("valid").alias("silver_rows"),
    )


def known_ids(raw_df: DataFrame, table: SilverTable) -> DataFrame:
    """Return each source id, flagged ``accepted`` if its latest row passes silver validation."""
    key = table.source.key
    deduplicated = (
        table.source.latest(raw_df) if table.positive else raw_df.select(key).distinct()
    )
    return deduplicated.select(key, table.is_valid().alias("accepted"))


def find_orphan_keys(
    child_df: DataFrame, child_key: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key in ``child_df`` that has no parent row in silver.

    ``parents`` maps each relation name to the parent's ``known_ids``. The reason is
    ``rejected`` if the id arrived but failed validation, and ``absent`` if it never arrived.
    """
    checks = []
    for relation, parent_ids in parents.items():
        foreign_key = parent_ids.columns[0]
        child_df = lookup(
            child_df, parent_ids.withColumnRenamed("accepted", relation), foreign_key
        )
        reason = when(col(relation).isNull(), "absent").when(~col(relation), "rejected")
        checks.append(
            struct(
                lit(relation).alias("relation"),
                col(child_key).alias("child_id"),
                col(foreign_key).alias("missing_id"),
                reason.alias("reason"),
            )
        )
    return child_df.select(inline(array(*checks))).filter(col("reason").isNotNull())


def suspicious_orders(orders: DataFrame) -> DataFrame:
    return orders.filter("is_suspicious").select(
        "order_id",
        "order_number",
        "customer_id",
        "store_id",
        "order_date",
        "status",
        "total_amount",
    )


def find_total_mismatches(
    orders: DataFrame, lines: DataFrame, tolerance: int = 1
) -> DataFrame:
    """Return orders whose total differs from the sum of their lines by more than ``tolerance``."""
    difference = (col("total_amount") - col("lines_total")).cast(MONEY_TYPE)
    return (
        orders.select("order_id", "total_amount")
        .join(line_totals(lines), "order_id")
        .withColumn("difference", difference)
        .filter(F.abs("difference") > tolerance)
    )


def revenue_bridge(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile booked order totals to the line amounts of fulfilled orders, by month.

    The ``unexplained`` residual is mostly tax, shipping and order-level discounts.
    """

    def sum_if(amount_col: str, condition: Column) -> Column:
        return money_or_zero(F.sum(when(condition, col(amount_col))))

    has_no_lines = col("line_count").isNull()
    monthly_totals = (
        orders.filter(is_booked())
        .join(line_totals(lines), "order_id", "left")
        .groupBy(*MONTH)
        .agg(
            sum_if("total_amount", lit(True)).alias("order_revenue"),
            sum_if("total_amount", ~is_fulfilled()).alias("processing_revenue"),
            sum_if("lines_total", is_fulfilled()).alias("line_revenue"),
            sum_if("total_amount", is_fulfilled() & has_no_lines).alias(
                "revenue_without_lines"
            ),
        )
    )
    explained = (
        col("processing_revenue") + col("line_revenue") + col("revenue_without_lines")
    )
    return monthly_totals.select(
        month_label(*MONTH).alias("year_month"),
        "*",
        (col("order_revenue") - explained).cast(MONEY_TYPE).alias("unexplained"),
    ).drop(*MONTH)


def profit_restatement(
    sales: DataFrame, old_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Compare monthly booked gross profit using costs from two silver product snapshots.

    Rebuilding the fact table applies current costs to all past sales, and this shows the impact
    on previously reported figures. Lines with a null amount have no profit and are excluded.
    Sales are aggregated by product and month before the join, so bestsellers do not cause skew.
    """
    product_sales = (
        sales.filter(is_booked() & col("line_amount").isNotNull())
        .groupBy(*MONTH, "product_id")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            money_sum("line_amount").alias("revenue"),
        )
    )
    for name, products in (("cost_before", old_products), ("cost_after", new_products)):
        costs = products.select("product_id", col("cost_price").alias(name))
        product_sales = product_sales.join(costs, "product_id", "left").withColumn(
            name, zeroifnull(name)
        )

    def sum_profit(cost_col: str) -> Column:
        return money_sum(col("revenue") - col("units") * col(cost_col))

    is_restated = col("cost_before") != col("cost_after")
    return product_sales.groupBy(month_label(*MONTH).alias("year_month")).agg(
        F.sum("lines").alias("line_count"),
        F.sum(when(is_restated, col("lines")).otherwise(0)).alias("restated_lines"),
        count_if(is_restated).alias("restated_products"),
        sum_profit("cost_before").alias("profit_before"),
        sum_profit("cost_after").alias("profit_after"),
    )
