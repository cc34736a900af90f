"""Streaming job that maintains a sales fact table from orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.run import Run
from tillhouse.operators.joins import KeyRanges
from tillhouse.operators.keys import KeySet
from tillhouse.plans.facts import sales_lines, with_gross_profit
from tillhouse.plans.silver import SILVER_TABLES, clean_order_lines, clean_orders
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.tables import ORDER_LINES, ORDERS, SourceTable
from tillhouse.storage.lake import GOLD, STREAMS
from tillhouse.storage.merge import replace_keys, upsert_into
from tillhouse.streaming.micro_batch import MicroBatch, start

LIVE_FACT_TABLE = "live_fact_sales"
LIVE_FACT_COLUMNS = (
    "line_id",
    "order_id",
    "customer_id",
    "store_id",
    "product_id",
    "order_date_key",
    "status",
    "quantity",
    "line_amount",
    "gross_profit",
)
# Columns stored in each source's state table, in addition to its key and recency columns.
STATE_COLUMNS = {
    ORDER_LINES: ("order_id", "product_id", "quantity", "unit_price", "discount_amt"),
    ORDERS: ("customer_id", "store_id", "order_date", "status"),
}


def maintain_fact(
    run: Run, raw_lines: DataFrame, raw_orders: DataFrame, products: DataFrame
) -> StreamingQuery:
    """Join lines to orders regardless of which arrives first; ``products`` is a silver lookup.

    Both streams feed one query, so the fact table has a single writer. State tables hold the
    latest record for every line and order, including invalid and unmatched ones, and each batch
    rebuilds the fact rows of the affected orders.
    """
    fact_table = run.lake.table(GOLD, LIVE_FACT_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        affected_order_ids = KeySet(
            materialize(batch.rows.select("order_id").distinct())
        )

        def upsert_state(table: SourceTable) -> DataFrame:
            """Upsert the source's new rows into its state and return the affected orders' state."""
            updates_df = _select_state_columns(
                table, batch.rows.filter(col("source") == table.name)
            )
            state_table = run.lake.table(STREAMS, f"{LIVE_FACT_TABLE}/{table.name}")
            latest_df = table.latest(updates_df, arranged=True)
            upsert_into(
                state_table,
                latest_df,
                table.key,
                table.recency,
                batch.step,
                arranged=True,
            )
            return affected_order_ids.rows_in(state_table.read())

        lines_df, orders_df = run_concurrently(
            run.spark, upsert_state, (ORDER_LINES, ORDERS)
        )
        valid_lines_df = clean_order_lines(
            lines_df.filter(SILVER_TABLES["order_lines"].is_valid())
        )
        ranges = KeyRanges.of("order_id", lines_df, orders_df)
        fact_df = sales_lines(
            with_gross_profit(valid_lines_df, products), orders_df, ranges
        )
        line_ids = KeySet(lines_df.select("line_id"))
        batch.job.rows_written = replace_keys(
            fact_table,
            line_ids,
            fact_df.select(*LIVE_FACT_COLUMNS),
            step=batch.step,
            arranged=bool(ranges),
        )

    lines_df, orders_df = (
        _select_state_columns(table, df).withColumn("source", lit(table.name))
        for table, df in ((ORDER_LINES, raw_lines), (ORDERS, clean_orders(raw_orders)))
    )
    return start(
        run,
        LIVE_FACT_TABLE,
        GOLD,
        lines_df.unionByName(orders_df, allowMissingColumns=True),
        process_batch,
    )


def _select_state_columns(table: SourceTable, df: DataFrame) -> DataFrame:
    return df.select(table.key, *table.recency, *STATE_COLUMNS[table])
