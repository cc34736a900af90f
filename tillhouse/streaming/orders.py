"""Streaming jobs that upsert silver orders from extracts or CDC messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import merge_rows
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.frames import add_missing_columns
from tillhouse.plans.silver import SILVER_TABLES, clean_orders
from tillhouse.sources.change_feed import DELETE_OP, DELETED, LOG_POSITION
from tillhouse.sources.tables import LANDED_AT, ORDERS
from tillhouse.storage.lake import SILVER
from tillhouse.streaming.ingest import store_messages
from tillhouse.streaming.micro_batch import MicroBatch, start

SILVER_ORDERS = SILVER_TABLES["sales_orders"]


def upsert_orders(run: Run, raw_orders: DataFrame) -> StreamingQuery:
    """Clean each batch and upsert it into silver. Older versions never overwrite newer ones."""

    def process_batch(batch: MicroBatch) -> None:
        now = run.now()
        orders_df = SILVER_ORDERS.build(batch.rows, now)
        merge_rows(run, batch.job, SILVER_ORDERS, orders_df, now, batch.step)

    return start(run, "silver_sales_orders", SILVER, raw_orders, process_batch)


def merge_change_feed(run: Run, messages: DataFrame) -> StreamingQuery:
    """Store CDC messages in bronze and apply them to the silver orders in source log order.

    An order written from a message stores that message's log position, so neither an older message
    nor any extract can overwrite it. Deleted orders remain as tombstones, excluded from gold and
    reports, so late data cannot reinsert them. Columns missing from the messages are set to null.
    """
    cdc_exprs = (col("lsn"), col("message_id"), col("op") == DELETE_OP)
    cdc_columns = dict(zip((*LOG_POSITION, DELETED), cdc_exprs, strict=True))

    def process_batch(batch: MicroBatch) -> None:
        valid_df = store_messages(run, batch).withColumns(
            {**cdc_columns, LANDED_AT: col("enqueued_at")}
        )
        latest_df = latest_per_key(valid_df, [ORDERS.key], LOG_POSITION)
        schema = ORDERS.declared_types
        orders_df = clean_orders(
            add_missing_columns(latest_df, schema).select(*schema.names, *cdc_columns)
        )
        merge_rows(run, batch.job, SILVER_ORDERS, orders_df, run.now(), batch.step)

    return start(run, "silver_order_changes", SILVER, messages, process_batch)
