"""Streaming job that maintains daily KPIs per store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.numeric import money_sum
from tillhouse.jobs.run import Run
from tillhouse.operators.keys import KeySet
from tillhouse.plans.orders import is_booked
from tillhouse.plans.silver import clean_orders
from tillhouse.session import materialize
from tillhouse.sources.tables import ORDERS
from tillhouse.storage.lake import GOLD, STREAMS
from tillhouse.storage.merge import replace_keys, upsert_into
from tillhouse.streaming.micro_batch import MicroBatch, start

DAILY_KPIS_TABLE = "daily_store_kpis"
STORE_DAY_KEY = ("order_day", "store_id")


def maintain_daily_kpis(run: Run, raw_orders: DataFrame) -> StreamingQuery:
    """Maintain booked order counts, unique customers and revenue per day and store.

    A correction can move an order between groups, and a distinct count cannot be decremented.
    Each batch therefore re-aggregates both the previous and the current groups of its orders.
    """
    state_table = run.lake.table(STREAMS, f"{DAILY_KPIS_TABLE}/orders")
    kpi_table = run.lake.table(GOLD, DAILY_KPIS_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        upsert_into(
            state_table,
            ORDERS.latest(batch.rows),
            ORDERS.key,
            ORDERS.recency,
            batch.step,
        )
        order_versions_df = batch.rows
        previous_snapshot = state_table.version_before(batch.step)
        if previous_snapshot.number:
            previous_df = KeySet(batch.rows.select(ORDERS.key)).rows_in(
                state_table.read(previous_snapshot)
            )
            order_versions_df = order_versions_df.unionByName(previous_df)
        group_keys = KeySet(
            materialize(order_versions_df.select(*STORE_DAY_KEY).distinct())
        )
        kpis_df = (
            group_keys.rows_in(state_table.read().filter(is_booked()))
            .groupBy(*STORE_DAY_KEY)
            .agg(
                count("*").alias("total_orders"),
                count_distinct("customer_id").alias("unique_customers"),
                money_sum("total_amount").alias("total_revenue"),
            )
        )
        batch.job.rows_written = replace_keys(
            kpi_table, group_keys, kpis_df, step=batch.step
        )

    orders_df = (
        clean_orders(raw_orders)
        .withColumn("order_day", to_date("order_date"))
        .select(
            ORDERS.key,
            *ORDERS.recency,
            *STORE_DAY_KEY,
            "customer_id",
            "status",
            "total_amount",
        )
    )
    return start(run, DAILY_KPIS_TABLE, GOLD, orders_df, process_batch)
