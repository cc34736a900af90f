"""Streaming job that maintains the SCD Type 2 customer history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.masking import mask_for_merge
from tillhouse.jobs.run import Run
from tillhouse.operators.keys import KeySet
from tillhouse.operators.scd2 import VERSION
from tillhouse.plans.history import customer_history
from tillhouse.session import materialize
from tillhouse.sources.tables import CUSTOMERS
from tillhouse.storage.lake import SILVER, STREAMS
from tillhouse.storage.merge import replace_keys
from tillhouse.storage.table import cluster_by_range
from tillhouse.streaming.micro_batch import MicroBatch, start

HISTORY_TABLE = "customer_history"
STATE_SORT_COLUMNS = (CUSTOMERS.key, *CUSTOMERS.recency)


def maintain_history(run: Run, raw_customers: DataFrame) -> StreamingQuery:
    """Merge each batch of customer rows into the SCD Type 2 history, however late they arrive.

    A late row can split, merge or renumber versions, which cannot be derived from the history
    alone. The raw rows are therefore kept in a state table, range-clustered by customer. Each
    batch scans that table once and rebuilds the history of the affected customers.
    """
    state_table = run.lake.table(STREAMS, f"{HISTORY_TABLE}/rows")
    history_table = run.lake.table(SILVER, HISTORY_TABLE)

    def process_batch(batch: MicroBatch) -> None:
        state_table.append(
            cluster_by_range(batch.rows, STATE_SORT_COLUMNS), step=batch.step
        )
        customer_keys = KeySet(batch.rows.select(CUSTOMERS.key))
        affected_df = materialize(customer_keys.rows_in(state_table.read()))
        versions_df = mask_for_merge(run, history_table, customer_history(affected_df))
        batch.job.rows_written = replace_keys(
            history_table,
            customer_keys,
            versions_df,
            [CUSTOMERS.key, VERSION],
            batch.step,
        )

    return start(run, HISTORY_TABLE, SILVER, raw_customers, process_batch)
