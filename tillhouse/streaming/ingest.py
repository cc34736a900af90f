"""Exactly-once streaming ingestion of source rows and change messages into bronze."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.bronze import append_rows
from tillhouse.jobs.run import Run
from tillhouse.session import materialize
from tillhouse.sources.change_feed import OK, parse_messages
from tillhouse.sources.tables import SourceTable
from tillhouse.storage.lake import BRONZE
from tillhouse.storage.table import COMPRESSION
from tillhouse.streaming.micro_batch import MicroBatch, start

ORDER_CHANGES = "order_changes"
QUARANTINE = "order_changes_quarantine"


def ingest_files(run: Run, table: SourceTable, stream: DataFrame) -> StreamingQuery:
    """Append a source's rows to its bronze table with audit columns and their ``_batch_id``."""

    def process_batch(batch: MicroBatch) -> None:
        df = batch.rows.withColumn("_batch_id", lit(batch.step.number).cast("bigint"))
        append_rows(run, batch.job, table, df, "file_stream", run.now(), batch.step)

    return start(run, f"bronze_{table.name}", BRONZE, stream, process_batch)


def ingest_change_feed(run: Run, messages: DataFrame) -> StreamingQuery:
    """Store valid messages as typed changes and quarantine the rest with their body and verdict."""
    return start(run, ORDER_CHANGES, BRONZE, messages, partial(store_messages, run))


def store_messages(run: Run, batch: MicroBatch) -> DataFrame:
    """Append a batch's messages to the bronze or quarantine table and return the valid ones.

    Parsing is far more expensive than reading, so the result is materialized. The input is
    repartitioned first because its few compressed files would otherwise limit parallelism.
    """
    messages_df = batch.rows.repartition("message_id")
    parsed_df = materialize(parse_messages(messages_df), compression=COMPRESSION)
    valid_df = parsed_df.filter(col("verdict") == OK)
    invalid_df = parsed_df.filter(col("verdict") != OK).select(
        *batch.rows.columns, "verdict"
    )
    job = batch.job
    job.rows_written = run.lake.table(BRONZE, ORDER_CHANGES).append(
        valid_df, step=batch.step
    )
    job.rows_skipped = run.lake.table(BRONZE, QUARANTINE).append(
        invalid_df, step=batch.step
    )
    return valid_df
