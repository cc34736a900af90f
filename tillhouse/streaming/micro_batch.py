"""Shared micro-batch utilities for streaming jobs.

Source rows can arrive months late and must not be dropped, so an event-time watermark could never
evict state. The jobs therefore keep their state in lake tables instead of executor memory. Writes
are idempotent: each commits its batch ID with its rows, so a batch that Spark replays after a
crash performs only the writes that have not been committed yet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.run import Job, Run
from tillhouse.session import interim_scope
from tillhouse.storage.lake import STREAMS
from tillhouse.storage.table import WriteStep

# By default, Spark ignores files over a week older than the latest one, such as restored files.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, the step to pass to every write, and its entry in the run log."""

    rows: DataFrame
    step: WriteStep
    job: Job


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, at most ``files_per_batch`` per trigger."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return reader.schema(schema).parquet(path)


def start(
    run: Run,
    name: str,
    layer: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], object],
) -> StreamingQuery:
    """Start the streaming job ``name``, or resume it from its checkpoint in the lake.

    The query triggers at the run's ``stream_interval``. If that is unset, it processes the
    available data and stops, to be restarted by a scheduler. Every column of ``stream`` is read
    regardless of what ``process_batch`` uses, so select the required columns first.
    """

    def run_batch_job(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset if the checkpoint is lost, but the query ID then changes too.
        query_id = run.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with run.job(
            f"stream_{name}", layer, metadata={"batch": batch_id}
        ) as job, interim_scope():
            job.rows_read = batch_df.count()
            process_batch(MicroBatch(batch_df, WriteStep(query_id, batch_id), job))

    interval = run.settings.stream_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(run_batch_job)
        .option("checkpointLocation", run.lake.path(STREAMS, f"{name}/progress"))
        .trigger(**trigger)
        .start()
    )
