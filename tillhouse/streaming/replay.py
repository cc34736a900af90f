"""Backfill a streaming job by replaying archived rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.catalog import Catalog
from tillhouse.functions.dates import instant
from tillhouse.functions.numeric import first_match
from tillhouse.session import run_concurrently, scratch_folder
from tillhouse.sources.change_feed import CHANGE_FEED, MESSAGE_SCHEMA
from tillhouse.sources.tables import LANDED_AT
from tillhouse.storage import files
from tillhouse.storage.table import write_parquet_files
from tillhouse.streaming.micro_batch import read_file_stream

DEFAULT_NUM_DELIVERIES = 3
DELIVERY_COLUMN = "_delivery"


@dataclass(frozen=True)
class Archive:
    """Archived rows with their stream schema and the name of their arrival timestamp column."""

    rows: DataFrame
    schema: str
    arrived_at: str = LANDED_AT

    def write_portions(self, staging_path: str, num_deliveries: int) -> None:
        """Write all rows in one pass, partitioned into ``num_deliveries`` equal arrival intervals."""
        arrival_col = col(self.arrived_at)
        min_ts, max_ts = self.rows.agg(F.min(arrival_col), F.max(arrival_col)).first()
        cutoffs = (
            min_ts and min_ts + (max_ts - min_ts) * (i + 1) / num_deliveries
            for i in range(num_deliveries)
        )
        cases = (
            (arrival_col <= instant(cutoff), i) for i, cutoff in enumerate(cutoffs)
        )
        deliveries_df = self.rows.withColumn(
            DELIVERY_COLUMN, first_match(cases, num_deliveries - 1)
        )
        write_parquet_files(deliveries_df, staging_path, [DELIVERY_COLUMN])

    def deliver(
        self, staging_path: str, delivery_id: int, landing_path: str
    ) -> DataFrame:
        """Publish one staged partition to ``landing_path`` and return a stream over that path."""
        spark = self.rows.sparkSession
        partition_path = f"{staging_path}/{DELIVERY_COLUMN}={delivery_id}"
        if not files.exists(spark, partition_path):
            # An empty file still triggers a batch, so the job creates its tables even with no rows.
            self.rows.limit(0).write.parquet(partition_path)
        files.publish(spark, partition_path, f"{landing_path}/{delivery_id}")
        return read_file_stream(spark, landing_path, self.schema)


def get_change_feed_archive(catalog: Catalog) -> Archive:
    return Archive(
        catalog.control(CHANGE_FEED), MESSAGE_SCHEMA, arrived_at="enqueued_at"
    )


def replay(
    start_query: Callable[..., StreamingQuery],
    *archives: Archive,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay the archives as files in arrival order, running the job after each delivery.

    ``start_query`` takes one stream per archive. The job stops once it has caught up and resumes
    from its checkpoint for the next delivery, just as it would under a scheduler.
    """
    spark = archives[0].rows.sparkSession
    root = scratch_folder(spark, "replay")
    archives_by_path = {
        f"{root}/staged-{index}": archive for index, archive in enumerate(archives)
    }
    run_concurrently(
        spark,
        lambda path: archives_by_path[path].write_portions(path, deliveries),
        archives_by_path,
    )
    for delivery_id in range(deliveries):
        streams = [
            archives_by_path[path].deliver(path, delivery_id, f"{path}-landing")
            for path in archives_by_path
        ]
        start_query(*streams).awaitTermination()
    # Clean up only on success: after a failure, the checkpoint may still reference these files.
    files.remove(spark, root)
