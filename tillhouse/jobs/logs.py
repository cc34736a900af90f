"""Log table maintenance: importing historical entries, enforcing retention and compacting files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from tillhouse.functions.dates import instant
from tillhouse.functions.json_text import merge_json_objects
from tillhouse.jobs.run import Job, Run
from tillhouse.session import run_concurrently
from tillhouse.settings import AUDIT_RETENTION_DAYS
from tillhouse.storage.journal import REVISION
from tillhouse.storage.lake import CONTROL, JOURNAL_SCHEMAS, Lake
from tillhouse.storage.table import cluster_by_range

# The timestamp column of each audit log.
LOG_TIME_COLUMNS = {
    "execution_log": "started_at",
    "error_log": "occurred_at",
    "data_quality_log": "run_at",
    "job_metrics": "recorded_at",
}
# These logs are also compacted, but their entries never expire.
PERMANENT_LOG_TIME_COLUMNS = {
    "load_watermarks": "updated_at",
    "alerts": "raised_at",
    "schema_validation_log": "validated_at",
}


def import_logs(lake: Lake, logs: Mapping[str, DataFrame]) -> None:
    """Append external entries to the lake's logs without duplicating existing IDs."""

    def import_log(name: str) -> None:
        if name in JOURNAL_SCHEMAS:
            lake.journal(name).add_rows(logs[name].withColumn(REVISION, lit(0)))
            return
        table, df = lake.table(CONTROL, name), logs[name]
        table.append(
            df.join(table.read(), "log_id", "left_anti") if table.exists() else df
        )

    run_concurrently(lake.spark, import_log, logs)


def update_finished_run_metadata(
    lake: Lake, is_finished: Column, extra_metadata: Column
) -> None:
    """Merge a JSON object into the metadata of the logged runs matching ``is_finished``.

    This is the bulk equivalent, for stored entries, of updating ``Job.metadata`` on a running job.
    """
    log = lake.journal("execution_log")
    merged_metadata = merge_json_objects(col("metadata"), extra_metadata)
    updates = {"metadata": merged_metadata, REVISION: col(REVISION) + 1}
    log.add_rows(log.read_with_revisions().filter(is_finished).withColumns(updates))


def run_log_maintenance(run: Run, days: int = AUDIT_RETENTION_DAYS) -> Job:
    """Delete audit entries older than ``days`` as of the run time, and compact all logs.

    Entries with a null timestamp are retained. Each log is updated atomically, and other jobs can
    keep logging concurrently.
    """
    cutoff = instant(run.at - timedelta(days=days))

    def compact_log(name: str) -> int:
        if name in PERMANENT_LOG_TIME_COLUMNS:
            return run.lake.journal(name).fold(
                lit(True), PERMANENT_LOG_TIME_COLUMNS[name]
            )
        time_column = LOG_TIME_COLUMNS[name]
        is_retained = isnull(time_column) | (col(time_column) >= cutoff)
        if name in JOURNAL_SCHEMAS:
            return run.lake.journal(name).fold(is_retained, time_column)
        table = run.lake.table(CONTROL, name)
        return table.rewrite(
            lambda df: cluster_by_range(df.filter(is_retained), [time_column])
        )

    with run.job("log_upkeep", CONTROL, metadata={"days": days}) as job:
        job.rows_written = sum(
            run_concurrently(
                run.spark, compact_log, LOG_TIME_COLUMNS | PERMANENT_LOG_TIME_COLUMNS
            )
        )
    return job
