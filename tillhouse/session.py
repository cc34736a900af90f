"""Spark session setup, shared scratch storage, and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Hot keys are common in retail data, so use lower skew thresholds than Spark's defaults.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A load has hundreds of stages, and a stream reruns its stages in every micro-batch. These
    # settings avoid recompiling the generated code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_interim_folders: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "interim_folders", default=None
)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    builder = builder.config(map={**SESSION_DEFAULTS, **(options or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return folder or sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def interim_folder(spark: SparkSession) -> str:
    """Return a scratch path, registered for cleanup with the active ``interim_scope``, if any."""
    folder = scratch_folder(spark, "interim")
    if (tracked_folders := _interim_folders.get()) is not None:
        tracked_folders.append((spark, folder))
    return folder


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back to truncate their lineage.

    Unlike a checkpoint, Parquet gives the planner accurate size statistics, so downstream joins
    broadcast the result exactly when it is small enough.
    """
    spark = rows.sparkSession
    folder = interim_folder(spark)
    rows.write.parquet(folder, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def interim_scope() -> Iterator[None]:
    """Track the interim folders created in this scope and delete them on exit.

    They are no longer needed, and may contain PII that is masked in the persisted tables.
    """
    tracked_folders: list[tuple[SparkSession, str]] = []
    token = _interim_folders.set(tracked_folders)
    try:
        yield
    finally:
        _interim_folders.reset(token)
        for spark, folder in tracked_folders:
            files.remove(spark, folder)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so small Spark jobs use idle cores.

    All items finish before the first error, if any, is raised. With a single worker, items run
    sequentially and processing stops at the first error.
    """
    if workers == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
