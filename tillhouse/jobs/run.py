"""Pipeline run context, with audit logging of job executions, errors, metrics and alerts."""

from __future__ import annotations

import logging
import time
import traceback
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.records import Record, to_json
from tillhouse.settings import Settings, utc_now
from tillhouse.statuses import CRITICAL, FAILED, RUNNING, SKIPPED, SUCCESS
from tillhouse.storage.journal import REVISION
from tillhouse.storage.lake import BRONZE, Lake

logger = logging.getLogger("tillhouse")


def _new_id() -> int:
    return uuid.uuid4().int % 2**62


@dataclass
class Job:
    """A job's entry in the execution log. The job updates the row counts while it runs.

    Attributes:
        metadata: JSON-serialisable values. Keys set during the job are added to the initial ones.
    """

    job_name: str
    run_id: str
    job_type: str
    layer: str
    attempt: int
    started_at: datetime
    source_table: str | None = None
    target_table: str | None = None
    rows_read: int = 0
    rows_written: int = 0
    rows_skipped: int = 0
    rows_failed: int = 0
    metadata: dict[str, object] = field(default_factory=dict)
    log_id: int = field(default_factory=_new_id)

    def entry(self) -> Record:
        return {**asdict(self), "metadata": to_json(self.metadata)}


@dataclass(frozen=True)
class Run:
    """Context shared by all jobs in a pipeline run.

    Attributes:
        at: The logical run timestamp written to the data. Set it to rerun or backfill.
        attempt: The attempt number of the current stage.
        id: Included in each job's ``run_id`` to distinguish runs with the same timestamp.
    """

    lake: Lake
    at: datetime = field(default_factory=utc_now)
    settings: Settings = field(default_factory=Settings)
    attempt: int = 1
    id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    _began: float = field(default_factory=time.monotonic, repr=False)

    @classmethod
    def into(cls, spark: SparkSession, root: str | None, at: datetime) -> Run:
        """Create a run on the lake at ``root``, or a new lake in the session's shared folder."""
        return cls(Lake(spark, root) if root else Lake.scratch(spark), at)

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def elapsed(self) -> timedelta:
        return timedelta(seconds=time.monotonic() - self._began)

    def now(self) -> datetime:
        return self.at + self.elapsed()

    @contextmanager
    def job(
        self,
        name: str,
        layer: str,
        source: str | None = None,
        target: str | None = None,
        metadata: Record | None = None,
    ) -> Iterator[Job]:
        """Log a job as running, then record its final status on exit. Exceptions are re-raised."""
        job = replace(
            self._new_job(name, layer, source, target), metadata=dict(metadata or {})
        )
        self._record("execution_log", {**job.entry(), "status": RUNNING, REVISION: 0})
        try:
            yield job
        except BaseException as error:
            self._close(job, FAILED, str(error))
            self.log_error(job, error)
            raise
        self._close(job, SUCCESS)

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table in a logged job and return the stored rows."""
        table = self.lake.table(layer, name)
        with self.job(f"{layer}_{name}", layer, target=f"{layer}/{name}") as job:
            job.rows_written = table.replace(df, partition_by, arranged=arranged)
            self.log_metric(job, "rows_written", job.rows_written, "rows")
        return table.read()

    def skip(self, stage: str) -> None:
        """Log a stage as skipped, with no attempts."""
        self._close(replace(self._new_job(stage, stage), attempt=0), SKIPPED)

    def log_error(
        self, job: Job, error: BaseException, severity: str = CRITICAL
    ) -> None:
        self._record(
            "error_log",
            {
                "error_id": _new_id(),
                "run_id": job.run_id,
                "job_name": job.job_name,
                "error_type": type(error).__name__,
                "severity": severity,
                "error_message": str(error),
                "stack_trace": "".join(traceback.format_exception(error)),
                "source_table": job.source_table,
                "target_table": job.target_table,
                "is_resolved": False,
                "occurred_at": self.now(),
            },
        )

    def log_metric(self, job: Job, name: str, value: float | None, unit: str) -> None:
        now = self.now()
        self._record(
            "job_metrics",
            {
                "metric_id": _new_id(),
                "run_id": job.run_id,
                "job_name": job.job_name,
                "metric_date": now.date(),
                "metric_name": name,
                "metric_value": value,
                "metric_unit": unit,
                "layer": job.layer,
                "recorded_at": now,
            },
        )

    def log_duration(self, name: str) -> None:
        """Log the run's total elapsed time as a metric."""
        job = self._new_job(name, "all")
        self.log_metric(
            job, "total_duration_seconds", self.elapsed().total_seconds(), "seconds"
        )

    def alert(self, subject: str, message: str, severity: str = CRITICAL) -> None:
        """Store an alert and emit it via ``logging``, for any attached email or chat handlers."""
        logger.getChild("alerts").log(
            logging.getLevelName(severity), "%s: %s", subject, message
        )
        self._record(
            "alerts",
            {
                "subject": subject,
                "message": message,
                "severity": severity,
                "raised_at": self.now(),
            },
        )

    def _new_job(
        self,
        name: str,
        layer: str,
        source: str | None = None,
        target: str | None = None,
    ) -> Job:
        run_id = f"{name}-{self.at:%Y%m%dT%H%M%S}-{self.id}-{uuid.uuid4().hex[:8]}"
        job_type = "ingestion" if layer == BRONZE else "transformation"
        return Job(
            name, run_id, job_type, layer, self.attempt, self.now(), source, target
        )

    def _close(self, job: Job, status: str, error_message: str | None = None) -> None:
        now = self.now()
        outcome = {
            "status": status,
            "completed_at": now,
            "duration_seconds": (now - job.started_at).total_seconds(),
            "error_message": error_message,
        }
        logger.info("%s: %s, %d rows written", job.job_name, status, job.rows_written)
        self._record("execution_log", {**job.entry(), **outcome, REVISION: 1})

    def _record(self, journal_name: str, record: Record) -> None:
        """Append to a journal, catching write errors so they never fail a job or mask its error."""
        try:
            self.lake.journal(journal_name).add(record)
        except Exception:
            logger.exception("could not write to %s", journal_name)
