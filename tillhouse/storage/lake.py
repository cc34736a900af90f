"""Data lake layout: the bronze, silver and gold layers and their control metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import scratch_folder
from tillhouse.storage import files
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import TARGET_FILE_BYTES, Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
CONTROL = "control"
MODELS = "models"
STREAMS = "streams"
TABLE_AREAS = (BRONZE, SILVER, GOLD, CONTROL, STREAMS)

JOURNAL_SCHEMAS = {
    "load_watermarks": """
        table_name string, last_watermark timestamp_ntz, last_run_at timestamp_ntz,
        rows_extracted bigint, status string, updated_at timestamp_ntz,
        max_change_time timestamp_ntz""",
    "execution_log": """
        log_id bigint, run_id string, job_name string, job_type string, layer string,
        source_table string, target_table string, status string, attempt int, rows_read bigint,
        rows_written bigint, rows_skipped bigint, rows_failed bigint, started_at timestamp_ntz,
        completed_at timestamp_ntz, duration_seconds decimal(10,3), error_message string,
        metadata string""",
    "error_log": """
        error_id bigint, run_id string, job_name string, error_type string, severity string,
        error_message string, stack_trace string, source_table string, target_table string,
        record_count bigint, is_resolved boolean, resolution_notes string,
        occurred_at timestamp_ntz, resolved_at timestamp_ntz""",
    "job_metrics": """
        metric_id bigint, run_id string, job_name string, metric_date date, metric_name string,
        metric_value decimal(20,4), metric_unit string, layer string,
        recorded_at timestamp_ntz""",
    "alerts": "subject string, message string, severity string, raised_at timestamp_ntz",
    "schema_validation_log": """
        table_name string, expected_columns string, actual_columns string,
        missing_columns string, extra_columns string, retyped_columns string, status string,
        run_id string, validated_at timestamp_ntz""",
}
JOURNAL_KEYS = {
    "load_watermarks": "table_name",
    "execution_log": "log_id",
    "error_log": "error_id",
    "job_metrics": "metric_id",
}


@dataclass(frozen=True)
class Lake:
    """A data lake under one ``root`` on shared storage. Jobs persist no state outside it."""

    spark: SparkSession
    root: str
    file_bytes: int = TARGET_FILE_BYTES

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared folder."""
        return cls(spark, scratch_folder(spark, "lake"))

    def exists(self) -> bool:
        """Return whether any job has run here, since every job writes to the control logs."""
        return files.exists(self.spark, f"{self.root}/{CONTROL}")

    def path(self, area: str, name: str) -> str:
        return f"{self.root}/{area}/{name}"

    def table(self, area: str, name: str) -> Table:
        return Table(self.spark, self.path(area, name), self.file_bytes)

    def journal(self, name: str) -> Journal:
        path = self.path(CONTROL, name)
        return Journal(self.spark, path, JOURNAL_SCHEMAS[name], JOURNAL_KEYS.get(name))

    def control(self, name: str) -> DataFrame:
        """Read a control dataset by name, whether it is stored as a journal or a table."""
        store = (
            self.journal(name) if name in JOURNAL_SCHEMAS else self.table(CONTROL, name)
        )
        return store.read()
