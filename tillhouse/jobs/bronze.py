"""Bronze layer: append-only ingestion of raw source rows, with audit columns for lineage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, when

from tillhouse.functions.dates import instant
from tillhouse.jobs.run import Job, Run, logger
from tillhouse.jobs.watermarks import Watermarks
from tillhouse.plans.watermarks import NEVER_LOADED, is_pending, whole_seconds
from tillhouse.quality.schema import SchemaError, Verdict, compare_columns, fits_into
from tillhouse.session import run_concurrently
from tillhouse.settings import WatermarkBasis
from tillhouse.sources.extracts import Source
from tillhouse.sources.tables import LANDED_AT, SOURCES, SourceTable
from tillhouse.statuses import FAIL, WARNING
from tillhouse.storage.lake import BRONZE
from tillhouse.storage.table import WriteStep

VALIDATION_LOG = "schema_validation_log"
PARTITION_COLUMNS = ("_year", "_month")
# Date of the row's change timestamp. Spark's data skipping works on dates but not timestamp_ntz.
CHANGED_ON = "_changed_on"


@dataclass(frozen=True)
class ExtractValidation:
    """An extract's validation result before logging: the accepted rows or the rejection error."""

    rows: DataFrame | None = None
    verdict: Verdict | None = None
    refusal: Exception | None = None


def run_bronze(run: Run, source: Source, tables: Iterable[str] | None = None) -> None:
    """Append each source table's changes since its watermark. Defaults to all five tables.

    A watermark advances only after its rows are written, giving at-least-once delivery. After a
    crash between the two steps, the next run appends the rows again and silver deduplicates them.

    All extracts are validated before any is written. Tables after the first rejected extract are
    skipped, so order lines are never loaded when their orders were rejected.
    """
    table_names = set(tables or SOURCES)
    for name in sorted(table_names - set(SOURCES)):
        logger.warning("skipping %s, which is not a source table", name)
    selected_tables = [table for name, table in SOURCES.items() if name in table_names]
    watermarks = Watermarks(run)

    def extract_and_validate(table: SourceTable) -> ExtractValidation:
        watermark = watermarks.of(table)
        resolved_table = _resolve_watermark_column(run, table)
        try:
            df = source.extract(
                resolved_table,
                None if watermark == NEVER_LOADED else whole_seconds(watermark),
            )
            return _validate_extract(run, resolved_table, df)
        except Exception as error:
            return ExtractValidation(refusal=error)

    validations = {}
    results = run_concurrently(
        run.spark, extract_and_validate, selected_tables, run.settings.parallel_tables
    )
    for table, validation in zip(selected_tables, results, strict=True):
        validations[table] = validation
        if validation.refusal:
            break

    def load_table(table: SourceTable) -> None:
        with _bronze_job(run, table) as job:
            _load_changes(
                run,
                job,
                source,
                watermarks,
                table,
                _accept_or_raise(run, job, validations[table]),
            )

    run_concurrently(run.spark, load_table, validations, run.settings.parallel_tables)


def append_extract(
    run: Run, table: SourceTable, df: DataFrame, source_system: str
) -> None:
    """Validate and append an extract that was pushed rather than pulled by watermark."""
    with _bronze_job(run, table) as job:
        append_rows(
            run,
            job,
            table,
            _accept_or_raise(run, job, _validate_extract(run, table, df)),
            source_system,
            run.at,
        )


def validate_extracts(
    run: Run, extracts: Mapping[str, tuple[SourceTable, DataFrame]]
) -> DataFrame:
    """Validate each extract against its table's schema, then log and return the results."""
    with run.job("schema_validation", BRONZE) as job:
        for name, (table, df) in extracts.items():
            result = compare_columns(
                name, df.schema, table.required, table.declared_types
            )
            _log_validation_result(run, job, result)
    return run.lake.control(VALIDATION_LOG).filter(col("run_id") == job.run_id)


def append_rows(
    run: Run,
    job: Job,
    table: SourceTable,
    df: DataFrame,
    source_system: str,
    at: datetime,
    step: WriteStep | None = None,
) -> None:
    """Add audit columns and append the rows to bronze, counting them in the same pass."""
    df = with_arrival_time(df, at)
    audit_columns = {
        "_extracted_at": instant(at),
        "_source_table": lit(table.qualified_name),
        "_source_system": lit(source_system),
        "_run_id": lit(job.run_id),
        CHANGED_ON: to_date(table.changed_at),
    }
    partition_values = {"_year": at.year, "_month": at.month}
    partition_columns = PARTITION_COLUMNS if table.partitioned else ()
    target = run.lake.table(BRONZE, table.name)
    rows_written = target.append(
        df.withColumns(audit_columns),
        partition_columns,
        step,
        constants=partition_values,
    )
    job.rows_read = job.rows_written = rows_written
    run.log_metric(job, "rows_written", rows_written, "rows")


def _resolve_watermark_column(run: Run, table: SourceTable) -> SourceTable:
    use_arrival_time = run.settings.watermark == WatermarkBasis.ARRIVAL
    return table.dated_by_arrival() if use_arrival_time else table


def _load_changes(
    run: Run,
    job: Job,
    source: Source,
    watermarks: Watermarks,
    table: SourceTable,
    df: DataFrame,
) -> None:
    pending_filter = is_pending(table, watermarks.of(table), run.settings.watermark)
    max_changed_at, max_landed_at = _append_pending(
        run, job, table, df, source.system, pending_filter
    )
    watermarks.advance(table, job.rows_written, max_changed_at, max_landed_at)
    if job.rows_failed:
        message = f"{job.rows_failed} rows lack {_resolve_watermark_column(run, table).changed_at} and were not loaded"
        run.alert(f"Undated rows in {table.name}", message, WARNING)


def _append_pending(
    run: Run,
    job: Job,
    table: SourceTable,
    df: DataFrame,
    source_system: str,
    pending_filter: Column,
) -> list[datetime | None]:
    """Append rows matching ``pending_filter`` and return their latest change and arrival times.

    Rows with a null watermark column are skipped and counted as failed.
    """
    observation = Observation()
    max_timestamps = (
        F.max(when(pending_filter, col(c))).cast("string").alias(c)
        for c in table.recency
    )
    df = with_arrival_time(df, run.at).filter(pending_filter | pending_filter.isNull())
    df = df.observe(
        observation, *max_timestamps, count_if(pending_filter.isNull()).alias("undated")
    )
    append_rows(run, job, table, df.filter(pending_filter), source_system, run.at)
    metrics = observation.get
    job.rows_failed = metrics["undated"]
    return [
        metrics[name] and datetime.fromisoformat(metrics[name])
        for name in table.recency
    ]


def with_arrival_time(df: DataFrame, at: datetime) -> DataFrame:
    """Use the load time as the arrival time if that column is missing, as in direct DB reads."""
    return df if LANDED_AT in df.columns else df.withColumn(LANDED_AT, instant(at))


def _bronze_job(run: Run, table: SourceTable) -> AbstractContextManager[Job]:
    return run.job(
        f"bronze_{table.name}", BRONZE, table.qualified_name, f"bronze/{table.name}"
    )


def _log_validation_result(run: Run, job: Job, result: Verdict) -> None:
    entry = {**asdict(result), "run_id": job.run_id, "validated_at": run.now()}
    run.lake.journal(VALIDATION_LOG).add(entry)


def _validate_extract(run: Run, table: SourceTable, df: DataFrame) -> ExtractValidation:
    """Validate an extract's schema and apply lossless casts to the target types.

    Stored types take precedence over declared types. An extract is rejected if a required column
    is missing or a column's type is incompatible with the stored type.
    """
    stored_schema = run.lake.table(BRONZE, table.name).version().schema
    target_types = {
        field.name: field.dataType for field in (*table.declared_types, *stored_schema)
    }
    mismatched = [
        c for c in df.schema if target_types.get(c.name, c.dataType) != c.dataType
    ]
    castable = [
        c.name for c in mismatched if fits_into(c.dataType, target_types[c.name])
    ]
    incompatible = ",".join(
        c.name
        for c in mismatched
        if c.name in stored_schema.names and c.name not in castable
    )

    result = compare_columns(
        table.name, df.schema, table.required, table.declared_types
    )
    if result.status == FAIL:
        reason = f"lacks {result.missing_columns}"
    elif incompatible:
        reason = f"has changed the type of {incompatible}"
        result = replace(result, status=FAIL, retyped_columns=incompatible)
    else:
        casts = {name: col(f"`{name}`").cast(target_types[name]) for name in castable}
        return ExtractValidation(df.withColumns(casts), result)
    return ExtractValidation(
        None, result, SchemaError(f"the extract of {table.name} {reason}")
    )


def _accept_or_raise(run: Run, job: Job, validation: ExtractValidation) -> DataFrame:
    """Log the validation result under ``job``, then return its rows or raise its error."""
    if validation.verdict:
        _log_validation_result(run, job, validation.verdict)
    if validation.refusal:
        raise validation.refusal
    return validation.rows
