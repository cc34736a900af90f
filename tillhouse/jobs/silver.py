"""Idempotent silver loads: one cleaned row per id, or per SCD Type 2 version for customers."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.catalog import Catalog, LakeCatalog, to_source_rows
from tillhouse.functions.dates import instant
from tillhouse.jobs.bronze import CHANGED_ON, with_arrival_time
from tillhouse.jobs.masking import (
    columns_to_mask,
    has_prior_erasure,
    is_erasure_enabled,
    mask_for_merge,
    mask_stored_table,
)
from tillhouse.jobs.run import Job, Run
from tillhouse.jobs.watermarks import Watermarks
from tillhouse.operators.dedup import plan_clustered_dedup, latest_at_cutoffs
from tillhouse.operators.frames import drop_flagged_rows
from tillhouse.operators.keys import KeySet
from tillhouse.operators.masking import mask_columns, masked_in
from tillhouse.operators.scd2 import (
    VERSION,
    WITHDRAWN,
    create_initial_versions,
    merge_versions,
    pending_changes,
)
from tillhouse.operators.upsert import upsert
from tillhouse.plans.history import CUSTOMER_TRACKING
from tillhouse.plans.silver import SILVER_TABLES, SilverTable
from tillhouse.plans.watermarks import is_pending
from tillhouse.session import interim_scope, materialize, run_concurrently
from tillhouse.sources.change_feed import LOG_POSITION
from tillhouse.sources.extracts import Source
from tillhouse.sources.tables import CUSTOMERS, LANDED_AT
from tillhouse.storage.lake import BRONZE, SILVER
from tillhouse.storage.merge import merge_into
from tillhouse.storage.table import WriteStep

CREATED_AT = "_silver_created_at"
UPDATED_AT = "_silver_updated_at"
RUN_ID = "_run_id"
# The table version that inserted or replaced the row. Unlike the run timestamp, it is monotonic.
WRITTEN_IN = "_written_in"

# Refresh the lineage columns too, so a customer row records which load last updated it.
_TRACKING_WITH_LINEAGE = replace(
    CUSTOMER_TRACKING, refreshed=(*CUSTOMER_TRACKING.refreshed, UPDATED_AT, RUN_ID)
)


def run_silver(run: Run, inputs: Catalog | None = None) -> None:
    """Load all five silver tables from bronze, or from the raw tables in ``inputs`` if given."""

    def load(table: SilverTable) -> None:
        if inputs is None:
            load_from_bronze(run, table)
        else:
            load_table(run, table, inputs.raw(table.source))

    run_concurrently(
        run.spark, load, SILVER_TABLES.values(), run.settings.parallel_tables
    )


def load_table(
    run: Run, table: SilverTable, raw: DataFrame, arrivals: DataFrame | None = None
) -> None:
    """Clean ``raw`` and merge it into silver, limited to the ids in ``arrivals`` if given."""
    with _silver_job(run, table) as job:
        _clean_and_merge(run, job, table, raw, arrivals)


def load_from_bronze(run: Run, table: SilverTable) -> None:
    """Incrementally merge the rows added to bronze since the last merged bronze version."""
    with _silver_job(run, table) as job:
        bronze = run.lake.table(BRONZE, table.source.name)
        latest = bronze.version()
        target = run.lake.table(SILVER, table.name)
        last_merged = bronze.version(target.version().steps.get(BRONZE, 0))
        raw, arrivals = bronze.read(latest), None
        step = (
            WriteStep(BRONZE, latest.number)
            if latest.number > last_merged.number
            else None
        )
        # The first erasure run reloads all customers to apply requests that earlier loads ignored.
        is_first_erasure = run.settings.erasure and not has_prior_erasure(run.lake)
        if last_merged.number and not (table.source is CUSTOMERS and is_first_erasure):
            new_paths = sorted(set(latest.paths) - set(last_merged.paths))
            if not new_paths:
                if table.source is CUSTOMERS:
                    mask_stored_table(run, target)
                return
            arrivals = bronze.read(latest, new_paths)
            # Rows older than every new row cannot supersede any of them, so prune their files.
            raw = raw.filter(
                col(CHANGED_ON) >= arrivals.agg(F.min(CHANGED_ON)).scalar()
            )
        _clean_and_merge(
            run, job, table, to_source_rows(table.source, raw), arrivals, step
        )


def merge_rows(
    run: Run,
    job: Job,
    table: SilverTable,
    df: DataFrame,
    at: datetime,
    step: WriteStep | None = None,
    arranged: bool = False,
    in_place: bool = False,
) -> None:
    """Add lineage columns to cleaned rows (one per id) and merge them into silver atomically.

    Set ``arranged`` if ``df`` is already range-partitioned by id, to skip that shuffle. Set
    ``in_place`` if it is read directly from its files, to skip copying it before the merge.
    """
    source = table.source
    target = run.lake.table(SILVER, table.name)
    if source is CUSTOMERS:
        df = _flag_erasure_requests(run, mask_for_merge(run, target, df))
    snapshot = target.version()
    lineage = {
        CREATED_AT: instant(at),
        UPDATED_AT: instant(at),
        RUN_ID: lit(job.run_id),
        WRITTEN_IN: lit(snapshot.number + 1),
        "_source": lit(source.qualified_name),
    }
    df = df.withColumns(lineage)
    if source is CUSTOMERS:
        df = create_initial_versions(df, at)
        merge_fn = partial(merge_versions, tracking=_TRACKING_WITH_LINEAGE, at=at)
        row_key, recency = [source.key, VERSION], []
    else:
        # A row from the CDC feed has a log position, and only a later position can overwrite it.
        cdc_cols = [
            name
            for name in LOG_POSITION
            if name in (*df.columns, *snapshot.schema.names)
        ]
        recency = [*cdc_cols, *source.recency]
        merge_fn = partial(
            upsert, key=source.key, recency=recency, preserve=[CREATED_AT]
        )
        row_key = [source.key]

    if snapshot.number:
        job.rows_written = merge_into(
            target, df, source.key, merge_fn, row_key, step, arranged, recency, in_place
        )
    else:
        df = drop_flagged_rows(df, WITHDRAWN)
        job.rows_written = target.replace(
            df, table.partition_by, step, row_key, arranged
        )
    run.log_metric(job, "rows_written", job.rows_written, "rows")


def preview_customer_load(run: Run, source: Source | None = None) -> DataFrame:
    """Return the customer versions that a load from ``source`` would add, without writing them.

    If ``source`` is omitted, only the pending rows already in bronze are considered.
    """
    catalog = LakeCatalog(run.lake, run.at)
    raw = catalog.raw(CUSTOMERS)
    if source is not None:
        predicate = is_pending(
            CUSTOMERS, Watermarks(run).of(CUSTOMERS), run.settings.watermark
        )
        extracted = with_arrival_time(source.extract(CUSTOMERS), run.at).filter(
            predicate
        )
        raw = raw.unionByName(extracted, allowMissingColumns=True)
    incoming = mask_columns(
        SILVER_TABLES["customers"].build(raw, run.at), columns_to_mask(run)
    )
    history = catalog.silver("customers")
    history = mask_columns(history, columns_to_mask(run) - masked_in(history.schema))
    return pending_changes(
        history, _flag_erasure_requests(run, incoming), CUSTOMER_TRACKING
    )


@interim_scope()
def replay_customer_loads(
    run: Run, raw: DataFrame, load_times: Sequence[datetime]
) -> None:
    """Backfill missed customer loads in order, each building on the previous result.

    Each load covers the rows that had landed by its load time, and the last has no cutoff. All
    increments are computed in one pass over ``raw``. Completed loads are skipped on restart.
    """
    table = SILVER_TABLES["customers"]
    cutoffs = [*load_times[:-1], datetime.max]
    changes = latest_at_cutoffs(
        raw, CUSTOMERS.key, CUSTOMERS.recency, LANDED_AT, cutoffs
    )
    changes = materialize(changes.drop("last_cutoff"), partition_by="first_cutoff")
    snapshot = run.lake.table(SILVER, table.name).version()
    for index, at in enumerate(load_times):
        step = WriteStep("customer_loads", int(at.replace(tzinfo=UTC).timestamp()))
        if not snapshot.includes(step):
            with _silver_job(run, table) as job:
                batch_df = changes.filter(col("first_cutoff") == index).drop(
                    "first_cutoff"
                )
                merge_rows(run, job, table, table.clean(batch_df, at), at, step)


def _flag_erasure_requests(run: Run, customers: DataFrame) -> DataFrame:
    """Flag deactivated customers as withdrawn if erasure is enabled for the lake."""
    if not is_erasure_enabled(run):
        return customers
    return customers.withColumn(WITHDRAWN, col("is_active").eqNullSafe(False))


def _silver_job(run: Run, table: SilverTable) -> AbstractContextManager[Job]:
    source = f"bronze/{table.source.name}"
    target = f"silver/{table.name}"
    return run.job(f"silver_{table.name}", SILVER, source, target)


@interim_scope()
def _clean_and_merge(
    run: Run,
    job: Job,
    table: SilverTable,
    raw: DataFrame,
    arrivals: DataFrame | None,
    step: WriteStep | None = None,
) -> None:
    if arrivals is None:
        job.rows_read = raw.count()
    else:
        # Include earlier rows for these keys, because a late-arriving row may be stale.
        incoming_keys = KeySet(arrivals.select(table.source.key))
        job.rows_read, raw = incoming_keys.size, incoming_keys.rows_in(raw)
    latest_df, in_place = plan_clustered_dedup(
        raw, table.source.key, table.source.recency
    )
    cleaned_df = table.from_latest(latest_df, run.at)
    merge_rows(
        run, job, table, cleaned_df, run.at, step, arranged=True, in_place=in_place
    )
