"""SCD Type 2 customer history queries: backfill, change log, load replay and erasure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_catalog
from tillhouse.functions.dates import recent_quarter_starts
from tillhouse.jobs.erasure import erase_customers
from tillhouse.jobs.masking import columns_to_mask, mask_for_merge
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import preview_customer_load, replay_customer_loads
from tillhouse.operators.masking import mask_columns
from tillhouse.operators.scd2 import CURRENT, END, START, VERSION, pending_changes
from tillhouse.plans.history import (
    CUSTOMER_TRACKING,
    customer_change_log,
    customer_history,
)
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.plans.watermarks import is_pending
from tillhouse.settings import DEFAULT_AS_OF, DEFAULT_PREVIOUS_LOAD
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.sources.tables import CUSTOMERS, landed_by
from tillhouse.storage.lake import SILVER, Lake


def scd2_history_backfill(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill the customer history from all raw versions, effective from their change times."""
    run = Run.into(spark, output, as_of)
    table_name = "customer_history"
    history = customer_history(open_catalog(spark, path).raw(CUSTOMERS))
    return run.publish(
        SILVER,
        table_name,
        mask_for_merge(run, run.lake.table(SILVER, table_name), history),
    )


def scd2_change_log(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish tracked customer changes, with the changed columns and their old and new values."""
    run = Run.into(spark, output, as_of)
    changes = customer_change_log(open_catalog(spark, path).raw(CUSTOMERS))
    pii_columns = [
        f"{prefix}_{column}"
        for column in columns_to_mask(run)
        for prefix in ("old", "new")
    ]
    return run.publish(
        SILVER, "customer_change_log", mask_columns(changes, pii_columns)
    )


def scd2_pending_changes(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime | None = DEFAULT_PREVIOUS_LOAD,
    extracts: str | None = None,
) -> DataFrame:
    """Dry-run the next load and return the customer versions it would add.

    If ``path`` is a lake, compare the stored history with the pending rows in bronze and in the
    ``extracts`` folder. If it is an extract folder, compare against the history that a load at
    ``previous`` would have stored.
    """
    if (lake := Lake(spark, path)).exists():
        return preview_customer_load(
            Run(lake, as_of), extracts and ExtractFolder(spark, extracts)
        )
    if previous is None:
        raise ValueError("a folder of extracts needs the time of the previous load")
    raw_df = open_catalog(spark, path).raw(CUSTOMERS)
    table = SILVER_TABLES["customers"]
    loaded_df = table.build(raw_df.filter(landed_by(previous)), previous)
    extracted_df = raw_df.filter(landed_by(previous) | is_pending(CUSTOMERS, previous))
    return pending_changes(
        loaded_df, table.build(extracted_df, as_of), CUSTOMER_TRACKING
    )


def scd2_quarterly_replay(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    quarters: int = 9,
    output: str | None = None,
) -> DataFrame:
    """Replay one missed load at the start of each quarter and return the customer history."""
    run = Run.into(spark, output, as_of)
    tracking = CUSTOMER_TRACKING
    raw_df = open_catalog(spark, path).raw(CUSTOMERS)
    replay_customer_loads(run, raw_df, recent_quarter_starts(as_of, quarters))
    history = run.lake.table(SILVER, "customers").read()
    return history.select(
        tracking.key,
        VERSION,
        *tracking.refreshed,
        *tracking.tracked,
        START,
        END,
        CURRENT,
    )


def customer_erasure(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Expire customers who requested erasure and return the masked customer history."""
    run = Run.into(spark, output, as_of)
    raw_df = open_catalog(spark, path).raw(CUSTOMERS)
    return erase_customers(run, raw_df)
