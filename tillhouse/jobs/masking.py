"""Consistent hashing of PII columns across all jobs that write to a lake.

Each table's schema records which columns are hashed. As a result, a run that omits the masking
setting cannot leak PII, and a hash is never mistaken for a change to the underlying value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.jobs.run import Run
from tillhouse.operators.masking import mark_masked, mask_columns, masked_in
from tillhouse.operators.scd2 import WITHDRAWN
from tillhouse.plans.history import PERSONAL_COLUMNS
from tillhouse.storage.lake import SILVER, Lake
from tillhouse.storage.table import Table

# The silver tables that batch and streaming jobs merge customers into.
CUSTOMER_TABLES = ("customers", "customer_history")


def columns_to_mask(run: Run) -> set[str]:
    """Return the columns this run must mask, including those already masked in the lake."""
    schemas = (
        run.lake.table(SILVER, name).version().schema for name in CUSTOMER_TABLES
    )
    pii_columns = PERSONAL_COLUMNS if is_erasure_enabled(run) else ()
    return set(run.settings.masked_columns).union(pii_columns, *map(masked_in, schemas))


def is_erasure_enabled(run: Run) -> bool:
    """Return whether erasure was enabled by this run or an earlier run on the same lake."""
    return run.settings.erasure or has_prior_erasure(run.lake)


def has_prior_erasure(lake: Lake) -> bool:
    return WITHDRAWN in lake.table(SILVER, "customers").version().schema.names


def mask_stored_table(run: Run, table: Table) -> set[str]:
    """Rewrite ``table`` to mask any ``columns_to_mask`` still in plaintext; return the full set."""
    schema = table.version().schema
    columns = columns_to_mask(run)
    if unmasked_columns := (columns & set(schema.names)) - masked_in(schema):
        table.replace(_apply_masking(table.read(), unmasked_columns))
    return columns


def mask_for_merge(run: Run, table: Table, df: DataFrame) -> DataFrame:
    """Mask the same columns in the plaintext customer ``df`` and in ``table`` before a merge."""
    return _apply_masking(df, mask_stored_table(run, table))


def _apply_masking(df: DataFrame, columns: set[str]) -> DataFrame:
    return mark_masked(mask_columns(df, columns), columns)
