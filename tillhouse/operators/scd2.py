"""SCD Type 2 history: one row per key and version, each with its effective period."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import instant
from tillhouse.operators.frames import add_missing_columns, drop_flagged_rows
from tillhouse.operators.timeline import Timeline
from tillhouse.operators.upsert import (
    new,
    new_row,
    old,
    old_row,
    join_stored_and_incoming,
)

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"
VERSION = "scd_version"
# Soft-delete flag. In a batch, marks a key to expire. In the history, marks its last version.
WITHDRAWN = "_withdrawn"

ColumnAccessor = Callable[[str], Column]


@dataclass(frozen=True)
class ChangeTracking:
    """Change detection rules for an entity.

    Attributes:
        key: The entity's natural key.
        tracked: Type 2 columns. A change in any starts a new version. Comparison is null-safe.
        refreshed: Columns overwritten in the current version without keeping history.
    """

    key: str
    tracked: tuple[str, ...]
    refreshed: tuple[str, ...] = ()

    def differs(self, before: ColumnAccessor, after: ColumnAccessor) -> Column:
        return struct(*map(before, self.tracked)) != struct(*map(after, self.tracked))

    def describe_change(
        self, before: ColumnAccessor, after: ColumnAccessor
    ) -> list[Column]:
        """Return ``changed_columns``, then each tracked column's ``old_`` and ``new_`` value."""
        names = sorted(self.tracked)
        changed = (when(~before(name).eqNullSafe(after(name)), name) for name in names)
        columns = [concat_ws(",", *changed).alias("changed_columns")]
        for name in names:
            columns += [
                before(name).alias(f"old_{name}"),
                after(name).alias(f"new_{name}"),
            ]
        return columns


def current_versions(df: DataFrame) -> DataFrame:
    """Filter out expired versions. A non-SCD2 table is returned unchanged."""
    return df.filter(CURRENT) if CURRENT in df.columns else df


def create_initial_versions(df: DataFrame, at: datetime) -> DataFrame:
    """Initialise each row as the open-ended version 1 of its key, effective from ``at``."""
    return df.withColumns(
        {START: instant(at), END: instant(None), CURRENT: lit(True), VERSION: lit(1)}
    )


def merge_versions(
    history: DataFrame, incoming: DataFrame, tracking: ChangeTracking, at: datetime
) -> DataFrame:
    """Merge a batch with one row per key into the SCD2 history.

    For a changed key, the current version expires and a new one starts at time ``at``. Unchanged
    keys update only the refreshed columns, and new keys start at version 1. A ``WITHDRAWN`` key is
    expired without a new version; if it reappears, its version numbering resumes. Only each key's
    latest version is joined, so the join is one-to-one regardless of history length.
    """
    incoming = create_initial_versions(incoming, at)
    history = add_missing_columns(history, incoming.schema)
    incoming = add_missing_columns(incoming, history.schema).select(*history.columns)

    def is_deleted(side: ColumnAccessor) -> Column:
        return (
            side(WITHDRAWN).eqNullSafe(True)
            if WITHDRAWN in history.columns
            else lit(False)
        )

    in_history = old(tracking.key).isNotNull()
    in_batch = new(tracking.key).isNotNull()
    is_current = old(CURRENT).eqNullSafe(True)
    adds_version = col("_adds")
    stays_current = is_current & ~adds_version & ~is_deleted(new)

    end_date = when(is_current & ~stays_current, instant(at)).otherwise(old(END))
    stored_row = old_row().withField(END, end_date).withField(CURRENT, stays_current)
    for name in tracking.refreshed:
        refreshed_value = when(in_batch & stays_current, new(name)).otherwise(old(name))
        stored_row = stored_row.withField(name, refreshed_value)
    if WITHDRAWN in history.columns:
        stored_row = stored_row.withField(WITHDRAWN, ~stays_current & ~adds_version)
    inserted_row = new_row().withField(VERSION, zeroifnull(old(VERSION)) + 1)
    is_latest = col(CURRENT) | is_deleted(col)
    merged = (
        join_stored_and_incoming(history.filter(is_latest), incoming, tracking.key)
        .withColumn(
            "_adds",
            in_batch & ~is_deleted(new) & (~is_current | tracking.differs(old, new)),
        )
        .select(
            inline(
                array(when(in_history, stored_row), when(adds_version, inserted_row))
            )
        )
        .filter(col(tracking.key).isNotNull())
    )
    return merged.unionByName(history.filter(~is_latest))


def pending_changes(
    history: DataFrame, incoming: DataFrame, tracking: ChangeTracking
) -> DataFrame:
    """Return the versions ``merge_versions`` would insert, with their column-level changes."""
    key = tracking.key
    joined = join_stored_and_incoming(
        current_versions(history), drop_flagged_rows(incoming, WITHDRAWN), key
    )
    adds_version = new(key).isNotNull() & (
        old(key).isNull() | tracking.differs(old, new)
    )
    return joined.filter(adds_version).select(
        new(key), _change_type(old(key).isNull()), *tracking.describe_change(old, new)
    )


def change_log(
    snapshots: DataFrame, tracking: ChangeTracking, timeline: Timeline
) -> DataFrame:
    """Return one row per version in ``snapshots``, with the old and new tracked values.

    ``snapshots`` has one row per key and change time, and ``timeline`` orders by that time.
    """
    df = _mark_version_starts(snapshots, tracking, timeline, tracking.tracked)
    return timeline.with_position(df.filter("_starts"), VERSION).select(
        tracking.key,
        col(VERSION).cast("int"),
        col(timeline.order[0]).alias("changed_at"),
        _change_type(col("_before").isNull()),
        *tracking.describe_change(_previous_value, col),
    )


def build_history(
    snapshots: DataFrame, tracking: ChangeTracking, timeline: Timeline
) -> DataFrame:
    """Build the full SCD2 history from ``snapshots`` (see ``change_log``), dated by change time.

    A version takes its refreshed columns from its last snapshot: the one just before the next
    version starts, or the key's final one. Other mid-version snapshots are dropped early.
    """
    changed_at = timeline.order[0]
    refreshed_cols = tracking.refreshed
    df = _mark_version_starts(
        snapshots, tracking, timeline, tracking.tracked + refreshed_cols
    )
    df = timeline.with_next(df, "_after", [changed_at])
    df = df.filter(col("_starts") | col("_after").isNull()).drop("_after")
    df = timeline.with_next(
        df, "_next", [changed_at, "_starts", "_before", *refreshed_cols]
    )
    df = timeline.with_position(df.filter("_starts"), VERSION)
    is_superseded = coalesce("_next._starts", lit(False))

    def last_value(name: str) -> Column:
        return (
            when(is_superseded, col("_next._before")[name])
            .when(col("_next").isNotNull(), col("_next")[name])
            .otherwise(col(name))
            .alias(name)
        )

    return df.select(
        tracking.key,
        col(VERSION).cast("int"),
        *map(last_value, refreshed_cols),
        *tracking.tracked,
        col(changed_at).alias(START),
        when(is_superseded, col("_next")[changed_at]).alias(END),
        (~is_superseded).alias(CURRENT),
    )


def _previous_value(name: str) -> Column:
    return col("_before")[name]


def _change_type(is_first: Column) -> Column:
    return when(is_first, "INSERT").otherwise("UPDATE").alias("change_type")


def _mark_version_starts(
    snapshots: DataFrame,
    tracking: ChangeTracking,
    timeline: Timeline,
    lag_cols: Sequence[str],
) -> DataFrame:
    df = timeline.with_previous(timeline.cut(snapshots), "_before", lag_cols)
    return df.withColumn(
        "_starts", col("_before").isNull() | tracking.differs(_previous_value, col)
    )
