"""Copy-on-write merges that rewrite only the files containing affected keys.

Target tables are clustered by key range from the initial load. Ids increase over time and most
changes affect recent ones, so a scan of the key columns finds few files to rewrite. Each
function returns the number of incoming rows, excluding existing rows copied during the rewrite.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_all, add_missing_columns
from tillhouse.operators.keys import KeySet
from tillhouse.operators.upsert import replaced_keys, upsert
from tillhouse.session import interim_scope, materialize
from tillhouse.storage.table import (
    COMPRESSION,
    WriteStep,
    Table,
    TableVersion,
    cluster_by_range,
    relative_path,
)


@interim_scope()
def merge_into(
    table: Table,
    incoming: DataFrame,
    key: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    cluster_by: Sequence[str] = (),
    step: WriteStep | None = None,
    arranged: bool = False,
    recency: Sequence[str] = (),
    in_place: bool = False,
) -> int:
    """Commit ``combine(stored, incoming)``, which must leave unmatched stored rows unchanged.

    ``cluster_by`` lists the columns that identify a row when the key alone is not unique. Set
    ``arranged`` if ``incoming`` is already clustered by key range, and ``recency`` if ``combine``
    only replaces a stored row when the incoming one is greater in those columns. ``incoming`` is
    read several times, so it is materialized unless ``in_place`` marks it as already file-backed.
    """
    base = table.version()
    if base.includes(step):
        return 0
    if not in_place:
        incoming = materialize(incoming, compression=COMPRESSION)
    keys, sort_by = KeySet(incoming.select(key)), [
        *base.partition_by,
        *(cluster_by or [key]),
    ]
    incoming_count, inserts = keys.size, []
    if keys.has_bitmaps:
        # For large loads, it is cheaper to bypass the join for new keys, which have no match.
        matched_df = keys.rows_in(table.read(base))
        keys = KeySet(materialize(matched_df.select(key), compression=COMPRESSION))
        insert_df = combine(matched_df.limit(0), keys.other_rows_in(incoming))
        inserts.append(insert_df if arranged else cluster_by_range(insert_df, sort_by))
        if recency:
            # Also skip the full-row join and file rewrite for incoming rows that are not newer.
            updated_keys_df = replaced_keys(
                matched_df, keys.rows_in(incoming), key, recency
            )
            keys = KeySet(materialize(updated_keys_df, compression=COMPRESSION))
        incoming = keys.rows_in(incoming)

    def merge_rows(stored: DataFrame) -> DataFrame:
        # Splitting off unaffected rows is only worthwhile if it needs no extra shuffle.
        if keys.is_broadcast:
            return _replace_rows(
                keys, combine(keys.rows_in(stored), incoming), sort_by, stored
            )
        return cluster_by_range(combine(stored, incoming), sort_by)

    _rewrite_files(
        table,
        base,
        keys,
        lambda stored: union_all([merge_rows(stored), *inserts]),
        step,
    )
    return incoming_count


def upsert_into(
    table: Table,
    incoming: DataFrame,
    key: str,
    recency: Sequence[str] = (),
    step: WriteStep | None = None,
    arranged: bool = False,
) -> int:
    """Upsert ``incoming`` into ``table``, creating the table if it does not exist."""
    if not table.exists():
        return table.replace(incoming, step=step, cluster_by=[key], arranged=arranged)
    combine = partial(upsert, key=key, recency=recency)
    return merge_into(
        table, incoming, key, combine, step=step, arranged=arranged, recency=recency
    )


@interim_scope()
def replace_keys(
    table: Table,
    keys: KeySet,
    rows: DataFrame,
    cluster_by: Sequence[str] = (),
    step: WriteStep | None = None,
    arranged: bool = False,
) -> int:
    """Delete all rows matching ``keys`` and insert ``rows``, already clustered if ``arranged``."""
    base = table.version()
    cluster_by = cluster_by or keys.columns
    if base.includes(step):
        return 0
    if not base.number:
        return table.replace(rows, step=step, cluster_by=cluster_by, arranged=arranged)
    rows = materialize(rows, compression=COMPRESSION)
    transform = partial(
        _replace_rows, keys, rows, [*base.partition_by, *cluster_by], arranged=arranged
    )
    _rewrite_files(table, base, keys, transform, step)
    return rows.count()


def _replace_rows(
    keys: KeySet,
    rows: DataFrame,
    layout: Sequence[str],
    stored: DataFrame,
    arranged: bool = False,
) -> DataFrame:
    """Replace the rows of ``stored`` that match ``keys`` with ``rows``, merging both schemas.

    If the keys are broadcast, unaffected rows are copied in order without a shuffle. A large,
    sparse key set requires a shuffle join, after which all rows are reclustered by key range.
    """
    unchanged_df = add_missing_columns(keys.other_rows_in(stored), rows.schema)
    if not keys.is_broadcast:
        return cluster_by_range(
            unchanged_df.unionByName(add_missing_columns(rows, stored.schema)), layout
        )
    if not arranged:
        rows = cluster_by_range(
            add_missing_columns(rows, unchanged_df.select(*layout).schema), layout
        )
    return unchanged_df.unionByName(add_missing_columns(rows, stored.schema))


def _rewrite_files(
    table: Table,
    base: TableVersion,
    keys: KeySet,
    transform: Callable[[DataFrame], DataFrame],
    step: WriteStep | None,
) -> None:
    """Rewrite the files containing any of ``keys``, applying ``transform`` to their rows."""
    key_paths_df = table.read(base).select(*keys.columns, "_metadata.file_path")
    matched_files = keys.rows_in(key_paths_df).select("file_path").distinct().collect()
    paths = sorted(relative_path(row.file_path) for row in matched_files)
    table.commit(
        base, transform(table.read(base, paths)), table.paths_without(base, paths), step
    )
