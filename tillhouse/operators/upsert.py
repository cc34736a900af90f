"""Key-based upsert of an incoming batch into a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from tillhouse.operators.frames import add_missing_columns


def old(name: str) -> Column:
    """Reference a stored column in the result of ``join_stored_and_incoming``."""
    return col(f"stored.`{name}`")


def new(name: str) -> Column:
    """Reference an incoming column in the result of ``join_stored_and_incoming``."""
    return col(f"incoming.`{name}`")


def old_row() -> Column:
    return struct("stored.*")


def new_row() -> Column:
    return struct("incoming.*")


def join_stored_and_incoming(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Full outer join stored and incoming rows on ``key``, which must be unique and non-null."""
    return stored.alias("stored").join(
        incoming.alias("incoming"), old(key) == new(key), "full"
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    recency: Sequence[str] = (),
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Insert rows for new keys and update rows for existing keys. No rows are deleted.

    Columns missing from either side are filled with nulls.

    Args:
        recency: If given, a row is updated only when the incoming row is greater in these columns.
            This makes the merge idempotent and independent of batch order.
        preserve: Columns that keep their stored value when the row is updated.
    """
    stored = add_missing_columns(stored, incoming.schema)
    incoming = add_missing_columns(incoming, stored.schema)
    is_insert = old(key).isNull()
    is_update = new(key).isNotNull()
    if recency:
        is_update &= _is_newer(recency)

    def build_merge_expr(name: str) -> str:
        use_incoming = "_inserted" if name in preserve else "_written"
        return f"if({use_incoming}, incoming.`{name}`, stored.`{name}`) AS `{name}`"

    merge_flags = {"_inserted": is_insert, "_written": is_insert | is_update}
    joined = join_stored_and_incoming(stored, incoming, key).withColumns(merge_flags)
    return joined.selectExpr(*map(build_merge_expr, stored.columns))


def replaced_keys(
    stored: DataFrame, incoming: DataFrame, key: str, recency: Sequence[str]
) -> DataFrame:
    """Return the stored keys ``upsert`` would update. Only ``key`` and ``recency`` are read."""
    stored = add_missing_columns(stored, incoming.schema)
    joined = join_stored_and_incoming(
        stored, add_missing_columns(incoming, stored.schema), key
    )
    return joined.filter((old(key) == new(key)) & _is_newer(recency)).select(old(key))


def _is_newer(recency: Sequence[str]) -> Column:
    return struct(*map(new, recency)) > struct(*map(old, recency))
