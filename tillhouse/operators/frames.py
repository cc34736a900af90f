"""Small helpers for shaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, recording each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def insert_columns_after(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Insert each new column directly after the existing column named by its keyword."""
    columns: list[Column | str] = []
    for name in df.columns:
        columns.append(f"`{name}`")
        if name in new_columns:
            columns.append(new_columns.pop(name))
    return df.select(*columns, *new_columns.values())


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    missing = [field for field in schema if field.name not in existing]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )


def drop_flagged_rows(df: DataFrame, flag_col: str) -> DataFrame:
    """Drop rows where ``flag_col`` is true. Return ``df`` unchanged if the column is missing."""
    return df.filter(~col(flag_col).eqNullSafe(True)) if flag_col in df.columns else df


def top_rows(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``position``.

    Each task keeps only its local top rows, so the global window sees at most ``limit`` rows.
    """
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(limit).select(position, "*")
