"""Skew-tolerant ordered window functions, partitioned by key.

A window partition is processed by a single task. To avoid skew, ``Timeline`` splits each hot key
into consecutive slices, evaluates the window within each slice, and corrects the results across
slice boundaries using a summary with one row per slice. Other keys are not split, and without
hot keys the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.session import materialize

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
SLICE = "_slice"


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the most frequent non-null keys with at least ``HOT_KEY_ROWS`` rows.

    The list affects only the partitioning, never the result: a key beyond ``MAX_HOT_KEYS`` holds
    less than 0.1% of the rows and uses the regular window.
    """
    counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS).orderBy(desc("count"))
    return [row[key] for row in hot_keys.take(MAX_HOT_KEYS)]


@dataclass(frozen=True)
class Timeline:
    """Window operations per ``key`` in ascending ``order``, which must be unique within a key.

    Call ``cut`` first. Rows may be filtered between the other calls, as long as the slice
    column added by ``cut`` is kept.
    """

    key: str
    order: Sequence[str]
    hot: Sequence[Any] = ()

    def cut(self, df: DataFrame) -> DataFrame:
        """Split hot keys into evenly sized slices, regardless of their distribution over time."""
        if not self.hot:
            return df
        is_hot = coalesce(col(self.key).isin(*self.hot), lit(False))
        partitioned = df.filter(is_hot).repartitionByRange(self.key, *self.order)
        # Range boundaries are sampled, so materialise to keep slice ids stable when reused.
        slices = materialize(partitioned.withColumn(SLICE, spark_partition_id()))
        return df.filter(~is_hot).withColumn(SLICE, lit(-1)).unionByName(slices)

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self._stitch(
            df.withColumn(
                output_col, F.row_number().over(self._within()).cast("bigint")
            ),
            output_col,
            summary=self._per_slice(df, count("*")),
            seam=lambda counts: F.sum(counts).over(self._earlier_slices()),
            repair=lambda row_number, offset: row_number + coalesce(offset, lit(0)),
        )

    def with_previous(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the previous row; null on a key's first row."""
        value = struct(*columns)
        return self._stitch(
            df.withColumn(output_col, lag(value).over(self._within())),
            output_col,
            summary=self._per_slice(df, max_by(value, struct(*self.order))),
            seam=lambda last: lag(last).over(self._slices()),
        )

    def with_next(
        self, df: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the next row; null on a key's last row."""
        value = struct(*columns)
        return self._stitch(
            df.withColumn(output_col, lead(value).over(self._within())),
            output_col,
            summary=self._per_slice(df, min_by(value, struct(*self.order))),
            seam=lambda first: lead(first).over(self._slices()),
        )

    def with_max_before(self, df: DataFrame, output_col: str, column: str) -> DataFrame:
        """Add the maximum of ``column`` over the key's preceding rows; null on its first row."""
        preceding_window = self._within().rowsBetween(Window.unboundedPreceding, -1)
        return self._stitch(
            df.withColumn(output_col, F.max(column).over(preceding_window)),
            output_col,
            summary=self._per_slice(df, F.max(column)),
            seam=lambda slice_max: F.max(slice_max).over(self._earlier_slices()),
            repair=greatest,
        )

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in ``column`` with the key's last non-null value."""
        running_window = self._within().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        non_null_order = when(col(column).isNotNull(), struct(*self.order))
        return self._stitch(
            df.withColumn(
                column, F.last(column, ignorenulls=True).over(running_window)
            ),
            column,
            summary=self._per_slice(df, max_by(column, non_null_order)),
            seam=lambda last: F.last(last, ignorenulls=True).over(
                self._earlier_slices()
            ),
        )

    def _within(self) -> WindowSpec:
        partition_cols = [self.key, SLICE] if self.hot else [self.key]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(SLICE)

    def _earlier_slices(self) -> WindowSpec:
        return self._slices().rowsBetween(Window.unboundedPreceding, -1)

    def _per_slice(self, df: DataFrame, agg_expr: Column) -> DataFrame | None:
        if not self.hot:
            return None
        sliced = df.filter(col(SLICE) >= 0)
        return sliced.groupBy(self.key, SLICE).agg(agg_expr.alias("_seam"))

    def _stitch(
        self,
        df: DataFrame,
        column: str,
        summary: DataFrame | None,
        seam: Callable[[Column], Column],
        repair: Callable[[Column, Column], Column] = coalesce,
    ) -> DataFrame:
        """Correct a per-slice window result with boundary values from the key's other slices."""
        if summary is None:
            return df
        boundary_values = summary.withColumn("_seam", seam(col("_seam")))
        joined = df.join(boundary_values, [self.key, SLICE], "left")
        return joined.withColumn(column, repair(col(column), col("_seam"))).drop(
            "_seam"
        )
