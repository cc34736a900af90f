"""A distributed exact median that never collects a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, shiftright, signum

from tillhouse.operators.joins import lookup

BINS_PER_LOG_UNIT = 1_000


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``: the value at rank ceil(n/2) of its n non-null values.

    Spark's exact percentiles hold all of a group's values in one aggregation buffer. This uses
    two histogram passes instead. The first counts values in logarithmic bins 0.1% wide, a few
    thousand per group, and finds the median bin. The second counts rows per distinct value in
    that bin only. Monetary amounts have few distinct values per bin, regardless of row count.
    The group columns must not be null.
    """
    value = col(value_col).cast("double")
    bin_index = floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    binned = df.filter(col(value_col).isNotNull()).select(
        *group_cols, value_col, bin_index.alias("_bin")
    )

    bin_counts = binned.groupBy(*group_cols, "_bin").count()
    median_rank = shiftright(
        F.sum("count").over(Window.partitionBy(*group_cols)) + 1, 1
    )
    median_bin = _find_bin_at_rank(
        bin_counts.withColumn("_rank", median_rank), group_cols, "_bin"
    )

    candidates = lookup(binned, median_bin, [*group_cols, "_bin"], "inner")
    counts = candidates.groupBy(*group_cols, value_col, "_rank").count()
    return _find_bin_at_rank(counts, group_cols, value_col).select(
        *group_cols, col(value_col).alias("median")
    )


def _find_bin_at_rank(
    histogram: DataFrame, group_cols: Sequence[str], bin_col: str
) -> DataFrame:
    """Return each group's histogram bin containing ``_rank``, and the rank within that bin."""
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(bin_col)
    ) - col("count")
    ranked = histogram.withColumn("_rank", col("_rank") - offset)
    return ranked.filter(col("_rank").between(1, col("count"))).select(
        *group_cols, bin_col, "_rank"
    )
