"""Many-to-one joins: a skew-tolerant lookup and a range-partitioned join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode
from pyspark.sql.types import IntegralType

from tillhouse.operators.frames import union_all

# A range holds at most about a million rows. Smaller ranges are used only to keep all cores busy.
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 10_000, 1_000_000
SAMPLES_PER_RANGE = 1_000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join key may be heavily skewed, to a ``table`` with one row per key.

    No join strategy is forced. Spark broadcasts ``table`` if it is small, and otherwise shuffles
    both sides and lets AQE split the skewed partitions of ``rows``. Skew handling applies only
    if both sides come directly from their own shuffle and no downstream operator relies on the
    join's partitioning. A table just deduplicated on the key breaks the first condition, and a
    later aggregation on the key breaks the second. Adding a flag derived from the key to the join
    keys gives the join a partitioning that no adjacent operator shares, so both always hold. The
    flag is almost always false, so it adds very little to a compressed shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    schema = rows.schema.toNullable()
    hash_flag = (
        F.hash(*(col(key).try_cast(schema[key].dataType) for key in join_keys)) == 0
    )
    left = rows.withColumn("_route", hash_flag)
    right = table.withColumn("_route", hash_flag)
    return left.join(right, [*join_keys, "_route"], how).drop("_route")


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of ``key`` with similar row counts. Each of ``cuts`` is an inclusive lower bound."""

    key: str
    cuts: Sequence[float]

    @classmethod
    def of(cls, key: str, *tables: DataFrame) -> KeyRanges | None:
        """Compute ranges across ``tables``, or return None if the key is non-integral or too skewed.

        Range boundaries are sampled. They affect only the partitioning, never the result.
        """
        if not all(
            isinstance(table.schema[key].dataType, IntegralType) for table in tables
        ):
            return None
        keys = union_all(table.select(key) for table in tables)
        row_count = keys.count()
        cores = keys.sparkSession.sparkContext.defaultParallelism
        num_ranges = max(
            math.ceil(row_count / MAX_RANGE_ROWS),
            min(cores, row_count // MIN_RANGE_ROWS),
            2,
        )
        sample = keys.sample(
            min(SAMPLES_PER_RANGE * num_ranges / max(row_count, 1), 1.0), seed=0
        )
        bounds = sample.approxQuantile(
            key, [i / num_ranges for i in range(1, num_ranges)], 0.05 / num_ranges
        )
        return cls(key, bounds) if len(set(bounds)) == num_ranges - 1 else None

    def join(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Inner join on the key. Each output partition holds one range and is ready to write."""
        return self.join_spread(self.spread(rows), self.spread(table))

    def join_spread(self, rows: DataFrame, table: DataFrame) -> DataFrame:
        """Inner join two DataFrames already partitioned by ``spread`` or ``spread_with``."""
        return rows.join(table.hint("merge"), [self.key, "_range"]).drop("_range")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a ``_range`` id to ``rows`` and repartition to one partition per range."""
        return self._in_tasks(self._numbered(rows))

    def spread_with(self, rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
        """Compute ``spread(lookup(rows, table, on))`` with two scans and one shuffle of ``rows``.

        Each lookup row is replicated once per range that references it, however hot its key. Range
        ids are grouped by ``on``, so a single shuffle both deduplicates them and serves the join.
        """
        ranges_by_key = (
            self._numbered(rows).groupBy(on).agg(collect_set("_range").alias("_range"))
        )
        replicated = ranges_by_key.join(table, on).withColumn(
            "_range", explode("_range")
        )
        return self.spread(rows).join(
            self._in_tasks(replicated).hint("merge"), [on, "_range"], "left"
        )

    def _numbered(self, rows: DataFrame) -> DataFrame:
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol=self.key, outputCol="_range")
        return bucketizer.transform(rows).withColumn(
            "_range", col("_range").cast("int")
        )

    def _in_tasks(self, bucketed: DataFrame) -> DataFrame:
        return bucketed.repartitionById(len(self.cuts) + 1, "_range")
