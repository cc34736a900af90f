"""Deduplication of versioned rows to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    try_sum,
    when,
)
from pyspark.sql.types import IntegralType

from tillhouse.functions.dates import instant
from tillhouse.functions.numeric import first_match
from tillhouse.operators.keys import KeySet
from tillhouse.operators.timeline import HOT_KEY_ROWS
from tillhouse.session import materialize
from tillhouse.storage.table import COMPRESSION

# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.005
# Limits for in-place dedup: below, a shuffle is faster; above, a bitmap is too large to broadcast.
MIN_IN_PLACE_ROWS = 2_000_000
MAX_IN_PLACE_ROWS = 600_000_000
# Deduplicate in place only if adjacent sampled keys span at most this many partitions.
NEIGHBOUR_TASKS, SAMPLED_KEYS = 8, 10_000
# Number of consecutive ids whose row counts are packed into one bigint, and bits per counter.
TALLIED_IDS, DIGIT_BITS = 16, 3


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``recency`` per key. Ties must be exact duplicates.

    Spark plans a rank-one filter as a group limit on both sides of the shuffle: each map task
    emits one row per key, so a key with millions of versions does not cause skew.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, recency))
    ranked = df.withColumn("_rank", row_number().over(newest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def range_partition_versions(
    df: DataFrame, key: str, recency: Sequence[str]
) -> DataFrame:
    """Range-partition by ``key`` so that ``latest_per_key`` needs no further shuffle.

    If sampling detects a hot key, deduplicate first to avoid a skewed partition.
    Sampling affects only the partitioning, never the result.
    """
    counts = df.select(key).sample(SAMPLE_FRACTION, seed=0).groupBy(key).count()
    if not counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION).isEmpty():
        df = latest_per_key(df, [key], recency)
    return df.repartitionByRange(key)


def latest_per_key_clustered(
    df: DataFrame, key: str, recency: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, clustered by key and ready to write without repartitioning.

    Ids increase over time, so large files are often clustered already. In that case only the key
    and recency columns are shuffled, and the full rows are filtered in place. Other inputs are
    range-partitioned by key. The result may depend on intermediate tables.
    """
    return plan_clustered_dedup(df, key, recency)[0]


def plan_clustered_dedup(
    df: DataFrame, key: str, recency: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the ``latest_per_key_clustered`` rows and whether they stayed in place (cheap to reread)."""
    row_count = df.count() if _has_file_metadata(df) else 0
    if MIN_IN_PLACE_ROWS < row_count <= MAX_IN_PLACE_ROWS and _is_clustered_by_key(
        df, key, row_count
    ):
        if (latest := _latest_by_file_position(df, key, recency)) is not None:
            return latest, True
    return (
        latest_per_key(range_partition_versions(df, key, recency), [key], recency),
        False,
    )


def find_candidate_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all duplicated non-null keys, plus false positives near heavily duplicated ids.

    Counts for consecutive ids are bit-packed into one value, so far fewer groups are held and
    shuffled. On overflow, a bucket's counters no longer sum to its row count and all its ids are kept.
    """
    df, data_type = df.filter(isnotnull(key)), df.schema[key].dataType
    if not isinstance(data_type, IntegralType):
        return df.groupBy(key).count().filter(col("count") > 1).select(key)
    bit_offset = (col(key).bitwiseAND(TALLIED_IDS - 1) * DIGIT_BITS).cast("int")
    buckets = df.groupBy(col(key).bitwiseAND(-TALLIED_IDS).alias("first")).agg(
        try_sum(call_function("shiftleft", lit(1).cast("bigint"), bit_offset)).alias(
            "tally"
        ),
        count("*").alias("rows"),
    )
    counts = [
        shiftright("tally", i * DIGIT_BITS) % 2**DIGIT_BITS for i in range(TALLIED_IDS)
    ]
    buckets = buckets.withColumn("overflow", ~col("rows").eqNullSafe(sum(counts)))
    ids = (
        when(col("overflow") | (n > 1), col("first") + i) for i, n in enumerate(counts)
    )
    candidates = buckets.select(explode(array(*ids)).alias(key)).dropna()
    return candidates.select(col(key).cast(data_type))


def latest_at_cutoffs(
    df: DataFrame,
    key: str,
    recency: Sequence[str],
    arrival_col: str,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    """Return the latest row per key as of each of the ascending ``cutoffs``, in one scan.

    A row is visible at cutoffs on or after its ``arrival_col``. ``first_cutoff`` and
    ``last_cutoff`` give the inclusive range of cutoff indices at which the row is the latest.
    The windows run over at most one row per key and cutoff.
    """
    cutoff_cases = [
        (col(arrival_col) <= instant(at), index) for index, at in enumerate(cutoffs)
    ]
    visible = df.filter(cutoff_cases[-1][0]).withColumn(
        "first_cutoff", first_match(cutoff_cases, None)
    )
    candidates = latest_per_key(visible, [key, "first_cutoff"], recency)

    cutoff_window = Window.partitionBy(key).orderBy("first_cutoff")
    version = struct(*recency)
    flagged = candidates.withColumn(
        "_wins", version == F.max(version).over(cutoff_window)
    )
    replaced_at = lead("first_cutoff", default=len(cutoffs)).over(cutoff_window)
    return (
        flagged.filter("_wins").drop("_wins").withColumn("last_cutoff", replaced_at - 1)
    )


def _has_file_metadata(df: DataFrame) -> bool:
    """Check whether ``_metadata`` exposes each row's source file and row index."""
    try:
        (metadata,) = df.select(df.metadataColumn("_metadata")).schema
    except AnalysisException:
        return False
    return "row_index" in metadata.dataType.names


def _is_clustered_by_key(df: DataFrame, key: str, row_count: int) -> bool:
    """Check whether adjacent keys span few partitions, and far fewer than expected at random."""
    sample = df.select(key, spark_partition_id()).sample(
        min(SAMPLED_KEYS / row_count, 1.0), seed=0
    )
    partition_by_key = {
        value: partition for value, partition in sample.collect() if value is not None
    }
    colocated = sum(
        partition_by_key[a] == partition_by_key[b]
        for a, b in pairwise(sorted(partition_by_key))
    )
    return colocated * min(
        NEIGHBOUR_TASKS, len(set(partition_by_key.values())) / 2
    ) > len(partition_by_key)


def _latest_by_file_position(
    df: DataFrame, key: str, recency: Sequence[str]
) -> DataFrame | None:
    """Deduplicate by file position. Return None if positions collide or a broadcast is too large."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.hash(metadata.file_name, metadata.file_size).cast("bigint")
    indexed = df.withColumn(
        "_place", shiftleft(file_hash, 32).bitwiseXOR(metadata.row_index)
    )
    versions = indexed.select(key, *recency, "_place")

    candidate_keys = KeySet(
        materialize(
            find_candidate_duplicate_keys(versions, key), compression=COMPRESSION
        )
    )
    if not candidate_keys.is_broadcast:
        return None
    candidate_duplicates = candidate_keys.rows_in(versions).unionByName(
        versions.filter(isnull(key))
    )
    unique_versions = candidate_keys.other_rows_in(versions.filter(isnotnull(key)))
    latest_versions = latest_per_key(candidate_duplicates, [key], recency).unionByName(
        unique_versions
    )
    positions = KeySet(
        materialize(latest_versions.select("_place"), compression=COMPRESSION)
    )
    latest = positions.rows_in(indexed).drop("_place")
    # A file hash collision can let an older row match a position. The count check detects this.
    return (
        latest if positions.is_broadcast and latest.count() == positions.size else None
    )
