"""Shared helpers for ranking documents and joining operator results back to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_count,
    some,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# A hash table of this many narrow rows takes about 100 MB, which fits on any executor.
MAX_BROADCAST_ROWS = 1_000_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and clean up the upstream shuffle files.

    Spark otherwise keeps shuffle files on the executors until garbage collection, so a multi-step
    job would need enough disk space for all its shuffles at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def document_rank() -> Column:
    """Return a sort key that identifies each document, even if its id is null or duplicated."""
    is_id_null = isnull("doc_id").alias("unnamed")
    return struct(is_id_null, "doc_id", xxhash64("text").alias("text_hash")).alias(
        "rank"
    )


def nest_document(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a ``document`` struct alongside ``columns`` to avoid name collisions."""
    return docs.select(struct("*").alias("document"), *columns)


def unnest_document(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``document`` struct and add ``results``, replacing columns of the same name."""
    names = rows.schema["document"].dataType.names
    doc_cols = [
        results.pop(name.lower(), col("document")[name]).alias(name) for name in names
    ]
    return rows.select(
        *doc_cols, *(column.alias(name) for name, column in results.items())
    )


def size_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    table_row_count: int,
    on: str | Sequence[str],
    how: str,
) -> DataFrame:
    """Broadcast-join a narrow ``table`` if it is small enough, otherwise join with ``lookup``."""
    if table_row_count <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), on, how)
    return lookup(rows, table, on, how)


def find_repeat_occurrences(occurrences: DataFrame, key: str) -> DataFrame:
    """Return the rows after each ``key``'s minimum ``place``, with that minimum as ``earliest``.

    To handle skew, map-side aggregation reduces a hot key to one row per task before the shuffle,
    and ``lookup`` distributes its occurrences across tasks.
    """
    aggs = F.min("place").alias("earliest"), count("*").alias("times")
    duplicates = (
        occurrences.groupBy(key).agg(*aggs).filter(col("times") > 1).drop("times")
    )
    return lookup(occurrences, duplicates, key, "inner").filter(
        col("place") > col("earliest")
    )


def filter_kept_documents(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using the per-row ``rank`` and ``kept`` columns in ``flags``.

    Among duplicates with the same rank, one row is retained if any is flagged as kept. If they
    differ in other columns, the row whose JSON representation sorts last is chosen.
    """
    rank_stats = flags.groupBy("rank").agg(
        count("*").alias("rows"), some("kept").alias("one")
    )
    to_prune = materialize(
        rank_stats.filter((col("rows") > 1) | ~col("one")).drop("rows")
    )
    prune_count, dup_count = to_prune.agg(count("*"), count_if("one")).first()

    df = nest_document(docs, document_rank())
    result = size_aware_lookup(df, to_prune, prune_count, "rank", "left_anti")
    if dup_count:
        duplicates = size_aware_lookup(
            df, to_prune.filter("one"), dup_count, "rank", "left_semi"
        )
        duplicates = duplicates.withColumn(
            "json", to_json(col("document").dropFields("text"))
        )
        result = result.unionByName(
            latest_per_key(duplicates, ["rank"], ["json"]).drop("json")
        )
    return unnest_document(result)
