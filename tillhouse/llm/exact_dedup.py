"""Exact deduplication using an extendible hash index on shared storage.

Texts are compared byte for byte after collapsing each run of ASCII whitespace to a single space.
Hashes are used only for lookup, so a collision can never merge two different texts.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    octet_length,
    pmod,
    regexp_replace,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.corpus import (
    document_rank,
    filter_kept_documents,
    settle,
    size_aware_lookup,
    text_or_empty,
)
from tillhouse.llm.hash_directory import HashDirectory
from tillhouse.llm.workers import Batches, map_arrow_partitions
from tillhouse.operators.joins import lookup
from tillhouse.session import interim_folder
from tillhouse.storage.files import find_last_glob_match, publish_text, read_text

KEY_BITS = 60
KEY_MASK = (1 << KEY_BITS) - 1
# Caps the directory and its histogram at 16 million slots, or 256 TB at the default bucket size.
MAX_DEPTH = 24
# Buckets may split this many levels deeper than uniformly distributed keys would need.
DEPTH_HEADROOM = 3
ENTRIES_PER_BATCH = 1000
ENTRY_OVERHEAD_BYTES = 256

CANONICAL_ROW_TYPE = pa.struct(
    [
        ("generation", pa.int32()),
        ("unnamed", pa.bool_()),
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("claim", pa.int64()),
    ]
)
ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "content": pa.binary(),
        "first": CANONICAL_ROW_TYPE,
        "copies": pa.int64(),
        "claims": pa.list_(pa.int64()),
        "bucket": pa.int64(),
    }
)
ENTRY_SPARK_SCHEMA = from_arrow_schema(ENTRY_ARROW_SCHEMA)


@dataclass(slots=True)
class IndexEntry:
    """The index entry for one distinct text.

    Attributes:
        first: The canonical row, as a ``CANONICAL_ROW_TYPE`` tuple. Merging keeps the minimum.
        claims: The ids of the unresolved duplicate groups with this text, one per input batch.
    """

    key: int
    content: bytes
    first: tuple
    copies: int = 0
    claims: list[int] = field(default_factory=list)
    bucket: int = 0


class ChainedHashTable:
    """A hash table with separate chaining that resolves collisions by comparing content bytes."""

    def __init__(self) -> None:
        self._chains: dict[int, list[IndexEntry]] = defaultdict(list)

    def insert(self, new: IndexEntry) -> IndexEntry:
        """Insert ``new`` or merge it into the entry with the same text, and return that entry."""
        chain = self._chains[new.key]
        for entry in chain:
            if entry.content == new.content:
                entry.first = min(entry.first, new.first)
                entry.copies += new.copies
                entry.claims += new.claims
                return entry
        chain.append(new)
        return new

    def batches(self) -> Batches:
        entries = [entry for key in sorted(self._chains) for entry in self._chains[key]]
        for start in range(0, len(entries), ENTRIES_PER_BATCH):
            chunk = entries[start : start + ENTRIES_PER_BATCH]
            columns = {
                name: [getattr(entry, name) for entry in chunk]
                for name in ENTRY_ARROW_SCHEMA.names
            }
            yield pa.record_batch(columns, ENTRY_ARROW_SCHEMA)


@dataclass(frozen=True)
class TextIndex:
    """A persistent index of distinct texts, stored as bucket files under ``folder``.

    Each ``add`` creates a generation. It writes the affected buckets to a new folder and then
    commits a directory file, so a failed call leaves the index unchanged. Concurrent writers are
    not supported.

    Attributes:
        bucket_bytes: The bucket split threshold, and so roughly the data size per task.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 16 << 20

    def add(self, docs: DataFrame) -> DataFrame:
        """Index ``docs``, whose ids must be integers, and flag the rows to keep.

        Each scan task first deduplicates within its batches. Buckets that would overflow are
        split, and then one task per bucket merges the existing and new entries. A bucket skewed
        by duplicates of one text is pre-aggregated across several tasks.

        Returns:
            One row per input row, with ``doc_id``, ``rank``, ``keep_id`` (the id of the canonical
            row for its text), ``group_size`` (occurrences of that text so far), the ``kept`` flag,
            and ``text_sha256`` of the normalised text. Exactly one row per text is ever kept,
            even among identical rows: the first by rank in the earliest generation.
        """
        generation, bucket_paths = self._state()
        df = settle(_deduplicate_batches(docs, generation + 1, KEY_MASK))
        group_ids = array("claim").alias("claims")
        entries = df.where("leads").select(
            "key", "content", "first", "copies", group_ids, "size"
        )

        directory = HashDirectory(bucket_paths)
        incoming_bytes = _size_histogram(entries, directory.depth)
        affected = set(directory.slots[incoming_bytes > 0].tolist())
        if paths := [
            f"{self.folder}/{bucket_paths[b]}" for b in affected if bucket_paths[b]
        ]:
            existing = _with_entry_size(self.spark.read.parquet(*paths))
            entries = entries.unionByName(
                existing.withColumn("claims", array().cast("array<long>"))
            )

        uniform_depth = (int(incoming_bytes.sum()) // self.bucket_bytes).bit_length()
        depth = max(directory.depth, uniform_depth) + DEPTH_HEADROOM
        histogram = _size_histogram(entries, min(depth, MAX_DEPTH))
        directory.split_overfull(histogram, self.bucket_bytes)
        sizes = directory.loads(histogram)

        subdir = f"buckets-{uuid.uuid4().hex}"
        merged = self._merge(entries, directory, sizes)
        merged.write.parquet(
            f"{self.folder}/{subdir}", partitionBy="bucket", compression="zstd"
        )
        updated_paths = {
            bucket: f"{subdir}/bucket={bucket}" if size else bucket_paths.get(bucket)
            for bucket, size in zip(directory.slots.tolist(), sizes, strict=True)
        }
        publish_text(
            self.spark, self._directory_path(generation + 1), json.dumps(updated_paths)
        )

        groups = self.spark.read.schema(ENTRY_SPARK_SCHEMA).parquet(
            f"{self.folder}/{subdir}"
        )
        groups = groups.select(explode("claims").alias("claim"), "first", "copies")
        is_canonical = (col("first.generation") > generation) & (
            col("first.claim") == col("claim")
        )
        return lookup(df.drop("first", "copies"), groups, "claim").select(
            "rank.doc_id",
            "rank",
            when(~col("first.unnamed"), col("first.doc_id")).alias("keep_id"),
            col("copies").alias("group_size"),
            (col("leads") & is_canonical).alias("kept"),
            "text_sha256",
        )

    def _directory_path(self, generation: int) -> str:
        return f"{self.folder}/directory/{generation:010d}.json"

    def _state(self) -> tuple[int, dict[int, str | None]]:
        """Return the latest generation and each bucket's relative path, or None if it is empty."""
        latest_file = find_last_glob_match(
            self.spark, f"{self.folder}/directory/*.json"
        )
        if latest_file is None:
            return 0, {1: None}
        generation = int(latest_file.removesuffix(".json"))
        bucket_paths = json.loads(
            read_text(self.spark, self._directory_path(generation))
        )
        return generation, {int(bucket): path for bucket, path in bucket_paths.items()}

    def _merge(
        self, entries: DataFrame, directory: HashDirectory, sizes: np.ndarray
    ) -> DataFrame:
        """Repartition the entries by bucket and merge them into one entry per distinct text."""
        slots = np.flatnonzero(sizes)
        buckets, partition_ids = np.unique(directory.slots[slots], return_inverse=True)
        pages = np.ceil(sizes[slots] / self.bucket_bytes).astype(np.int64)
        columns = {
            "slot": slots,
            "bucket": buckets[partition_ids],
            "owner": partition_ids,
            "pages": pages,
        }
        routing_df = self.spark.createDataFrame(pa.table(columns))

        def assign_buckets(df: DataFrame) -> DataFrame:
            df = df.drop("bucket", "size").withColumn(
                "slot", _key_prefix(directory.depth)
            )
            return size_aware_lookup(df, routing_df, len(slots), "slot", "inner")

        entries = assign_buckets(entries)
        if pages.max(initial=0) > 1:
            salt = pmod(xxhash64("first"), "pages")
            overflow = entries.where(col("pages") > 1).repartition("bucket", salt)
            overflow = map_arrow_partitions(
                overflow.select(ENTRY_ARROW_SCHEMA.names),
                _merge_entries,
                ENTRY_SPARK_SCHEMA,
            )
            entries = entries.where(col("pages") == 1).unionByName(
                assign_buckets(overflow)
            )
        partitioned = entries.repartitionById(
            max(len(buckets), 1), col("owner").cast("int")
        )
        return map_arrow_partitions(
            partitioned.select(ENTRY_ARROW_SCHEMA.names),
            _merge_entries,
            ENTRY_SPARK_SCHEMA,
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the result of ``TextIndex.add`` on a new index in the session's shared folder."""
    return TextIndex(docs.sparkSession, interim_folder(docs.sparkSession)).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the first row by rank for each distinct text, unchanged."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _key_prefix(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth)


def _with_entry_size(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "size", octet_length("content").cast("long") + ENTRY_OVERHEAD_BYTES
    )


def _size_histogram(entries: DataFrame, depth: int) -> np.ndarray:
    """Return the total entry size in bytes for each ``depth``-bit key prefix."""
    prefixes, sizes = entries.groupBy(_key_prefix(depth)).sum("size").toArrow().columns
    return np.bincount(prefixes.to_numpy(), sizes.to_numpy(), 1 << depth)


def _deduplicate_batches(docs: DataFrame, generation: int, key_mask: int) -> DataFrame:
    """Assign a shared group id (``claim``) to identical texts within each batch.

    Only the group's first row by rank, flagged by ``leads``, retains its content.
    """

    def assign_groups(batches: Batches) -> Batches:
        next_row_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            hash_table, entries = ChainedHashTable(), []
            contents = batch["content"].to_pylist()
            digests = [sha256(content).hexdigest() for content in contents]
            keys = [
                int(digest, 16) >> (256 - KEY_BITS) & key_mask for digest in digests
            ]
            rows = zip(keys, contents, batch["rank"].to_pylist(), strict=True)
            for row_id, (key, content, rank) in enumerate(rows, next_row_id):
                is_id_null, doc_id, text_hash = rank.values()
                sort_key = (generation, is_id_null, doc_id or 0, text_hash, row_id)
                entries.append(
                    hash_table.insert(IndexEntry(key, content, sort_key, copies=1))
                )
            group_ids = np.array([entry.first[-1] for entry in entries], np.int64)
            is_first = group_ids == np.arange(next_row_id, next_row_id + len(batch))
            next_row_id += len(batch)
            yield pa.record_batch(
                {
                    "rank": batch["rank"],
                    "content": batch["content"].take(
                        pa.array(np.arange(len(batch)), mask=~is_first)
                    ),
                    "text_sha256": pa.array(digests, pa.string()),
                    "key": pa.array(keys, pa.int64()),
                    "first": pa.array(
                        [entry.first for entry in entries], CANONICAL_ROW_TYPE
                    ),
                    "copies": pa.array([entry.copies for entry in entries], pa.int64()),
                    "claim": group_ids,
                    "leads": is_first,
                }
            )

    # The pattern skips single spaces, which make up most whitespace and need no replacement.
    normalised = regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " ")
    df = docs.select(document_rank(), normalised.cast("binary").alias("content"))
    canonical_type = ENTRY_SPARK_SCHEMA["first"].dataType.simpleString()
    extra_ddl = f"text_sha256 string, key long, first {canonical_type}, copies long, claim long, leads boolean"
    return _with_entry_size(
        map_arrow_partitions(
            df, assign_groups, f"{df.schema.toNullable().toDDL()}, {extra_ddl}"
        )
    )


def _merge_entries(batches: Batches) -> Batches:
    hash_table = ChainedHashTable()
    for batch in batches:
        for row in batch.to_pylist():
            hash_table.insert(
                IndexEntry(**row | {"first": tuple(row["first"].values())})
            )
    yield from hash_table.batches()
