"""Change the number or sizes of a corpus's shards with minimal data movement."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    desc,
    octet_length,
    some,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import (
    nest_document,
    settle,
    size_aware_lookup,
    unnest_document,
    text_or_empty,
)
from tillhouse.llm.min_cost_flow import FlowNetwork
from tillhouse.storage.files import publish_text, read_text

# An average shard is split into this many blocks, so it is within about 0.03% of its target size.
BLOCKS_PER_SHARD = 4096
MANIFEST_FILE = "manifest.json"


class ShardFile(NamedTuple):
    shard: int
    path: str
    rows: int


class Transfer(NamedTuple):
    donor: int
    receiver: int
    size: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for its separator."""
    return octet_length(text_or_empty()).cast("long") + 1


@dataclass(frozen=True)
class ShardedCorpus:
    """Parquet files grouped into shards. A shard holds the rows of its files, in listed order."""

    spark: SparkSession
    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> ShardedCorpus:
        """Load an unpartitioned Parquet table, treating each non-empty file as one shard."""
        docs = spark.read.parquet(path).drop("shard", "slot")
        counts = (
            docs.groupBy(docs.metadataColumn("_metadata")["file_path"])
            .count()
            .collect()
        )
        files = (ShardFile(shard, *file) for shard, file in enumerate(sorted(counts)))
        return cls(spark, docs.schema, tuple(files))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedCorpus:
        """Load a corpus from the manifest that ``reshard`` wrote to ``folder``."""
        manifest = json.loads(read_text(spark, f"{folder}/{MANIFEST_FILE}"))
        files = tuple(ShardFile(*file) for file in manifest["files"])
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def read(self, shard: int | None = None) -> DataFrame:
        """Read one or all shards, adding each document's ``shard`` and position in it, ``slot``."""
        rows = self._scan([file for file in self.files if shard in (None, file.shard)])
        return unnest_document(rows, shard=col("shard"), slot=col("slot"))

    def reshard(
        self,
        weights: Sequence[float],
        output: str,
        slack: float = 0.0,
        zones: Mapping[int, str] | None = None,
    ) -> ShardedCorpus:
        """Rebalance bytes across shards in proportion to ``weights``, emptying any extra shards.

        Consecutive rows are grouped into blocks and measured, transfers between shards are solved
        as a minimum-cost flow, and blocks are moved from the end of each donor shard. Only files
        that lose a block are rewritten, to the unused directory ``output`` and without shuffling
        their text. The new manifest is written last and references the other files in place, so
        the old shards stay intact and a failed attempt changes nothing.

        Documents are identified by position only, so null ids and duplicate rows are handled like
        any others. A shard stays empty if there are too few documents to fill it.

        Args:
            slack: How far a shard may exceed its target size; 0.1 allows 10%. Reduces data
                movement.
            zones: The storage zone of each shard. Among the plans that move the fewest bytes, the
                one with the least cross-zone traffic is chosen.
        """
        if not weights or min(weights) < 0 or sum(weights) <= 0 or slack < 0:
            raise ValueError(
                "some share must be positive, and no share nor the slack negative"
            )
        rows_per_block = max(
            1, sum(f.rows for f in self.files) // (len(weights) * BLOCKS_PER_SHARD)
        )
        block_start = col("slot") - col("row") % rows_per_block
        blocks = self._scan(self.files).groupBy(
            "shard", "file", block_start.alias("slot")
        )
        blocks = settle(blocks.agg(F.sum("size").alias("size")))

        sizes = dict(blocks.groupBy("shard").sum("size").collect())
        bytes_per_weight = sum(sizes.values()) * (1 + slack) / sum(weights)
        capacities = {
            shard: math.ceil(weight * bytes_per_weight)
            for shard, weight in enumerate(weights)
        }
        splits = settle(
            _compute_split_points(blocks, plan_transfers(sizes, capacities, zones))
        )

        affected = {file_id for (file_id,) in splits.select("file").collect()}
        files = [
            file for file_id, file in enumerate(self.files) if file_id not in affected
        ]
        if affected:
            files += self._rewrite(
                [self.files[file_id] for file_id in affected], splits, output
            )
        manifest = {"schema": self.schema.jsonValue(), "files": files}
        publish_text(self.spark, f"{output}/{MANIFEST_FILE}", json.dumps(manifest))
        return ShardedCorpus(self.spark, self.schema, tuple(files))

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        """Read each ``document`` in ``files`` with its size, file, row, shard and slot."""
        shard_offsets, entries = Counter(), []
        for file_id, (shard, path, rows) in enumerate(self.files):
            entries.append((path, file_id, shard, shard_offsets[shard]))
            shard_offsets[shard] += rows
        files_df = _create_df(
            self.spark, entries, "path string, file int, shard int, first_slot long"
        )

        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.path)) for file in files
        ]
        docs = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = docs.metadataColumn("_metadata")
        location_cols = metadata["file_path"].alias("path"), metadata[
            "row_index"
        ].alias("row")
        rows = nest_document(docs, document_size().alias("size"), *location_cols)
        rows = size_aware_lookup(rows, files_df, len(entries), "path", "left")
        return rows.withColumn("slot", col("first_slot") + col("row"))

    def _rewrite(
        self, files: Sequence[ShardFile], splits: DataFrame, output: str
    ) -> list[ShardFile]:
        rows = size_aware_lookup(self._scan(files), splits, len(files), "file", "inner")
        split = array_max(F.filter("cuts", lambda split: split.slot <= col("slot")))
        unnest_document(rows, shard=split.receiver).write.parquet(
            f"{output}/data", partitionBy="shard"
        )

        written = self.spark.read.parquet(f"{output}/data")
        counts = written.groupBy(
            "shard", written.metadataColumn("_metadata")["file_path"]
        ).count()
        return sorted(ShardFile(*file) for file in counts.collect())


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Return the minimum-cost transfers that bring every shard within its capacity (default 0).

    A byte costs 0 to leave in place, 1 to move within its zone and 2 to move across zones. Routing
    through one hub node per zone keeps the network size linear in the number of shards.
    """
    total = sum(sizes.values())
    if sum(capacities.values()) < total:
        raise ValueError("the new shards cannot hold the corpus")
    shard_zones = {
        shard: ("zone", (zones or {}).get(shard))
        for shard in sorted({*sizes, *capacities})
    }
    network = FlowNetwork()
    for shard, zone in shard_zones.items():
        network.connect("old", shard, sizes.get(shard, 0))
        network.connect(shard, "new", capacities.get(shard, 0))
        network.connect(shard, zone, total, cost=1)
        network.connect(zone, shard, total)
    for zone in dict.fromkeys(shard_zones.values()):
        network.connect(zone, "between zones", total, cost=1)
        network.connect("between zones", zone, total)
    routes = network.cheapest_routes("old", "new")
    return [
        Transfer(nodes[0], nodes[-1], size) for nodes, size in routes if len(nodes) > 1
    ]


def _compute_split_points(
    blocks: DataFrame, transfers: Sequence[Transfer]
) -> DataFrame:
    """For each file that loses blocks, return the starting slot of each receiver's row range.

    A donor's transfers map to consecutive byte ranges counted from the end of the shard. Each
    block is assigned to the transfer whose range contains its midpoint.
    """
    bytes_sent, ranges = Counter(), []
    for donor, receiver, size in transfers:
        bytes_sent[donor] += size
        ranges.append((donor, bytes_sent[donor], receiver))
    limits = _create_df(
        blocks.sparkSession, ranges, "shard int, limit long, receiver int"
    )
    limits = limits.groupBy("shard").agg(
        collect_list(struct("limit", "receiver")).alias("to")
    )

    window = Window.partitionBy("shard").orderBy(desc("slot"))
    blocks = blocks.withColumn("middle", F.sum("size").over(window) - col("size") / 2)
    transfer = array_min(
        F.filter("to", lambda candidate: col("middle") < candidate.limit)
    )
    receiver = coalesce(transfer.receiver, "shard").alias("receiver")
    runs = size_aware_lookup(blocks, limits, len(ranges), "shard", "left")
    runs = runs.select("shard", "file", "slot", receiver).groupBy(
        "shard", "file", "receiver"
    )
    files = (
        runs.agg(F.min("slot").alias("slot"))
        .groupBy("shard", "file")
        .agg(
            collect_list(struct("slot", "receiver")).alias("cuts"),
            some(col("receiver") != col("shard")).alias("affected"),
        )
    )
    return files.filter("affected").select("file", "cuts")


def _create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it needs no Python worker."""
    names = StructType.fromDDL(schema).names
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)
