"""An exact Jaccard self-join on word n-grams, as a blocked sparse matrix product.

With a row per distinct set of n-grams and a column per n-gram, the matrix times its transpose
holds all intersection sizes. Size-based bounds (Bayardo, Ma and Srikant, 2007) restrict the work
to the small part of that product that can contain a link, i.e. a pair that meets the threshold t:

1. Pruning: a row of size s needs an overlap of t * s. It is dropped if too many of its columns
   are singletons, which occur in no other row.
2. Prefix filtering: two linked rows share a column among their rarest (1 - t) * s + 1.
3. Blocking: similar rows are grouped into blocks of bounded size. Two blocks are multiplied only
   for the rows that pass the prefix and size filters. Rows close to the same cluster centre need
   not be compared with each other.
4. Verification: a task multiplies one pair of blocks (a tile), and returns one record per linked
   row rather than per pair.

N-grams and sets are identified by 64-bit hashes. Nothing else is approximate, sampled or capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import (
    document_rank,
    filter_kept_documents,
    settle,
    size_aware_lookup,
    text_or_empty,
)
from tillhouse.llm.shingles import IncidenceMatrix
from tillhouse.llm.words import to_list_array
from tillhouse.llm.workers import (
    Batches,
    map_arrow_partitions,
    apply_text_udf,
    slice_by_bytes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Target number of nonzeros per column block and per row block. Each row counts as at least
# MIN_WEIGHT, which limits a block to about a thousand rows and a tile to about a million cells.
COLUMN_BLOCK_NNZ = 1_500_000
ROW_BLOCK_ONES = 400_000
MIN_WEIGHT = 400
# A cluster of similar rows gets dedicated blocks if it exceeds this fraction of a block.
LARGE_CLUSTER_FRACTION = 1 / 4
# The fraction of columns scanned for singletons is this factor times (1 - threshold). A row is
# pruned only if it provably has no link, so the factor just shifts work between stages.
SINGLETON_SEARCH_FACTOR = 2.5
# Sentinel owner for a column that occurs in multiple rows. It is the row ID of the empty set.
MULTIPLE_ROWS = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if their ``width``-word n-gram sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words yields a single n-gram. A null text or one without words has no links.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a fraction, so that a pair exactly on it is never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, part: Numbers, total: Numbers) -> Numbers:
        numerator, denominator = self.ratio
        return part * denominator >= total * numerator

    def links(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Return whether two sets with this overlap and combined size meet the threshold."""
        return self.reached(overlap, size_sum - overlap)


def find_similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Self-join ``docs`` on Jaccard similarity and assign each row to a connected component.

    Args:
        count_links: Whether to compute ``n_links``. Disabling it gives the same groups and makes
            large ones cheaper: near duplicates skip pairwise comparison if they link to their
            cluster centre, rather than only if they are within half the allowed distance of it.

    Returns:
        One row per input row, with ``doc_id``, ``rank``, ``n_shingles`` (the size of its set),
        ``component_id`` (the smallest ID in its component, including its own), ``first`` (the
        lowest rank in its component) and, if requested, ``n_links`` (the number of other rows it
        links to).
    """
    doc_sets = settle(_describe(docs, similarity.width))
    set_aggs = (
        F.min("size").alias("size"),
        F.min("rank").alias("rank"),
        count("*").alias("copies"),
    )
    shingle_sets = settle(
        doc_sets.filter(col("size") > 0).groupBy("row").agg(*set_aggs)
    )
    candidates = settle(_prune_candidates(docs, shingle_sets, similarity))
    weight = greatest("size", lit(MIN_WEIGHT))
    num_candidates, total_weight = candidates.agg(
        count("*"), zeroifnull(F.sum(weight))
    ).first()

    candidate_texts = size_aware_lookup(
        docs.select(document_rank(), "text"),
        candidates,
        num_candidates,
        "rank",
        "inner",
    )
    shingle_hashes = apply_text_udf(
        docs.sparkSession,
        lambda texts: IncidenceMatrix.of_texts(texts, similarity.width).to_lists(),
        "array<long>",
    )
    matrix = candidate_texts.dropDuplicates(["row"]).select(
        "row", "size", "copies", shingle_hashes.alias("columns")
    )
    matrix = settle(matrix)

    prefixes = settle(_build_prefixes(matrix, similarity).withColumn("weight", weight))
    cores = settle(
        _find_cluster_cores(prefixes, matrix, similarity, as_cliques=count_links)
    )
    block_assignments = settle(
        _place(prefixes.join(cores, "row", "left"), total_weight // ROW_BLOCK_ONES + 1)
    )
    tile_links = _multiply(
        _assign_tiles(block_assignments, similarity), matrix, similarity
    )
    linked_rows = settle(tile_links.unionByName(_intra_core_links(block_assignments)))

    groups = shingle_sets.join(
        _connected_components(linked_rows, candidates), "row", "left"
    ).select(
        "row",
        coalesce("first", "rank").alias("first"),
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
    )
    min_rank = coalesce("first", "rank")
    result = lookup(doc_sets, groups, "row").select(
        "rank.doc_id",
        "rank",
        col("size").alias("n_shingles"),
        min_rank["doc_id"].alias("component_id"),
        min_rank.alias("first"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-ranked row, unchanged, from each group of near or exact duplicates."""
    groups = find_similarity_groups(docs, similarity, count_links=False)
    return filter_kept_documents(
        docs, groups.withColumn("kept", col("rank") == col("first"))
    )


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``rank``, with the hash (``row``) and ``size`` of its n-gram set."""

    def summarize_sets(texts: pa.Array) -> pa.Array:
        matrix = IncidenceMatrix.of_texts(texts, width)
        return pa.StructArray.from_arrays(
            [matrix.names(), matrix.sizes], ["row", "size"]
        )

    set_summary = apply_text_udf(
        docs.sparkSession, summarize_sets, "row long, size long"
    ).alias("set")
    return docs.select(document_rank(), set_summary).select("rank", "set.*")


def _prune_candidates(
    docs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop the sets that provably have too many singleton columns to meet the threshold.

    The matrix is transposed as arrays, one per slice of texts and column block. Within a block,
    columns are keyed by 32 bits; a collision only makes a singleton column look shared.
    """
    scan_fraction = min(SINGLETON_SEARCH_FACTOR * (1 - similarity.threshold), 1)
    (nnz,) = shingle_sets.agg(zeroifnull(F.sum("size"))).first()
    num_blocks = max(nnz // COLUMN_BLOCK_NNZ, 32)
    num_scanned_blocks = max(math.ceil(num_blocks * scan_fraction), 1)

    def split_by_column_block(batches: Batches) -> Batches:
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
        ):
            matrix = IncidenceMatrix.of_texts(texts, similarity.width)
            column_keys = matrix.columns % np.uint64(num_blocks << 32)
            is_scanned = column_keys < num_scanned_blocks << 32
            row_ids = np.repeat(matrix.names(), matrix.sizes)
            column_keys, row_ids = _find_column_owners(
                column_keys[is_scanned], row_ids[is_scanned]
            )
            block_ids, counts = np.unique(
                column_keys >> np.uint64(32), return_counts=True
            )
            list_arrays = to_list_array(
                column_keys.astype(np.int32), counts
            ), to_list_array(row_ids, counts)
            yield pa.record_batch(
                [block_ids.astype(np.int32), *list_arrays], ["block", "columns", "rows"]
            )

    def count_singletons(batches: Batches) -> Batches:
        if partition_batches := list(batches):
            block = pa.Table.from_batches(partition_batches)
            _, owners = _find_column_owners(
                *(
                    pc.list_flatten(list_array).to_numpy()
                    for list_array in block.columns
                )
            )
            owner_counts = np.unique(
                owners[owners != MULTIPLE_ROWS], return_counts=True
            )
            yield pa.record_batch(list(owner_counts), ["row", "private"])

    texts = docs.select(text_or_empty().alias("text"))
    partial_blocks = map_arrow_partitions(
        texts, split_by_column_block, "block int, columns array<int>, rows array<long>"
    )
    blocks = partial_blocks.repartitionById(num_scanned_blocks, "block").drop("block")
    singleton_counts = map_arrow_partitions(
        blocks, count_singletons, "row long, private long"
    )
    singleton_counts = singleton_counts.groupBy("row").agg(
        F.sum("private").alias("private")
    )
    is_candidate = similarity.reached(col("size") - zeroifnull("private"), col("size"))
    return (
        shingle_sets.join(singleton_counts, "row", "left")
        .filter(is_candidate)
        .drop("private")
    )


def _find_column_owners(
    columns: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns, each with its only row, or ``MULTIPLE_ROWS`` if shared."""
    order = np.argsort(columns)
    columns, rows = columns[order], rows[order]
    is_group_start = np.ones(len(columns), bool)
    is_group_start[1:] = columns[1:] != columns[:-1]
    min_rows, max_rows = (
        ufunc.reduceat(rows, np.flatnonzero(is_group_start))
        for ufunc in (np.minimum, np.maximum)
    )
    return columns[is_group_start], np.where(
        min_rows == max_rows, min_rows, MULTIPLE_ROWS
    )


def _build_prefixes(matrix: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``prefix`` and blocking attributes of each row with shared columns in its prefix.

    ``leader`` is the smallest row ID with any of these columns, and is usually the same for near
    duplicates. A row is ``passive`` if it shares too few columns to link to a row of its own size,
    so two passive rows never link. ``shared`` is the number of its columns that also occur in other
    rows, and ``rarest`` is the lowest row frequency among them.
    """
    entries = matrix.select("row", "size", explode("columns").alias("column"))
    column_stats = entries.groupBy("column").agg(
        count("*").alias("rows"), F.min("row").alias("leader")
    )
    shared_entries = lookup(
        entries, column_stats.filter(col("rows") > 1), "column", "inner"
    )

    # If this is the rarest column shared with another row, its position bounds their overlap.
    frequency_window = Window.partitionBy("row").orderBy(desc("rows"), "column")
    shared_entries = shared_entries.withColumn(
        "bound", row_number().over(frequency_window).cast("long")
    )
    prefix_groups = shared_entries.filter(
        similarity.reached(col("bound"), col("size"))
    ).groupBy("row", "size")
    return prefix_groups.agg(
        collect_list("column").alias("prefix"),
        F.min("leader").alias("leader"),
        (~similarity.links(F.max("bound"), 2 * col("size"))).alias("passive"),
        F.max("bound").alias("shared"),
        F.min("rows").alias("rarest"),
    )


def _find_cluster_cores(
    prefixes: DataFrame,
    matrix: DataFrame,
    similarity: SimilarityConfig,
    as_cliques: bool,
) -> DataFrame:
    """Find each large cluster's core: the rows close to ``centre``, its most representative row.

    Core rows link to the centre, so they are connected. With ``as_cliques``, they must be within
    half the allowed Jaccard distance of it, so by the triangle inequality every pair links.
    """
    centrality = struct(col("shared") / col("size"), "rarest", "row")
    centre_agg = max_by("row", centrality).alias("centre")
    clusters = prefixes.groupBy("leader").agg(F.sum("weight").alias("load"), centre_agg)
    centres = matrix.select(col("row").alias("centre"), col("columns").alias("central"))
    centres = settle(clusters.filter(_is_large_cluster())).join(centres, "centre")

    members = lookup(
        prefixes.select("row", "leader").join(matrix, "row"), centres, "leader", "inner"
    )
    members = members.withColumn(
        "overlap", size(array_intersect("columns", "central")).cast("long")
    )
    overlap = col("overlap")
    union_size = col("size") + size("central") - overlap
    is_close = similarity.reached(
        2 * overlap - union_size if as_cliques else overlap, union_size
    )
    return members.filter(is_close).select("row", "centre", "copies")


def _intra_core_links(block_assignments: DataFrame) -> DataFrame:
    """Return the links between core rows that no tile compares, in the schema of ``_multiply``."""
    core_rows = block_assignments.filter(isnotnull("centre"))
    bucket_totals = (
        core_rows.filter("quiet")
        .groupBy("shelf")
        .agg(F.sum("copies").alias("all_copies"))
    )
    link_count = zeroifnull(col("all_copies") - col("copies")).alias("links")
    return lookup(core_rows, bucket_totals, "shelf").select(
        "row", col("centre").alias("root"), link_count
    )


def _is_large_cluster() -> Column:
    return col("load") > ROW_BLOCK_ONES * LARGE_CLUSTER_FRACTION


def _place(prefixes: DataFrame, num_shared_blocks: int) -> DataFrame:
    """Assign each row to a bucket (``shelf``) and to one block (``part``) of its ``parts`` blocks.

    A cluster is the rows with the same leader. Small clusters share single-block buckets, and large
    ones get dedicated buckets. A ``quiet`` bucket holds a large cluster's passive or core rows,
    which need not be compared with each other.
    """
    rows = prefixes.withColumn("family", xxhash64("leader", "passive", "centre"))
    cluster_loads = rows.groupBy("family").agg(F.sum("weight").alias("load"))
    rows = lookup(rows, cluster_loads.filter(_is_large_cluster()), "family")
    is_large = isnotnull("load")
    num_blocks = coalesce(ceil(col("load") / ROW_BLOCK_ONES), lit(1))
    return rows.withColumns(
        {
            "shelf": when(is_large, col("family")).otherwise(
                pmod("family", num_shared_blocks)
            ),
            "parts": num_blocks,
            "part": pmod("row", num_blocks),
            "quiet": is_large & (col("passive") | isnotnull("centre")),
        }
    )


def _assign_tiles(
    block_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each ``row`` to its tiles, flagging its block as the ``left`` and/or ``right`` factor."""
    prefix_entries = block_assignments.withColumn("column", explode("prefix"))
    bucket = struct("shelf", "parts").alias("other")
    prefix_index = prefix_entries.groupBy("column", bucket)
    prefix_index = prefix_index.agg(
        F.min("size").alias("least"), F.max("shared").alias("most_shared")
    )
    # Assume the best case in the other bucket: its smallest row, with the largest possible overlap.
    max_overlap = least("shared", "most_shared")
    passes_size_filter = similarity.links(
        max_overlap, col("size") + greatest("least", max_overlap)
    )
    is_other_bucket = col("shelf") != col("other.shelf")
    cross_bucket = lookup(prefix_entries, prefix_index, "column", "inner").filter(
        passes_size_filter & is_other_bucket
    )

    own_block = struct("shelf", "part").alias("own")
    same_bucket = block_assignments.filter(~col("quiet")).select(
        "row", own_block, bucket
    )
    comparisons = (
        cross_bucket.select("row", own_block, "other")
        .distinct()
        .unionByName(same_bucket)
    )
    block_index = explode(sequence(lit(0), col("other.parts") - 1))
    comparisons = comparisons.withColumn("part", block_index)
    block_pair = col("own"), struct("other.shelf", "part")
    return comparisons.select(
        "row",
        array(least(*block_pair), greatest(*block_pair)).alias("tile"),
        (block_pair[0] <= block_pair[1]).alias("left"),
        (block_pair[0] >= block_pair[1]).alias("right"),
    )


def _multiply(
    tiles: DataFrame, matrix: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Multiply each tile and return its linked rows, with their local ``links`` count and ``root``."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        row_ids, sizes, copies = (
            tile[name].to_numpy() for name in ("row", "size", "copies")
        )
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        columns = tile["columns"].combine_chunks()
        overlaps = IncidenceMatrix.overlaps(
            *(IncidenceMatrix.of_lists(columns.take(idx)) for idx in (left, right))
        )
        adjacency = similarity.links(overlaps, sizes[left, None] + sizes[right])
        adjacency &= left[:, None] != right

        link_counts = np.zeros(len(row_ids), np.int64)
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        src, dst = np.nonzero(adjacency)
        roots = _min_component_labels(row_ids, left[src], right[dst])
        return pa.table({"row": row_ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    tile_groups = tiles.join(matrix, "row").groupBy("tile")
    return tile_groups.applyInArrow(multiply_tile, "row long, root long, links long")


def _min_component_labels(
    names: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``names`` with the smallest in its component, given edges as index pairs."""
    sorted_names, nodes = np.unique(names, return_inverse=True)
    roots = np.arange(len(sorted_names))
    src = nodes[src]
    dst = nodes[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return sorted_names[roots[nodes]]


def _connected_components(linked_rows: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return each linked row with its component's lowest rank (``first``) and its total ``links``.

    Every row is contracted into its smallest root. Most groups lie within one tile, so few edges
    remain between roots, and only those need the iterative algorithm.
    """
    rows = linked_rows.groupBy("row").agg(
        F.min("root").alias("home"), F.sum("links").alias("links")
    )
    rows = settle(rows.join(shingle_sets.select("row", "rank"), "row"))
    edges = linked_rows.join(rows.select("row", "home"), "row").filter(
        col("root") != col("home")
    )
    components = connected_components(
        edges.select("root", "home").distinct().toDF("a", "b")
    )
    rows = lookup(rows, components.toDF("home", "component"), "home")
    rows = rows.withColumn("component", coalesce("component", "home"))
    min_ranks = rows.groupBy("component").agg(F.min("rank").alias("first"))
    return lookup(rows, min_ranks, "component").select("row", "first", "links")
