"""Pack pieces into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.corpus import (
    nest_document,
    settle,
    size_aware_lookup,
    unnest_document,
)
from tillhouse.llm.workers import Batches, map_arrow_partitions


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Pack items in the given order and return the bin and offset of each.

    Let N(g) be the number of open bins with a gap of g. Each item goes to the bin that minimizes
    the sum of N(g) squared, with ties broken by best fit. This keeps gap sizes varied, so later
    items can find an exact fit. The published algorithm also opens bins just for variety, which
    wastes a third of the space when all lengths are similar. This version opens a bin only when
    no existing bin has room.
    """
    counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in counts]
    placements, num_bins = [], 0
    for length in lengths:
        slack = np.flatnonzero(counts[length:])
        if len(slack):
            delta = np.where(slack > 0, 2 * counts[slack] + 1, 0) - (
                2 * counts[slack + length] - 1
            )
            gap = int(slack[delta.argmin()]) + length
            counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        if gap > length:
            counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        placements.append((bin_id, capacity - gap))
    return placements


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 50_000) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into pools of about ``pool_size``, so all pools have the same length
    distribution. Each task packs one pool, longest pieces first, leaving about one sequence partly
    empty. Only lengths are shuffled to those tasks, regardless of the other input columns.

    Raises:
        ValueError: If a ``length`` is null, below 1 or above ``capacity``.
    """
    # Materialize the row id before anything depends on it, so a task retry cannot change it.
    row_id = monotonically_increasing_id().alias("number")
    rows = settle(
        nest_document(pieces, row_id, col("length").cast("long").alias("length"))
    )
    has_valid_length = col("length").between(1, capacity)
    count, valid_count = rows.agg(F.count("*"), count_if(has_valid_length)).first()
    if valid_count < count:
        raise ValueError(
            f"{count - valid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack_pool(batches: Batches) -> Batches:
        if not (batch_list := list(batches)):
            return
        sort_keys = [("length", "descending"), ("number", "ascending")]
        pool = pa.concat_batches(batch_list).sort_by(sort_keys)
        bins, offsets = np.array(
            pack_by_sum_of_squares(pool["length"].to_pylist(), capacity)
        ).T
        columns = [pool["number"], bins * num_pools + pool["pool"].to_numpy(), offsets]
        yield pa.record_batch(columns, ["number", "sequence_id", "offset"])

    num_pools = count // pool_size + 1
    pool_id = pmod(xxhash64("number"), lit(num_pools)).cast("int").alias("pool")
    partitioned = rows.select("number", "length", pool_id).repartitionById(
        num_pools, "pool"
    )
    placements = map_arrow_partitions(
        partitioned, pack_pool, "number long, sequence_id long, offset long"
    )
    packed = size_aware_lookup(rows, placements, count, "number", "left")
    return unnest_document(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``offsets`` and ``doc_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )
