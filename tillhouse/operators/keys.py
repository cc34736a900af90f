"""Semi-joins and anti-joins of a large table against a much smaller set of keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# This many ids take about 100 MB as a hash table, which fits on any executor.
MAX_BROADCAST_KEYS = 2_000_000
# A bitmap has 64 words of 64 bits, one bit per id, and uses as much memory as 12 individual ids.
WORD_BITS, BITMAP_BITS = 6, 12
KEYS_PER_BITMAP = 12
# The id range of a larger key set is split into at most about a million blocks.
BLOCK_BITS = 20


class KeySet:
    """A DataFrame of keys, profiled once to choose the cheapest join strategy for every use.

    Small sets are broadcast to avoid shuffling the probed table. Large sets of ids are broadcast
    as exact bitmaps if they are dense enough to fit the same memory. Others use ``lookup``.
    A range filter on the first column also prunes the scan: ids and dates increase over time and
    changes mostly affect recent ones, so file statistics skip most files. Since a single old id can
    widen that range to the whole table, only the blocks that contain an id are shuffled.

    Bitmaps are materialised once, since building them can shuffle all ids. Without bitmaps,
    the DataFrame is recomputed on every use, so materialise it first if it is expensive.

    Attributes:
        size: The row count, including duplicates.
        has_bitmaps: Whether the keys are broadcast as bitmaps.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys, self.columns = keys, keys.columns
        first_col = col(keys.columns[0])
        data_type = keys.schema[0].dataType
        # Collect the bounds as strings to avoid Python's calendar and time zone conversions.
        bound_exprs = F.min(first_col).cast("string"), F.max(first_col).cast("string")
        self.size, *bounds = keys.agg(count("*"), *bound_exprs).first()
        self._in_range = first_col.between(
            *(lit(bound).cast(data_type) for bound in bounds)
        )
        self._block, self.has_bitmaps = None, False
        if (
            not self.is_small
            and isinstance(data_type, IntegralType)
            and None not in bounds
        ):
            min_id, max_id = map(int, bounds)
            self._block = shiftright(
                first_col, max((max_id - min_id).bit_length() - BLOCK_BITS, 0)
            )
            if len(self.columns) == 1:
                (bitmap_count,) = keys.agg(
                    approx_count_distinct(_bitmap_index(first_col))
                ).first()
                self.has_bitmaps = bitmap_count * KEYS_PER_BITMAP <= MAX_BROADCAST_KEYS
        self._bitmaps = (
            materialize(_bitmaps(keys, first_col)) if self.has_bitmaps else None
        )

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_BROADCAST_KEYS

    @property
    def is_broadcast(self) -> bool:
        return self.is_small or self.has_bitmaps

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key on all key columns (left semi-join)."""
        pruned = df.filter(self._in_range)
        if self._block is not None and not self.has_bitmaps:
            blocks = broadcast(
                self._keys.select(self._block.alias("_block")).distinct()
            )
            pruned = pruned.join(blocks, self._block == col("_block"), "left_semi")
        return self._join(pruned, "left_semi")

    def other_rows_in(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            joined = df.join(broadcast(self._keys), self.columns, how)
        elif self.has_bitmaps and isinstance(
            df.schema[self.columns[0]].dataType, IntegralType
        ):
            key = col(self.columns[0])
            is_set = get("_words", _word_index(key)).bitwiseAND(_bit_mask(key)) != 0
            join_condition = (_bitmap_index(key) == col("_bitmap")) & is_set
            joined = df.join(broadcast(self._bitmaps), join_condition, how)
        else:
            joined = lookup(df, self._keys.distinct(), self.columns, how)
        return joined.select(*df.columns)


def count_distinct_keys(
    df: DataFrame, key: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null keys per group as ``output_col``.

    Integer ids are packed into 64-bit words, so up to 64 consecutive ids share one shuffle row.
    """
    key_col = col(f"`{key}`")
    if not isinstance(df.schema[key].dataType, IntegralType):
        return df.groupBy(*group_cols).agg(count_distinct(key_col).alias(output_col))
    word_index = shiftright(key_col, WORD_BITS).alias("_word")
    words = df.groupBy(*group_cols, word_index).agg(
        bit_or(_bit_mask(key_col)).alias("_bits")
    )
    return words.groupBy(*group_cols).agg(
        zeroifnull(F.sum(bit_count("_bits"))).alias(output_col)
    )


def _bitmaps(keys: DataFrame, key: Column) -> DataFrame:
    """Build one row per non-empty ``_bitmap`` with its ``_words`` array. Empty words are null."""
    words = (
        keys.filter(key.isNotNull())
        .groupBy(_bitmap_index(key).alias("_bitmap"), _word_index(key).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .groupBy("_bitmap")
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words"))
    )
    word_array = transform(
        sequence(lit(0), lit(63)), lambda i: try_element_at("words", i)
    )
    return words.select("_bitmap", word_array.alias("_words"))


def _bitmap_index(key: Column) -> Column:
    return shiftright(key, BITMAP_BITS)


def _word_index(key: Column) -> Column:
    return shiftright(key, WORD_BITS).bitwiseAND(63).cast("int")


def _bit_mask(key: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), key.bitwiseAND(63).cast("int")
    )
