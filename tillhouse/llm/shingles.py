"""Blocks of a sparse incidence matrix with one row per text and one column per word n-gram."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import (
    GOLDEN,
    TokenizedTexts,
    to_list_array,
    run_offsets,
    positions_in_runs,
    mix_hash64,
)

# Columns that contribute to more than this fraction of the output cells use dense multiplication.
DENSITY_THRESHOLD = 1 / 400
# Chunk size, in elements, for both dense and sparse multiplication.
WORKING_CELLS = 1 << 21


@dataclass(frozen=True)
class IncidenceMatrix:
    """A block of rows from a sparse binary matrix.

    Attributes:
        sizes: The number of nonzero entries in each row.
        columns: The 64-bit column ids of the nonzero entries, in row-major order.
    """

    sizes: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, ngram_size: int) -> IncidenceMatrix:
        """Build a matrix of each text's distinct word n-grams, after ASCII lowercasing.

        A text with fewer than ``ngram_size`` words yields one n-gram, or none if it has no words.
        """
        words = TokenizedTexts(pc.ascii_lower(texts))
        # Zero-pad each text so that n-grams do not cross text boundaries.
        offsets = run_offsets(words.counts + ngram_size - 1)
        padded = np.zeros(offsets[-1] + ngram_size - 1, np.uint64)
        padded[np.arange(len(words.codes)) + words.owners * (ngram_size - 1)] = (
            words.hashes()
        )
        ngram_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(ngram_size):
            ngram_hashes = (
                ngram_hashes * GOLDEN + padded[shift : shift + len(ngram_hashes)]
            )

        counts = np.maximum(words.counts - (ngram_size - 1), words.counts > 0)
        row_indices = np.repeat(np.arange(len(texts)), counts)
        columns = mix_hash64(
            ngram_hashes[offsets[row_indices] + positions_in_runs(counts)]
        )
        for row in np.split(columns, np.cumsum(counts)):
            row.sort()
        is_first = np.ones(len(columns), bool)
        is_first[1:] = (columns[1:] != columns[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        return cls(
            np.bincount(row_indices[is_first], minlength=len(texts)), columns[is_first]
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> IncidenceMatrix:
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        return cls(sizes, lists.flatten().to_numpy().view(np.uint64))

    def to_lists(self) -> pa.ListArray:
        return to_list_array(self.columns.view(np.int64), self.sizes)

    def names(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each row. Identical rows have the same fingerprint."""
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.columns))[
            run_offsets(self.sizes)
        ]
        return np.diff(prefix_sums).view(np.int64)

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Count the columns shared by each pair of rows: this block times ``other`` transposed."""
        columns, codes = np.unique(
            np.append(self.columns, other.columns), return_inverse=True
        )
        left = _CscBlock(self.sizes, codes[: len(self.columns)], len(columns))
        right = _CscBlock(other.sizes, codes[len(self.columns) :], len(columns))
        product = np.zeros((left.height, right.height), np.int64)
        pair_counts = left.counts * right.counts

        dense_cols = np.flatnonzero(
            pair_counts > max(product.size * DENSITY_THRESHOLD, 16)
        )
        chunk_size = WORKING_CELLS // max(*product.shape, 1) + 1
        for chunk in np.split(
            dense_cols, np.arange(chunk_size, len(dense_cols), chunk_size)
        ):
            product += (left.dense(chunk) @ right.dense(chunk).T).astype(np.int64)

        pair_counts[dense_cols] = 0
        sparse_cols = np.flatnonzero(pair_counts)
        splits = (
            np.flatnonzero(
                np.diff(np.cumsum(pair_counts[sparse_cols]) // WORKING_CELLS)
            )
            + 1
        )
        for chunk in np.split(sparse_cols, splits):
            cols = np.repeat(chunk, left.counts[chunk])
            flat_indices = np.repeat(
                left.rows(chunk), right.counts[cols]
            ) * right.height + right.rows(cols)
            product += np.bincount(flat_indices, minlength=product.size).reshape(
                product.shape
            )
        return product


class _CscBlock:
    """A block in compressed sparse column (CSC) format, with zero-based column indices."""

    def __init__(
        self, row_sizes: np.ndarray, col_indices: np.ndarray, num_cols: int
    ) -> None:
        self.height = len(row_sizes)
        self.counts = np.bincount(col_indices, minlength=num_cols)
        self._starts = run_offsets(self.counts)
        self._rows = np.repeat(np.arange(self.height), row_sizes)[
            np.argsort(col_indices)
        ]

    def rows(self, columns: np.ndarray) -> np.ndarray:
        """Return the row indices of the nonzero entries in ``columns``, in column-major order."""
        counts = self.counts[columns]
        return self._rows[
            np.repeat(self._starts[columns], counts) + positions_in_runs(counts)
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows(columns), np.repeat(np.arange(len(columns)), self.counts[columns])
        ] = 1
        return matrix
