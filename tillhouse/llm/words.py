"""Dictionary-encode the words in a batch of texts, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

MAX_CACHE_BYTES = 48 << 20

# The multipliers of the SplitMix64 generator.
GOLDEN, MIX_1, MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace and dictionary-encoded, preserving word order.

    Attributes:
        distinct: The distinct words.
        codes: For each word occurrence, its index in ``distinct``.
        owners: For each word occurrence, the index of its source text.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary.cast(pa.string())
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.owners: np.ndarray = (
            pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
        )
        self.counts: np.ndarray = np.bincount(self.owners, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))[
            self.codes
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one row per distinct word, over the words of each text."""
        sums = [
            np.bincount(self.owners, column[self.codes], len(self.counts))
            for column in values.T
        ]
        return np.stack(sums, axis=1).astype(np.float64)


class WordCache:
    """Caches the first ``MAX_CACHE_BYTES`` of results from an expensive per-word function.

    Frequent words appear early, so a worker soon has cache misses only for rare words.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array]) -> None:
        self._function = func
        self._words = pa.array([], pa.string())
        self._results = func(self._words)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        # Looking up cached words in the batch needs a smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        misses = np.delete(np.arange(len(distinct_words)), batch_indices[hits])
        new_words = distinct_words.take(misses)
        new_results = self._function(new_words)
        results = pa.concat_arrays([self._results.take(hits), new_results])
        if self._words.nbytes + self._results.nbytes < MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._results = pa.concat_arrays([self._results, new_results])
        order = np.empty(len(distinct_words), np.int64)
        order[np.concatenate([batch_indices[hits], misses])] = np.arange(
            len(distinct_words)
        )
        return results.take(order)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of ``lengths``, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., n - 1`` for each ``n`` in ``lengths``."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def to_fixed_size_list_array(matrix: np.ndarray) -> pa.FixedSizeListArray:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def to_numpy_matrix(rows: pa.FixedSizeListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), rows.type.list_size)
