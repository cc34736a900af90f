"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the keys that share a bit prefix. Its ID is that prefix with a leading 1 bit, so
bucket 1 holds every key, and bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class HashDirectory:
    """Maps keys to buckets, with one slot for each ``depth``-bit key prefix."""

    def __init__(self, buckets: Iterable[int] = (1,)) -> None:
        """Build the directory from ``buckets``, which must cover the key space without overlap."""
        bucket_depths = {bucket: bucket.bit_length() - 1 for bucket in buckets}
        global_depth = max(bucket_depths.values())
        sorted_buckets = sorted(
            bucket_depths,
            key=lambda bucket: bucket << (global_depth - bucket_depths[bucket]),
        )
        local_depths = np.array([bucket_depths[bucket] for bucket in sorted_buckets])
        self._local_depths = np.repeat(local_depths, 1 << (global_depth - local_depths))

    @property
    def depth(self) -> int:
        return len(self._local_depths).bit_length() - 1

    @property
    def slots(self) -> np.ndarray:
        """The bucket ID of each slot."""
        return np.arange(1 << self.depth, 2 << self.depth) >> (
            self.depth - self._local_depths
        )

    def loads(self, histogram: np.ndarray) -> np.ndarray:
        """Return each slot's bucket load, given a histogram of prefixes of at least ``depth`` bits."""
        slots = self.slots
        return np.bincount(slots, histogram.reshape(len(slots), -1).sum(axis=1))[slots]

    def split_overfull(self, histogram: np.ndarray, capacity: int) -> None:
        """Split buckets until each is within ``capacity`` or covers a single histogram bin.

        The directory doubles when a bucket with only one slot has to split.
        """
        max_depth = len(histogram).bit_length() - 1
        while True:
            overfull = (self.loads(histogram) > capacity) & (
                self._local_depths < max_depth
            )
            if not overfull.any():
                return
            if self._local_depths[overfull].max() == self.depth:
                self._local_depths, overfull = self._local_depths.repeat(
                    2
                ), overfull.repeat(2)
            self._local_depths += overfull
