"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import run_offsets, positions_in_runs

# Words are split into spans of at most this many bytes, which bounds the depth of the lattice.
MAX_SPAN = 64
# Piece probabilities are scaled by this factor per byte. If none is below 1e-7, the sum over a
# span stays between 1e-256 and 1e192, so log-space arithmetic is not needed.
BYTE_SCALE = 1e3
MIN_PROBABILITY = 1e-7


class Vocabulary:
    """A trie of byte strings. All single bytes are included, so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
        )
        self.scales = BYTE_SCALE ** np.minimum(
            [len(piece) for piece in self.pieces], MAX_SPAN
        )
        node_ids = {b"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:end], len(node_ids))
        # The transition at index i encodes a (parent, byte) pair and leads to node i + 1.
        self._steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )
        self.piece_at = np.full(len(node_ids), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken file, in which each line holds a Base64-encoded piece and its rank."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return the child of each of ``nodes`` for its next byte, or 0 if there is none."""
        return self._steps.get_indexer(nodes * 256 + next_bytes) + 1


class Lattice:
    """A lattice over a batch of words, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        self._vocabulary = vocabulary
        self._words = len(words)
        word_lengths = pc.binary_length(words).to_numpy()
        span_counts = -(-word_lengths // MAX_SPAN)
        self._word_of_span = np.repeat(np.arange(len(words)), span_counts)
        remaining_bytes = (
            word_lengths[self._word_of_span] - positions_in_runs(span_counts) * MAX_SPAN
        )
        self._sizes = np.minimum(remaining_bytes, MAX_SPAN)
        self._first = run_offsets(self._sizes + 1)[:-1]
        self._last = self._first + self._sizes
        self._span_at = np.repeat(np.arange(len(self._sizes)), self._sizes + 1)

        word_bytes = b"".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False))
        has_next_byte = np.ones(len(self._span_at), bool)
        has_next_byte[self._last] = False
        next_bytes = np.zeros(len(has_next_byte), np.uint8)
        next_bytes[has_next_byte] = np.frombuffer(word_bytes, np.uint8)

        # Arcs are grouped by start offset within the span, then by length. No start or end node
        # repeats within a group, and all arcs into a node precede those out of it.
        self._arcs: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for offset in range(self._sizes.max(initial=0)):
            starts = self._first[self._sizes > offset] + offset
            trie_nodes = np.zeros(len(starts), np.int64)
            length = 0
            while len(starts):
                trie_nodes = vocabulary.step(trie_nodes, next_bytes[starts + length])
                length += 1
                piece_ids = vocabulary.piece_at[trie_nodes]
                is_match = piece_ids >= 0
                self._arcs.append(
                    (starts[is_match], starts[is_match] + length, piece_ids[is_match])
                )
                can_extend = (trie_nodes > 0) & has_next_byte[starts + length]
                starts = starts[can_extend]
                trie_nodes = trie_nodes[can_extend]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        forward = self._forward(probabilities * self._vocabulary.scales)
        span_log_likelihoods = np.log(forward[self._last]) - self._sizes * np.log(
            BYTE_SCALE
        )
        return np.bincount(self._word_of_span, span_log_likelihoods, self._words)

    def expected_counts(
        self, probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``frequencies``."""
        weights = probabilities * self._vocabulary.scales
        forward = self._forward(weights)
        counts = np.zeros(len(weights))
        backward = np.zeros(len(forward))
        backward[self._last] = 1
        span_weights = frequencies[self._word_of_span] / forward[self._last]
        for starts, ends, piece_ids in reversed(self._arcs):
            suffix_scores = weights[piece_ids] * backward[ends]
            backward[starts] += suffix_scores
            np.add.at(
                counts,
                piece_ids,
                forward[starts] * suffix_scores * span_weights[self._span_at[starts]],
            )
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(len(self._span_at))
        forward[self._first] = 1
        for starts, ends, piece_ids in self._arcs:
            forward[ends] += forward[starts] * weights[piece_ids]
        return forward
