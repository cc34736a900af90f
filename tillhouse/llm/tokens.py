"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.words import (
    WordCache,
    TokenizedTexts,
    to_list_array,
    run_offsets,
    positions_in_runs,
)
from tillhouse.llm.workers import Batches, map_arrow_partitions, slice_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# The tokenizer is fastest when the words in each call fit in the CPU cache.
WORDS_PER_CALL = 512
# Encoding needs little memory per byte, and larger slices have fewer distinct words per byte.
ENCODING_BATCH_BYTES = 8 << 20
WHITESPACE_PROBE = " It's  2 o'clock,\tor\n\n10\v?\f!\r\nlater "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer built from a JSON ``definition``, with no special tokens, padding or truncation."""

    definition: str

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        if self._drops_white_space:
            words = TokenizedTexts(texts)
            ids = self._word_ids(words.distinct).take(words.codes)
            counts = np.bincount(
                words.owners, ids.value_lengths().to_numpy(), len(texts)
            )
        else:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            counts = ids.value_lengths().to_numpy()
        return ids.flatten().to_numpy(), counts.astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether the tokenizer drops whitespace, so each word can be encoded once (much faster)."""
        probe_ids = self._tokenizer.encode(
            WHITESPACE_PROBE, add_special_tokens=False
        ).ids
        return (
            probe_ids
            == self._encode_words(pa.array(WHITESPACE_PROBE.split()))
            .flatten()
            .to_pylist()
        )

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = (
                words[start : start + WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            id_arrays.append(to_list_array(np.array(encoding.ids, np.uint32), counts))
        return pa.concat_arrays(id_arrays)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``max_length`` ids.

    Returns:
        One row per chunk, with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
        offset in the document), ``length`` and ``ids`` (packed little-endian uint32 values).
        A null or empty text yields only ``end_id``. Duplicate rows each produce their own chunks.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, token_counts = broadcast_encoder.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        chunk_counts = token_counts // max_length + 1
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_idx = positions_in_runs(chunk_counts)
        lengths = np.minimum(
            token_counts[doc_idx] + 1 - chunk_idx * max_length, max_length
        )
        byte_offsets = (run_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * max_length,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            }
        )

    def tokenize_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                tokenize_batch(batch[rows])
                for rows in slice_by_bytes(batch["text"], ENCODING_BATCH_BYTES)
            )

    doc_id_ddl = docs.select(col("doc_id").alias("doc_id")).schema.toDDL()
    texts = docs.select(col("doc_id").alias("doc_id"), text_or_empty().alias("text"))
    return map_arrow_partitions(
        texts,
        tokenize_partition,
        f"{doc_id_ddl}, piece int, start long, length long, ids binary",
    )
