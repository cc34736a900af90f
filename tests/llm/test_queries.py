"""Tests for the predefined LLM queries on the sample documents."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support.frames import values
from tests.support.sql import assert_same_rows, run_sql
from tillhouse.llm import queries
from tillhouse.queries.definitions import load_definitions

SQL_DEFINITIONS = load_definitions(queries.SQL_FOLDER)


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


def column_by_id(folder, table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column] for row in pq.read_table(folder / table).to_pylist()
    }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, folder, name):
    result = getattr(queries, name)(spark, str(folder))
    assert_same_rows(result.toArrow(), run_sql(SQL_DEFINITIONS[name], folder))


@pytest.mark.parametrize(
    ("query", "answer", "table", "truth", "fold"),
    [
        (queries.quality_scores, "predicted", "labels.parquet", "quality", (3, 1)),
        (queries.document_languages, "lang_pred", "documents.parquet", "lang", (5, 0)),
    ],
)
def test_model_accuracy_on_held_out_rows(
    spark, folder, query, answer, table, truth, fold
):
    labels = column_by_id(folder, table, truth)
    rows = values(query(spark, str(folder)), "doc_id", "held_out", answer)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1])
        for doc_id, held_out, _ in rows
    )
    is_correct = [
        labels[doc_id] == pred
        for doc_id, held_out, pred in rows
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)


def test_shards_contain_all_documents_with_skew_below_max_document_size(spark, folder):
    texts = column_by_id(folder, "documents.parquet", "text")
    shards_df = queries.balanced_shards(spark, str(folder))
    shard_sizes = Counter()
    assert values(shards_df, "doc_id", "size", "text_crc32") == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    for shard, size in values(shards_df, "shard", "size"):
        shard_sizes[shard] += size
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) < max(
        map(len, texts.values())
    )


def test_source_mix_approximately_preserves_corpus_word_count(spark, folder):
    texts = column_by_id(folder, "documents.parquet", "text")
    rows = values(queries.source_mix(spark, str(folder)), "doc_id", "size", "taken")
    assert all(
        len(texts[doc_id].encode().split()) == size >= sampled_words / 3
        for doc_id, size, sampled_words in rows
    )
    _, total_words, sampled_words = map(sum, zip(*rows, strict=True))
    assert sampled_words == pytest.approx(total_words, rel=0.02)


def test_packing_wastes_under_one_percent(spark, folder):
    segments = values(
        queries.packed_sequences(spark, str(folder)), "sequence_id", "length"
    )
    assert (
        sum(length for _, length in segments)
        > 0.99 * len(dict(segments)) * queries.SEQUENCE_LENGTH
    )


def test_removes_passages_from_later_duplicates(spark, folder):
    texts = column_by_id(folder, "documents.parquet", "text")
    seen = set()
    for doc_id, text, _, removed_chars in values(
        queries.deduplicated_passages(spark, str(folder))
    ):
        assert len(text) + removed_chars == len(texts[doc_id])
        assert not text or texts[doc_id] not in seen or len(texts[doc_id]) < 50
        seen.add(texts[doc_id])
