from __future__ import annotations

import json
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    corpus,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support.frames import configured, create_df, sort_rows, values
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.llm.hash_directory import HashDirectory

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(texts: list[str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", text)].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = HashDirectory()
    directory.split_overfull(np.array([3, 3, 2, 2, 0, 1, 0, 1]), capacity=4)
    assert directory.slots.tolist() == [8, 9, 5, 5, 3, 3, 3, 3]
    directory.split_overfull(np.array([9, 0, 0, 0, 2, 2, 2, 2]), capacity=4)
    assert directory.slots.tolist() == [8, 9, 5, 5, 6, 6, 7, 7]
    assert HashDirectory([7, 5, 9, 6, 8]).slots.tolist() == directory.slots.tolist()


@pytest.mark.parametrize("key_mask", [exact_dedup.KEY_MASK, 0b11 << 58])
def test_matches_brute_force_with_skew_and_hash_collisions(
    spark, tmp_path, monkeypatch, key_mask
):
    monkeypatch.setattr(exact_dedup, "KEY_MASK", key_mask)
    rng = random.Random(0)
    texts = [
        generate_text(0 if n % 3 == 0 else rng.randrange(250), 8) for n in range(600)
    ]
    separators = " ", "\t", " \r\n", "\v\f", "\xa0"
    texts = [text.replace(" ", rng.choice(separators)) for text in texts]
    texts += ["edge", " edge", "edge\n", "edge ", "Edge"]
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = TextIndex(spark, str(tmp_path), 20_000).add(
            corpus_from_texts(texts).repartition(3)
        )
    assert values(result, *RESULT_COLUMNS, "text_sha256") == brute_force(texts)


def test_incremental_add_deduplicates_against_index_and_rewrites_few_buckets(
    spark, tmp_path
):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=10_000)
    index.add(corpus((100 + n, generate_text(n, 8)) for n in range(150)))
    result = index.add(corpus([(1, generate_text(7, 8)), (3, "new"), (2, "new")]))
    assert values(result, *RESULT_COLUMNS) == [
        (1, 107, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
    ]
    before, after = (
        json.loads(f.read_text()) for f in sorted(tmp_path.glob("directory/*.json"))
    )
    assert len(before) >= 5 and 1 <= len(before.items() - after.items()) <= 2

    overlap_result = index.add(
        corpus((1000 + n, generate_text(n, 8)) for n in range(300))
    )
    assert values(overlap_result.filter("kept"), "doc_id") == list(range(1150, 1300))


def test_edge_case_rows_deduplicate_to_one_row_per_text():
    rows = values(find_exact_duplicates(edge_case_corpus()), *RESULT_COLUMNS)
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row for row in rows if row[2] > 1 or row[0] is None] == [
        (None, None, 1, True),
        (None, 1, 3, False),
        (None, 4, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (4, 4, 3, False),
        (4, 4, 3, True),
    ]
    deduplicated = drop_exact_duplicates(edge_case_corpus())
    dropped_rows = {(2, ""), (None, None), (None, "a repeated row")}
    assert values(deduplicated, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - dropped_rows
    )
    assert_preserves_columns(deduplicated)


def test_tie_break_keeps_greatest_row():
    docs = create_df(
        "doc_id long, text string, source string", [(1, "same", s) for s in "acb"]
    )
    assert values(drop_exact_duplicates(docs)) == [(1, "same", "c")]


def test_empty_input_returns_empty_result():
    assert values(drop_exact_duplicates(empty_corpus())) == []
