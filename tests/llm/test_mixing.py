from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
)
from tests.support.frames import create_df, sort_rows, values
from tillhouse.llm import mixing
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources, prose_ratio

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_null_last():
    docs = create_df(
        DOCS_SCHEMA, [(0, "", source) for source in ("b", None, "Z", "é", "b", "a")]
    )
    expected = [(None, 2), ("Z", 1), ("a", 2), ("b", 3), ("é", 1)]
    assert values(assign_cyclic_weights(docs, (1, 2, 3))) == expected


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {
        "tiny": 10,
        "small": 90,
        "large": 800,
        None: 50,
        "unweighted": 50,
        "empty": 0,
    }
    docs = create_df(
        DOCS_SCHEMA, [(0, "w " * size, source) for source, size in sizes.items()]
    )
    weights = create_df(
        WEIGHTS_SCHEMA,
        [("tiny", 5), ("small", 3), ("large", 5), (None, 1), ("empty", 1)],
    )
    targets = dict(values(mix_sources(docs, weights).draws, "source", "target"))
    expected = {"tiny": 30, "small": 270, "large": 700 * 5 / 6, None: 700 / 6}
    assert targets == pytest.approx(expected | {"unweighted": 0, "empty": 0})


def test_mix_matches_sorting_each_source_by_sampling_key(monkeypatch):
    monkeypatch.setattr(mixing, "BANDS_PER_LOG", 2)
    sources = "hot", "hot", "cold", None, "hot"
    rows = [(n, "w " * (1 + n % 23), sources[n % 5]) for n in range(900)]
    docs = create_df(DOCS_SCHEMA, rows)
    quality = col("doc_id") % 7 + 1
    mix = mix_sources(
        docs.repartition(5), assign_cyclic_weights(docs, (1, 2, 3)), quality=quality
    )
    sampling_keys = dict(
        values(docs.select("doc_id", mixing._sampling_key(quality, 0)))
    )

    by_source, expected = defaultdict(list), Counter()
    for row in sorted(mix.draws.collect(), key=lambda row: sampling_keys[row.doc_id]):
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        epochs, remainder = divmod(
            source_rows[0].target, sum(row.size for row in source_rows)
        )
        for row in source_rows:
            expected[row.doc_id] = epochs + (remainder >= row.size / 2)
            assert row.copies == expected[row.doc_id]
            remainder -= row.size
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert sampled_size == pytest.approx(source_rows[0].target, abs=12)
    assert Counter(values(mix.documents, "doc_id")) == +expected


def test_samples_documents_in_proportion_to_quality():
    docs = create_df(DOCS_SCHEMA, [(n, "word", "only") for n in range(30_000)])
    quality = lit([4.0, 1.0, None])[(col("doc_id") % 3).cast("int")]
    mix = mix_sources(
        docs, create_df(WEIGHTS_SCHEMA, [("only", 1)]), share=0.03, quality=quality
    )
    sample_counts = Counter(doc_id % 3 for doc_id in values(mix.documents, "doc_id"))
    assert sample_counts.total() == 900 and not sample_counts[2]
    assert sample_counts[0] / sample_counts[1] == pytest.approx(4, rel=0.2)


def test_prose_ratio_penalizes_uppercase_and_punctuation():
    docs = corpus_from_texts(["plain façade", "BUY!! now!", "", None])
    assert values(docs.select("doc_id", prose_ratio())) == [
        (0, 1),
        (1, 0.4),
        (2, None),
        (3, None),
    ]


def test_full_epochs_repeat_edge_case_rows_unchanged():
    docs = edge_case_corpus()
    mix = mix_sources(
        docs, assign_cyclic_weights(docs, (1,)), share=2, quality=prose_ratio()
    )
    assert values(mix.documents, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS * 2)
    assert values(mix.draws, "copies") == [2] * len(EDGE_CASE_ROWS)
    assert_preserves_columns(mix.documents)


def test_empty_input_returns_empty_mix():
    mix = mix_sources(empty_corpus(), assign_cyclic_weights(empty_corpus(), (1, 2)))
    assert values(mix.draws) == values(mix.documents) == []
