from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support.frames import sort_rows, values
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from tillhouse.llm.shingles import IncidenceMatrix

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(texts: list[str], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    labels, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(similarity.threshold)) * len(
            left | right
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            labels,
            degrees,
            strict=True,
        )
    )


def generate_overlapping_texts() -> list[str]:
    """Generate shuffled texts with varying degrees of overlap.

    Includes near duplicates around the threshold, a long transitive chain, texts that share a
    template, exact duplicates and very short texts.
    """
    rng, texts = random.Random(0), []
    for seed, num_copies in enumerate([110, 25, 6, 3, 2, 2]):
        for _ in range(num_copies):
            words = generate_text(seed, 120).split()
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                replacement = rng.choice(
                    ["", "X", "x y", generate_text(rng.randrange(10**6), 1)]
                )
                words[rng.randrange(len(words))] = replacement
            texts.append(" ".join(words))
    chain_words = generate_text(50, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 4)]
    texts += [
        f"{generate_text(60, 90)} {generate_text(n, n % 25)}" for n in range(100, 160)
    ]
    texts += [generate_text(n, 50) for n in range(200, 230)]
    texts += [
        "",
        " ",
        "a",
        "A",
        "a b",
        "a\tb",
        "b a",
        "a a a a a a",
        "a " * 9,
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None)
@given(*[st.lists(st.text("abA \n", max_size=30), max_size=25)] * 2, st.integers(1, 4))
def test_block_product_counts_shared_ngrams(left, right, width):
    blocks = (
        IncidenceMatrix.of_texts(pa.array(texts, pa.string()), width)
        for texts in (left, right)
    )
    expected = [
        [len(shingles(a, width) & shingles(b, width)) for b in right] for a in left
    ]
    assert IncidenceMatrix.overlaps(*blocks).tolist() == expected


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [
        (SimilarityConfig(3, 0.9), True),
        (SimilarityConfig(5, 0.8), True),
        (SimilarityConfig(5, 0.8), False),
    ],
)
def test_matches_brute_force_with_small_blocks(similarity, count_links, monkeypatch):
    monkeypatch.setattr(jaccard_join, "ROW_BLOCK_ONES", 8_000)
    texts = generate_overlapping_texts()
    column_end = len(RESULT_COLUMNS) if count_links else -1
    groups = find_similarity_groups(
        corpus_from_texts(texts).repartition(3), similarity, count_links
    )
    expected = [row[:column_end] for row in brute_force(texts, similarity)]
    assert values(groups, *RESULT_COLUMNS[:column_end]) == expected


def test_clear_matches_and_non_matches_skip_matrix_multiplication(monkeypatch):
    monkeypatch.setattr(jaccard_join, "ROW_BLOCK_ONES", 8_000)
    texts = [f"{generate_text(0, 100)} serial{n}" for n in range(500)]
    texts += [
        f"{generate_text(0, 85)} other{n} {generate_text(n + 1, 15)}"
        for n in range(200)
    ]
    with patch.object(
        jaccard_join, "_multiply", wraps=jaccard_join._multiply
    ) as multiply_spy:
        groups = find_similarity_groups(corpus_from_texts(texts))
    singletons = [(doc_id, 0) for doc_id in range(500, 700)]
    assert values(groups, "component_id", "n_links") == [(0, 499)] * 500 + singletons
    assert multiply_spy.call_args.args[0].isEmpty()


def test_similarity_threshold_is_inclusive():
    text_specs = ("a", 90), ("a", 100), ("b", 89), ("b", 100)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in text_specs
    ]
    groups = find_similarity_groups(corpus_from_texts(texts), SimilarityConfig(1, 0.9))
    assert values(groups, "doc_id", "component_id") == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_edge_case_rows_match_only_when_they_share_words():
    groups = values(find_similarity_groups(edge_case_corpus()), *RESULT_COLUMNS)
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert [row for row in groups if row[3]] == [
        (None, 1, 4, 2),
        (4, 1, 4, 2),
        (4, 1, 4, 2),
    ]
    assert all(
        doc_id == component_id
        for doc_id, _, component_id, n_links in groups
        if not n_links
    )

    deduplicated = drop_near_duplicates(edge_case_corpus())
    assert values(deduplicated, "doc_id", "text") == sort_rows(
        set(EDGE_CASE_ROWS) - {(None, "a repeated row")}
    )
    assert_preserves_columns(deduplicated)


def test_empty_input_returns_empty_result():
    assert values(drop_near_duplicates(empty_corpus())) == []
