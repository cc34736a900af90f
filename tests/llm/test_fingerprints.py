from __future__ import annotations

import math
from collections import Counter
from hashlib import md5
from statistics import mean

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support.frames import create_df, values
from tillhouse.llm import corpus
from tillhouse.llm.fingerprints import build_lexicon, fingerprint_texts

TEXTS = [f"the {generate_text(seed, 300)}" for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon():
    return build_lexicon(corpus_from_texts(TEXTS))


def compute_fingerprints(texts, lexicon) -> list[str]:
    return [
        fingerprint
        for _, fingerprint in values(
            fingerprint_texts(corpus_from_texts(texts), lexicon)
        )
    ]


def test_lexicon_contains_mid_idf_terms_in_geometrically_smaller_subsets(lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in set(text.split()))
    idf = {
        term: 1 - math.log(count, len(TEXTS)) for term, count in doc_frequencies.items()
    }
    subset_masks = dict(values(lexicon.terms))
    assert set(subset_masks) == {term for term in idf if 0.2 <= idf[term] <= 0.8}
    for subset in (0, 5, 15):
        fraction = (
            sum(mask >> subset & 1 for mask in subset_masks.values()) / lexicon.size
        )
        assert fraction == pytest.approx(0.88**subset, abs=0.03)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_each_digest_hashes_sorted_terms_of_its_subset(
    lexicon, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", broadcast_limit)
    subset_masks = dict(values(lexicon.terms))

    def compute_digest(text: str, subset: int) -> str:
        terms = sorted(
            term
            for term in set(text.split())
            if subset_masks.get(term, 0) >> subset & 1
        )
        return md5(" ".join(terms).encode()).hexdigest()[:12] if terms else ""

    expected = [
        ":".join(compute_digest(text, subset) for subset in range(63))
        for text in TEXTS[:20]
    ]
    assert compute_fingerprints(TEXTS[:20], lexicon) == expected


def test_fingerprint_ignores_word_order_case_stop_words_and_typos(lexicon):
    perturbed = " ".join(reversed(TEXTS[0].upper().split()[1:])) + ", qzxj!"
    original, duplicate, unrelated = compute_fingerprints(
        [TEXTS[0], perturbed, TEXTS[1]], lexicon
    )
    assert original == duplicate != unrelated


def test_similarity_tracks_term_overlap(lexicon):
    spliced_texts = [
        a[: len(a) // 2] + b[len(b) // 2 :] for a, b in zip(TEXTS[:100], TEXTS[100:])
    ]
    fingerprints = compute_fingerprints(TEXTS + spliced_texts, lexicon)
    df = create_df(
        "own string, other string, half string",
        zip(fingerprints, fingerprints[100:], fingerprints[200:]),
    )
    mean_similarities = (
        avg(lexicon.likeness(col("own"), col(name))) for name in df.columns
    )
    identical, unrelated, spliced = df.agg(*mean_similarities).first()
    assert identical == 1 and unrelated < 0.1 and 0.25 < spliced < 0.45


def test_near_duplicates_stay_similar_when_they_form_a_third_of_corpus():
    page = generate_text(0, 200, ("zu", "fy", "go", "wa", "xi", "ju"))
    edited_texts = [f"{page} {generate_text(seed, 30)}" for seed in range(1000, 1097)]
    cluster = [page, page.upper(), page.replace(" ", "\n "), *edited_texts]
    lexicon = build_lexicon(corpus_from_texts(TEXTS + cluster))
    spliced_texts = [
        page[: len(page) // 2] + text[: len(page) // 2] for text in TEXTS[:97]
    ]
    original, *fingerprints = compute_fingerprints(
        cluster + spliced_texts + TEXTS[:97], lexicon
    )
    assert fingerprints[:2] == [original, original]

    rows = zip(
        fingerprints[2:99], fingerprints[99:196], fingerprints[196:], strict=True
    )
    df = create_df("edit string, half string, other string", rows)
    similarities = df.select(
        *(lexicon.likeness(lit(original), col(name)) for name in df.columns)
    )
    edited, spliced, unrelated = zip(*similarities.collect(), strict=True)
    assert min(edited) > 0.5 and mean(edited) > 0.75
    assert 0.25 < mean(spliced) < 0.55 and max(unrelated) == 0


def test_text_with_few_lexicon_terms_falls_back_to_all_terms(lexicon):
    texts = ["the qzx jjw", "JJW,  the qzx!", "the qzx vvy", "?!", "!?"]
    original, duplicate, different, *without_terms = compute_fingerprints(
        texts, lexicon
    )
    assert original == duplicate != different
    assert original.split(":")[0] == md5(b"jjw qzx the").hexdigest()[:12]
    assert len(set(without_terms)) == 2 and ":" not in "".join(without_terms)


def test_rare_term_texts_do_not_collide_on_shared_stop_words(lexicon):
    texts = [
        f"the ka lo mi ne su {generate_text(seed, 40, 'qxzjwy')}" for seed in (1, 2)
    ]
    assert len(set(compute_fingerprints(texts, lexicon))) == 2


def test_edge_case_rows_share_fingerprints_only_for_equal_texts():
    docs = edge_case_corpus()
    rows = values(
        fingerprint_texts(docs, build_lexicon(docs), ("text", "doc_id", "term"))
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    distinct_pairs = {(text or "", fingerprint) for text, *_, fingerprint in rows}
    assert (
        len(distinct_pairs)
        == len(dict(distinct_pairs))
        == len(set(dict(distinct_pairs).values()))
    )


def test_empty_input_returns_no_fingerprints():
    assert (
        values(fingerprint_texts(empty_corpus(), build_lexicon(empty_corpus()))) == []
    )
