from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
    tokenizer_file,
)
from tests.support.frames import create_df, values
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.lattice import MIN_PROBABILITY, Lattice, Vocabulary
from tillhouse.llm.queries import LANGUAGE_VOCABULARY

LANGUAGES = {
    "north": ("ka", "lo", "mi", "sten", "vik"),
    "south": ("ka", "lo", "mi", "ción", "ña"),
    "east": ("ка", "ло", "ми", "漢"),
}
TOY_VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", "é".encode(), b"bbbb"])
TOY_WORDS = ["ababa", "", "b", "abéab", "bbbbbb"]
TOY_PROBABILITIES = np.random.default_rng(0).dirichlet(
    np.ones(len(TOY_VOCABULARY.pieces))
)


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TOY_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_rank_file(tokenizer_file(LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(vocabulary):
    rows = [
        (lang, generate_text(n, 80, syllables))
        for lang, syllables in LANGUAGES.items()
        for n in range(10)
    ]
    rows += [(None, "never labelled"), ("digits", "123 456"), ("silent", None)]
    return train_language_model(create_df("lang string, text string", rows), vocabulary)


def test_forward_backward_matches_brute_force_enumeration():
    lattice = Lattice(TOY_VOCABULARY, pa.array(TOY_WORDS))
    frequencies = np.array([3, 1, 2, 5, 1])
    log_likelihoods, counts = [], Counter()
    for word, frequency in zip(TOY_WORDS, frequencies, strict=True):
        paths = [
            (path, math.prod(TOY_PROBABILITIES[path]))
            for path in segmentations(word.encode())
        ]
        total = sum(weight for _, weight in paths)
        log_likelihoods.append(math.log(total))
        for path, weight in paths:
            for piece_id in path:
                counts[piece_id] += frequency * weight / total
    assert lattice.log_likelihoods(TOY_PROBABILITIES) == pytest.approx(log_likelihoods)
    expected = [counts[piece_id] for piece_id in range(len(TOY_VOCABULARY.pieces))]
    assert lattice.expected_counts(TOY_PROBABILITIES, frequencies) == pytest.approx(
        expected
    )


def test_long_low_probability_word_does_not_underflow():
    probabilities = np.full(len(TOY_VOCABULARY.pieces), MIN_PROBABILITY)
    actual = Lattice(TOY_VOCABULARY, pa.array(["z" * 1000])).log_likelihoods(
        probabilities
    )
    assert actual == pytest.approx([1000 * math.log(MIN_PROBABILITY)])


def test_identifies_language_of_unseen_texts(model):
    assert model.languages == ("east", "north", "south")
    texts = [
        generate_text(100 + n, 12, syllables).upper()
        for syllables in LANGUAGES.values()
        for n in range(20)
    ]
    predictions = values(
        identify_languages(corpus_from_texts(texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions] == [
        lang for lang in LANGUAGES for _ in range(20)
    ]
    assert all(0.9 < score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text(model):
    text = (
        generate_text(1, 3_000, LANGUAGES["north"])
        + " "
        + generate_text(2, 9_000, LANGUAGES["south"])
    )
    assert values(
        identify_languages(corpus_from_texts([text]), model), "lang_pred"
    ) == ["south"]


def test_texts_without_letters_are_undetermined(model):
    result = identify_languages(edge_case_corpus(), model)
    predictions = values(result, "text", "lang_pred", "score")
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, lang, score in predictions:
        assert (lang == "und") == (score == 0) == (not (text or "").strip())
    assert_preserves_columns(result, "Score", "lang_pred")
    assert values(
        identify_languages(corpus_from_texts(["12 + 3!"]), model), "lang_pred"
    ) == ["und"]


def test_model_trained_without_labels_predicts_undetermined(vocabulary, model):
    for docs in (edge_case_corpus(), empty_corpus()):
        empty_model = train_language_model(docs, vocabulary)
        assert values(
            identify_languages(corpus_from_texts(["words"]), empty_model), "lang_pred"
        ) == ["und"]
    assert values(identify_languages(empty_corpus(), model), "lang_pred") == []
