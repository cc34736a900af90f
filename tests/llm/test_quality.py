from __future__ import annotations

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
)
from tests.support.frames import create_df, values
from tillhouse.llm.quality import (
    TrainingConfig,
    sample_training_examples,
    drop_low_quality,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text: all caps, symbol-heavy or repetitive."""
    words = generate_text(seed, 60).split()
    variants = [word.upper() + "!!" for word in words], [f"{word} |" for word in words]
    return " ".join([*variants, sorted(words[:6] * 10)][seed % 3])


TEXTS = [
    generate_text(seed, 60) if seed % 4 else generate_junk_text(seed)
    for seed in range(400)
]


@pytest.fixture(scope="module")
def model():
    labels = create_df(
        LABELS_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(200)]
    )
    return train_quality_model(corpus_from_texts(TEXTS), labels)


def test_drops_unlabelled_junk_and_keeps_prose(model):
    retained_ids = values(drop_low_quality(corpus_from_texts(TEXTS), model), "doc_id")
    assert retained_ids == [seed for seed in range(400) if seed % 4]


def test_per_word_scoring_matches_feature_averaging(model):
    texts = pa.array([*TEXTS[:8], "", "a", "é 😀 é é"])
    expected = []
    for bag in model.features.bags(texts).to_pylist():
        logits = (
            sum(model.logits[entry["bucket"]] * entry["share"] for entry in bag)
            + model.bias
        )
        expected.append(1 / (1 + np.exp(logits[0] - logits[1])))
    assert model.scores(texts) == pytest.approx(expected, abs=1e-5)
    assert model.scores(texts[::-1]) == pytest.approx(expected[::-1], abs=1e-5)


def test_scoring_does_not_truncate_long_text(model):
    text_with_junk_suffix = (
        generate_text(1, 5_000) + " " + " ".join([generate_junk_text(0)] * 500)
    )
    assert model.scores(pa.array([text_with_junk_suffix]))[0] < 0.5


def test_sampling_respects_max_examples_and_max_chars():
    docs = corpus_from_texts(["x" * 100] * 50)
    labels = create_df(LABELS_SCHEMA, [(n, 1) for n in range(500)])
    assert (
        sample_training_examples(docs, labels, TrainingConfig(max_examples=20)).count()
        == 20
    )
    assert (
        sample_training_examples(docs, labels, TrainingConfig(max_chars=750)).count()
        == 7
    )


def test_training_and_scoring_handle_edge_case_rows():
    labels = create_df(
        LABELS_SCHEMA,
        [(1, 0), (2, 0), (4, 1), (4, 1), (5, 0), (5, 1), (None, 1), (6, None)],
    )
    result = score_quality(
        edge_case_corpus(), train_quality_model(edge_case_corpus(), labels)
    )
    scores = values(result, "text", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""] < 0.5 < dict(scores)["a repeated row"]
    assert_preserves_columns(result, "Score")


def test_scores_are_one_half_without_training_examples():
    untrained_model = train_quality_model(empty_corpus(), create_df(LABELS_SCHEMA, []))
    assert values(
        score_quality(corpus_from_texts(["any text", None]), untrained_model), "score"
    ) == [0.5, 0.5]
    assert values(score_quality(empty_corpus(), untrained_model), "score") == []
