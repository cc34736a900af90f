from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    corpus,
    empty_corpus,
    corpus_from_texts,
    edge_case_corpus,
    generate_text,
)
from tests.support.frames import sort_rows, values
from tillhouse.llm.passage_dedup import remove_repeated_passages
from tillhouse.llm.units import UNIT_PATTERNS

SENTENCES = [generate_text(seed, 14).capitalize() + "." for seed in range(6)]


@settings(database=None, deadline=None)
@given(st.text("ab .!?。\n\r\t"), st.sampled_from(sorted(UNIT_PATTERNS)))
def test_unit_patterns_split_text_losslessly(text, unit):
    units = UNIT_PATTERNS[unit].findall(text)
    assert "".join(units) == text and all(units)


def test_removes_inline_duplicate_passage_and_records_offsets():
    passage = " ".join(SENTENCES)
    later_text = f"Ünï 😀 begins {passage} and goes on.\nYes."
    rows = values(
        remove_repeated_passages(
            corpus_from_texts([f"Yes. It says {passage} So.", later_text])
        )
    )
    start = later_text.index(passage)
    assert rows[0][2:] == ([], 0)
    assert rows[1][1:] == (
        "Ünï 😀 begins and goes on.\nYes.",
        [(start, start + len(passage) + 1)],
        len(passage) + 1,
    )


def test_removes_51_word_passages_regardless_of_sentence_boundaries():
    rng = random.Random(2)

    def generate_words(seed: int, count: int, period_probability: float) -> list[str]:
        words = [f"{word}{seed}" for word in generate_text(seed, count).split()]
        return [word + "." * (rng.random() < period_probability) for word in words]

    originals = [
        generate_words(seed, 120, rng.choice([0, 0.03, 0.1, 0.5]))
        for seed in range(200)
    ]
    contexts = [generate_words(seed, 40, 0.1) for seed in range(200, 400)]
    passages = [original[rng.randrange(69) :][:51] for original in originals]
    spliced = [
        [*context[:20], *passage, *context[20:]]
        for context, passage in zip(contexts, passages, strict=True)
    ]
    result = remove_repeated_passages(
        corpus_from_texts(map(" ".join, originals + spliced))
    )
    texts = [text.split() for _, text in values(result, "doc_id", "text")]

    assert texts[:200] == originals
    for text, context, passage in zip(texts[200:], contexts, passages, strict=True):
        assert text[:20] + text[-20:] == context
        # At most two words beyond a sentence boundary may remain, as they could match by chance.
        prefixes = [
            passage[:n] for n in range(3) if not n or passage[n - 1].endswith(".")
        ]
        suffixes = [
            passage[51 - n :]
            for n in range(3)
            if not n or passage[-n - 1].endswith(".")
        ]
        assert text[20:-20] in [
            prefix + suffix for prefix in prefixes for suffix in suffixes
        ]


def test_keeps_adjacent_text_that_matches_by_chance():
    first = f"Yes. {SENTENCES[1]}\n{SENTENCES[0]}\nIt is late. No."
    second = f"{SENTENCES[2]} Yes.\n{SENTENCES[0]}\nNo. {SENTENCES[3]}"
    third = f"{SENTENCES[0]}\nIt is early."
    assert values(
        remove_repeated_passages(corpus_from_texts([first, second, third])),
        "doc_id",
        "text",
    ) == [
        (0, first),
        (1, f"{SENTENCES[2]} Yes.\nNo. {SENTENCES[3]}"),
        (2, "It is early."),
    ]


def test_removes_only_words_in_previously_seen_ngrams():
    rng = random.Random(3)
    seen = set()
    removed_count = 0
    # Every word has four characters, so it takes at least six words to reach 29 characters.
    docs = [
        rng.choices(["kalo", "mine", "suta", "rip."], [9, 9, 9, 2], k=90)
        for _ in range(40)
    ]
    result = remove_repeated_passages(
        corpus_from_texts(map(" ".join, docs)), min_chars=29
    )
    for doc_id, spans in values(result, "doc_id", "removed_spans"):
        words, repeated = docs[doc_id], set()
        for i in range(len(words) - 5):
            if (ngram := tuple(words[i : i + 6])) in seen:
                repeated.update(range(i, i + 6))
            seen.add(ngram)
        removed = {
            i for i in range(len(words)) for start, end in spans if start <= 5 * i < end
        }
        assert removed <= repeated
        removed_count += len(removed)
    assert removed_count > 0


def test_collapses_consecutive_repeats_within_document():
    result = remove_repeated_passages(
        corpus_from_texts(["Buy now! " * 50 + "Thanks.", "ha " * 200 + "end"])
    )
    assert values(result, "doc_id", "text") == [(0, "Buy now! Thanks."), (1, "ha end")]


def test_ignores_case_and_spacing_and_preserves_line_breaks():
    uppercase_variant = SENTENCES[0].upper().replace(" ", "  ")
    docs = corpus(
        [
            (None, SENTENCES[0]),
            *[(1, SENTENCES[0])] * 2,
            (2, f"Own. {uppercase_variant}\nNext."),
        ]
    )
    assert values(remove_repeated_passages(docs), "doc_id", "text") == [
        (None, ""),
        *[(1, SENTENCES[0])] * 2,
        (2, "Own.\nNext."),
    ]


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_only_first_occurrence_of_each_unit(unit, separator):
    rng, seen = random.Random(1), set()
    inner_separator = " " if unit == "line" else "\n"
    unit_pool = [
        f"{generate_text(seed, 3)}.{inner_separator}{seed}" for seed in range(150)
    ]
    docs = [rng.choices(unit_pool, k=rng.randint(1, 8)) for _ in range(60)]
    texts = [separator.join(units) for units in docs]
    for doc_id, text, spans, _ in values(
        remove_repeated_passages(corpus_from_texts(texts), unit, 1)
    ):
        unseen_units = [
            unit_text
            for unit_text in dict.fromkeys(docs[doc_id])
            if unit_text not in seen
        ]
        seen.update(unseen_units)
        assert text == separator.join(unseen_units)
        removed = {offset for start, end in spans for offset in range(start, end)}
        assert text == "".join(
            char for offset, char in enumerate(texts[doc_id]) if offset not in removed
        )


def test_edge_case_rows_are_unchanged():
    result = remove_repeated_passages(edge_case_corpus())
    assert values(result, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_preserves_columns(result, "removed_spans")


def test_empty_input_returns_empty_result():
    assert values(remove_repeated_passages(empty_corpus()), "removed_chars") == []
