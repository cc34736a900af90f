from __future__ import annotations

import random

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
from tests.support.frames import sort_rows, values
from tests.support.shop import write_parquet
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import deduplicated_lines


def brute_force(texts: list[str], min_run: int) -> list[tuple[int, str, list[int]]]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank_indices) - min_run + 1):
            run_indices = non_blank_indices[start : start + min_run]
            run = tuple(lines[i].strip() for i in run_indices)
            removed.update(run_indices if run in seen else ())
            seen.add(run)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results.append((doc_id, remaining_text, sorted(removed)))
    return results


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_winnowing_matches_brute_force(min_run):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", "e", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(120)]
    assert values(
        remove_repeated_lines(corpus_from_texts(texts), min_run)
    ) == brute_force(texts, min_run)


def test_keeps_run_in_lowest_id_document_and_its_duplicate_rows():
    run = "one\ntwo\nthree"
    docs = corpus(
        [(None, run), (7, run), (7, run), (9, f"own\n{run}\nend"), (8, "one\ntwo\nx")]
    )
    assert values(remove_repeated_lines(docs)) == [
        (None, "", [0, 1, 2]),
        (7, run, []),
        (7, run, []),
        (8, "one\ntwo\nx", []),
        (9, "own\nend", [1, 2, 3]),
    ]


def test_removes_one_or_two_repeated_lines_that_reach_character_threshold():
    paragraph = generate_text(1, 60)
    line_pair = f"{'a' * 20}\n\n{'b' * 20}"
    short_line = "é" * 39
    texts = [f"{paragraph}\nend", line_pair, short_line]
    texts += [paragraph, f"own\n {paragraph}\nend", line_pair, f" {short_line} ", "end"]
    assert values(remove_repeated_lines(corpus_from_texts(texts))) == [
        *((doc_id, text, []) for doc_id, text in enumerate(texts[:3])),
        (3, "", [0]),
        (4, "own", [1, 2]),
        (5, "", [0, 2]),
        (6, f" {short_line} ", []),
        (7, "end", []),
    ]


@pytest.mark.parametrize("min_run", [2, 3, 5])
def test_removes_all_repeated_runs_that_reach_line_or_character_threshold(min_run):
    rng = random.Random(min_run)
    lines = [letter * size for letter in "abc" for size in (1, 13, 20, 39, 40)]
    docs = [rng.choices(lines, k=rng.randint(1, 12)) for _ in range(120)]
    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(docs):
        removed = set()
        for start in range(len(doc_lines)):
            for end in range(start + 1, len(doc_lines) + 1):
                run = tuple(doc_lines[start:end])
                if run in seen and (len(run) >= min_run or sum(map(len, run)) >= 40):
                    removed.update(range(start, end))
                seen.add(run)
        expected.append((doc_id, sorted(removed)))
    result = remove_repeated_lines(corpus_from_texts(map("\n".join, docs)), min_run)
    assert values(result, "doc_id", "removed_lines") == expected


def test_removes_short_boilerplate_but_keeps_infrequent_short_duplicates(
    spark, tmp_path
):
    rows = [(doc_id, f"Menu\npage {doc_id}\nYes.") for doc_id in (*range(9), 8, 8)] + [
        (9, "Menu")
    ]
    write_parquet(tmp_path / "documents.parquet", "doc_id long, text string", rows)
    actual = values(deduplicated_lines(spark, str(tmp_path)), "doc_id", "removed_lines")
    assert actual == [(doc_id, [0] if doc_id else []) for doc_id, _ in rows]


def test_edge_case_rows_are_unchanged():
    result = remove_repeated_lines(edge_case_corpus())
    assert values(result, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert_preserves_columns(result, "removed_lines")


def test_empty_input_returns_empty_result():
    assert values(remove_repeated_lines(empty_corpus()), "removed_lines") == []
