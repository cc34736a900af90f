"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support.frames import create_df

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du", "sha", "ben")

# Names the operators use for output or intermediate columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "rank",
        "document",
        "numbers",
        "lines",
        "cut",
        "key",
        "origin",
        "size",
        "copies",
        "row",
    ),
    *(
        "first",
        "Score",
        "lang_pred",
        "removed_lines",
        "removed_spans",
        "shard",
        "slot",
        "file",
    ),
    *(
        "path",
        "length",
        "term",
        "fingerprint",
        "kept",
        "_route",
        "_metadata",
        "a.b",
        "c d",
    ),
)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def corpus(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return create_df("doc_id long, text string", rows)


def corpus_from_texts(texts: Iterable[str | None]) -> DataFrame:
    return corpus(enumerate(texts))


LONG_TEXT = "\n".join(generate_text(seed, 40) + "." for seed in range(1000, 2500))
EDGE_CASE_ROWS = (
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "a repeated row"),
    (4, "a repeated row"),
    (5, "one of two texts"),
    (5, "another text under that id"),
    (None, "a text without an id"),
    (None, "a repeated row"),
    (None, None),
    (-(2**63), "Ünïcödé 😀 漢字 \x00 İ"),
    (2**63 - 1, "x" * 70_000),
    (6, LONG_TEXT),
)


def edge_case_corpus() -> DataFrame:
    """Build a DataFrame from ``EDGE_CASE_ROWS``.

    Adds null ``lang`` and ``source`` columns, a map column and columns with conflicting names.
    """
    null_string = lit(None).cast("string")
    conflicting_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    notes = create_map(lit("k"), lit(1)).alias("notes")
    return corpus(EDGE_CASE_ROWS).select(
        "*", *map(null_string.alias, ("lang", "source")), notes, *conflicting_cols
    )


def empty_corpus() -> DataFrame:
    return create_df("doc_id long, text string, lang string, source string", [])


def assert_preserves_columns(result: DataFrame, *overwritten: str) -> None:
    row = result.first()
    assert {
        name: row[name] for name in CONFLICTING_COLUMN_NAMES if name not in overwritten
    } == {name: name for name in CONFLICTING_COLUMN_NAMES if name not in overwritten}
    assert len({name.lower() for name in result.columns}) == len(result.columns)
