"""Segment a text into units to hash for passage deduplication, and remove duplicate spans."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise, takewhile
from operator import eq
from typing import NamedTuple

from xxhash import xxh3_128_digest

# Each pattern matches one unit and its trailing whitespace, so the matches cover the whole text.
UNIT_PATTERNS = {
    "paragraph": re.compile(r"(?s)(?=.)(?:[^\n]++|\n(?![^\S\n]*+\n))*+\s*"),
    "line": re.compile(r"(?s)(?=.)[^\n]*+\s*"),
    "sentence": re.compile(
        r"(?s)(?=.)(?:[^\n.!?。！？]++|[.!?](?=\S))*+[.!?。！？]?\s*"
    ),
}
WORD_PATTERN = re.compile(r"\S+")
# Winnowing window, in words: each window's lexicographically smallest word starts a phrase.
PHRASE_WINDOW = 18
# Unrelated sentences can share a prefix or suffix of up to this many words by chance.
CHANCE_MATCH_WORDS = 2


class Run(NamedTuple):
    """A duplicate word range ``[start, end)``, with the context around its original occurrence."""

    start: int
    end: int
    before: str = ""
    after: str = ""


class SelfRepeat(NamedTuple):
    """A word range duplicated within one text, with the original positions of its start and end."""

    start: int
    end: int
    opening: int
    closing: int


@dataclass(frozen=True)
class TextSegmenter:
    """Splits texts into lowercase words, grouped into units of at least ``min_chars`` characters."""

    unit: str
    min_chars: int

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS or self.min_chars < 1:
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_PATTERNS)}, and min_chars at least 1"
            )

    @property
    def within_lines(self) -> bool:
        return self.unit == "sentence"

    def digests(
        self, text: str
    ) -> tuple[list[tuple[int, int, bytes]], list[SelfRepeat]]:
        """Return the range and digest of each unit's first occurrence, and the in-text repeats."""
        first_seen: dict[str, tuple[int, int]] = {}
        repeats: list[SelfRepeat] = []
        for start, end, content in self._compared(text):
            original_start, original_end = first_seen.setdefault(content, (start, end))
            if original_start == start:
                continue
            if not repeats or start > repeats[-1].end:
                repeats.append(SelfRepeat(start, end, original_start, original_end))
            elif end > repeats[-1].end:
                repeats[-1] = SelfRepeat(
                    repeats[-1].start, end, repeats[-1].opening, original_end
                )
        return [
            (*span, xxh3_128_digest(content.encode()))
            for content, span in first_seen.items()
        ], repeats

    def surroundings(
        self, text: str, positions: Iterable[int]
    ) -> list[tuple[int, str, str]]:
        """Return the context on both sides of each position, enough to cover what digests can miss.

        At either end of a passage, digest matching misses at most two sentence fragments too short
        to start a phrase, the short units between them, and one phrase that crosses the boundary.
        """
        words, _ = self._words(text)
        context_size = 2 * PHRASE_WINDOW + self.min_chars

        def join_words(start: int, end: int) -> str:
            return " ".join(words[max(start, 0) : end])

        return [
            (
                pos,
                join_words(pos - context_size, pos),
                join_words(pos, pos + context_size),
            )
            for pos in positions
        ]

    def cut(self, text: str, runs: Iterable[Run]) -> tuple[str, list[tuple[int, int]]]:
        """Return the text with ``runs`` removed, and the removed code point ranges."""
        words, boundaries = self._words(text)
        units = [
            unit
            for unit in UNIT_PATTERNS[self.unit].finditer(text)
            if not unit[0].isspace()
        ]
        span_cache: dict[int, tuple[int, int]] = {
            -1: (0, 0),
            len(words): (len(text), len(text)),
        }

        def get_span(word_idx: int) -> tuple[int, int]:
            if word_idx not in span_cache:
                unit_idx = bisect_right(boundaries, word_idx) - 1
                matches = WORD_PATTERN.finditer(text, *units[unit_idx].span())
                span_cache.update(
                    enumerate((match.span() for match in matches), boundaries[unit_idx])
                )
            return span_cache[word_idx]

        removed_spans = []
        for start, end in _extend_and_merge_runs(words, set(boundaries), runs):
            gap_before, gap_after = (
                (get_span(pos - 1)[1], get_span(pos)[0]) for pos in (start, end)
            )
            # Keep the adjacent gap with more newlines, so that two lines are never merged.
            if start == 0:
                removed_spans.append((0, gap_after[1]))
            elif end == len(words) or text.count("\n", *gap_before) < text.count(
                "\n", *gap_after
            ):
                removed_spans.append((gap_before[0], gap_after[0]))
            else:
                removed_spans.append((gap_before[1], gap_after[1]))
        offsets = [0, *chain.from_iterable(removed_spans), len(text)]
        return (
            "".join(
                text[a:b] for a, b in zip(offsets[::2], offsets[1::2], strict=True)
            ),
            removed_spans,
        )

    def _compared(self, text: str) -> list[tuple[int, int, str]]:
        """Return the word range and content of each segment to compare, sorted by position.

        Each unit is extended with the following units until it reaches ``min_chars``. Short
        trailing units are merged with the preceding ones. Long sentences also yield phrases, whose
        starts are selected by winnowing and therefore fall on the same words in every copy.
        """
        words, boundaries = self._words(text)
        char_offsets = [0, *accumulate([len(word) + 1 for word in words])]

        def find_min_ranges(starts: Iterable[int]) -> list[tuple[int, int]]:
            ranges = (
                (pos, bisect_left(char_offsets, char_offsets[pos] + self.min_chars + 1))
                for pos in starts
            )
            return [(start, end) for start, end in ranges if end <= len(words)]

        ranges = [
            (start, boundaries[bisect_left(boundaries, end)])
            for start, end in find_min_ranges(boundaries)
        ]
        if ranges:
            ranges.append((ranges[-1][0], len(words)))
        if self.within_lines:
            ranges += find_min_ranges(_phrase_starts(words, boundaries))
        normalized = " ".join(words) + " "
        return [
            (a, b, normalized[char_offsets[a] : char_offsets[b]])
            for a, b in sorted(ranges)
        ]

    def _words(self, text: str) -> tuple[list[str], list[int]]:
        """Return the lowercase words and the word offsets of the unit boundaries."""
        units = [
            unit.lower().split() for unit in UNIT_PATTERNS[self.unit].findall(text)
        ]
        return list(chain.from_iterable(units)), [
            0,
            *accumulate(filter(None, map(len, units))),
        ]


def _phrase_starts(words: list[str], boundaries: Sequence[int]) -> Iterator[int]:
    """Yield the index of the smallest word in each sliding window within a unit (winnowing)."""
    for unit_start, unit_end in pairwise(boundaries):
        if unit_end - unit_start < PHRASE_WINDOW:
            continue
        min_idx = -1
        for start in range(unit_start, unit_end - PHRASE_WINDOW + 1):
            if min_idx < start or words[start + PHRASE_WINDOW - 1] < words[min_idx]:
                min_idx = words.index(min(words[start : start + PHRASE_WINDOW]), start)
                yield min_idx


def _extend_and_merge_runs(
    words: Sequence[str], boundaries: set[int], runs: Iterable[Run]
) -> list[list[int]]:
    """Extend each run while it matches its original, then merge overlapping or adjacent ranges."""

    def count_matches(
        pos: int, context: Sequence[str], original_context: Sequence[str]
    ) -> int:
        count = sum(takewhile(bool, map(eq, context, original_context)))
        return 0 if pos in boundaries and count <= CHANCE_MATCH_WORDS else count

    def extend(run: Run) -> tuple[int, int]:
        start = run.start
        end = run.end
        before = run.before.split()
        after = run.after.split()
        left_matches = count_matches(
            start, words[max(start - len(before), 0) : start][::-1], before[::-1]
        )
        return start - left_matches, end + count_matches(
            end, words[end : end + len(after)], after
        )

    merged: list[list[int]] = []
    for start, end in sorted(map(extend, runs)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
