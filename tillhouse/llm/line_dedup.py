"""Deleting repeated runs of lines, found by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Only built-in functions are used. Line hashes are shuffled for the search, and the texts once.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    nest_document,
    document_rank,
    find_repeat_occurrences,
    settle,
    unnest_document,
)
from tillhouse.operators.joins import lookup

LINE_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 3, min_chars: int = 40, min_times: int | None = None
) -> DataFrame:
    """Delete every run of lines that began earlier in the corpus, unless it may repeat by chance.

    A run goes if it has ``min_run`` lines or ``min_chars`` characters. With ``min_times``, a line
    that stands in so many places is boilerplate, and its repeats go however short it is.

    Earlier means in a document of lower rank, or further up in the same one. Lines are compared
    and measured without their outer white space. Blank lines do not count, do not break a run,
    and stay.

    The smallest hash in each window of ``min_run`` lines is a fingerprint, so two equal runs are
    certain to share one. Each fingerprint is joined to its earliest position and the match is
    extended in both directions; the matches of a long run overlap and cover it. Where the
    earliest position has other neighbours, the window is matched against the other windows left
    in that state. No run is missed, and a line that a third of all documents share forms no pairs.
    Runs of fewer lines need not hold a fingerprint, and are matched by a hash of their own.

    Returns:
        Every row with its shortened ``text`` and ``removed_lines``, the sorted numbers from 0 of
        the deleted lines. A null text stays null. Repeats of a row do not count against it.
    """
    if min_run < 1 or min_chars < 1:
        raise ValueError("min_run and min_chars must be at least 1")
    lines = settle(_hash_lines(docs))
    fingerprints = settle(_winnow_fingerprints(lines, min_run))
    matches = settle(
        _extend_matches(find_repeat_occurrences(fingerprints, "hash"), min_run)
    )
    other_matches = find_repeat_occurrences(
        _find_unmatched_windows(matches, min_run), "hashes"
    )

    reached = F.filter("numbers", lambda _, index: col("reached")[index])
    runs = matches.select("place", reached.alias("numbers")).filter(
        size("numbers") >= min_run
    )
    runs = runs.unionByName(other_matches.select(runs.columns))
    doomed = runs.select("place.rank", explode("numbers").alias("number"))
    if min_run > 1:
        doomed = doomed.unionByName(
            _find_short_run_duplicates(lines, min_run - 1, min_chars)
        )
    if min_times is not None:
        doomed = doomed.unionByName(
            _find_short_boilerplate(lines, min_chars, min_times)
        )
    doomed = doomed.groupBy("rank").agg(
        sort_array(collect_set("number")).alias("numbers")
    )

    rows = lookup(nest_document(docs, document_rank()), doomed, "rank").select(
        "document",
        coalesce("numbers", array().cast("array<int>")).alias("numbers"),
        split("document.text", "\n").alias("lines"),
    )
    staying = array_except(sequence(lit(0), array_size("lines") - 1), "numbers")
    text = array_join(transform(staying, lambda number: col("lines")[number]), "\n")
    return unnest_document(rows, text=text, removed_lines=col("numbers"))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Each document's ``rank``, and the hash, number and length of its filled ``lines``."""

    def hashed(line: Column, number: Column) -> Column:
        facts = xxhash64(line).alias("hash"), length(line).alias("chars")
        return when(line != "", struct(*facts, number.alias("number")))

    bare = transform(
        split("text", "\n"), lambda line: btrim(line, lit(LINE_WHITESPACE))
    )
    return docs.select(
        document_rank(), array_compact(transform(bare, hashed)).alias("lines")
    )


def _find_short_run_duplicates(
    lines: DataFrame, max_run: int, min_chars: int
) -> DataFrame:
    """The lines in later copies of runs that reach ``min_chars`` within ``max_run`` lines."""

    def windows(width: int) -> Column:
        def if_needed(_: Column, start: Column) -> Column:
            run = F.slice("lines", start + 1, width)
            chars = [get("lines", start + step)["chars"] for step in range(width)]
            total = reduce(add, chars)
            # If it is long enough without either end line, two narrower windows cover this one.
            covered = total - greatest(chars[0], chars[-1]) >= min_chars
            content = xxhash64(run["hash"]).alias("hash"), run["number"].alias(
                "numbers"
            )
            return when((total >= min_chars) & ~covered, struct(*content))

        return array_compact(transform("lines", if_needed))

    runs = lines.select("rank", inline(concat(*map(windows, range(1, max_run + 1)))))
    place = struct("rank", col("numbers")[0].alias("number")).alias("place")
    later = find_repeat_occurrences(runs.select("hash", place, "numbers"), "hash")
    return settle(later.select("place.rank", explode("numbers").alias("number")))


def _find_short_boilerplate(
    lines: DataFrame, min_chars: int, min_times: int
) -> DataFrame:
    """The later copies of lines under ``min_chars`` that stand in ``min_times`` places or more."""
    short = lines.select("rank", inline("lines")).filter(col("chars") < min_chars)
    places = short.select("hash", struct("rank", "number").alias("place")).distinct()
    ends = F.min("place").alias("earliest"), count("*").alias("times")
    frequent = places.groupBy("hash").agg(*ends).filter(col("times") >= min_times)
    later = lookup(places, frequent, "hash", "inner").filter(
        col("place") > col("earliest")
    )
    return settle(later.select("place.*"))


def _winnow_fingerprints(lines: DataFrame, window: int) -> DataFrame:
    """The lines that some window selects, each with all lines that share a window with it.

    ``numbers`` and ``place.hashes`` have the line itself in the middle, and nulls beyond the ends
    of the document.
    """

    def neighbours(_: Column, index: Column) -> Column:
        return array(
            *(get("lines", index + step) for step in range(1 - window, window))
        )

    lines = lines.select("rank", explode(transform("lines", neighbours)).alias("near"))

    hashes = col("near.hash")
    numbers = col("near.number")
    middle = window - 1
    place = struct("rank", numbers[middle].alias("number"), hashes.alias("hashes"))
    selected = reduce(
        or_, (_is_window_minimum(hashes, start, window) for start in range(window))
    )
    return lines.filter(selected).select(
        hashes[middle].alias("hash"), place.alias("place"), numbers.alias("numbers")
    )


def _is_window_minimum(hashes: Column, start: int, window: int) -> Column:
    """Whether the middle hash is the rightmost minimum of a whole window that begins at start."""
    middle = window - 1
    left = [hashes[middle] <= hashes[index] for index in range(start, middle)]
    right = [hashes[middle] < hashes[index] for index in range(window, start + window)]
    return reduce(and_, left + right, lit(True))


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Mark the neighbours that a match ``reached`` before meeting a line that differs."""
    own = col("place.hashes")
    earliest = col("earliest.hashes")
    middle = window - 1
    near = range(2 * window - 1)
    equal = [coalesce(own[at] == earliest[at], lit(False)) for at in near]
    reached = [
        reduce(and_, equal[min(at, middle) : max(at, middle) + 1]) for at in near
    ]
    return matches.select("place", "numbers", array(*reached).alias("reached"))


def _find_unmatched_windows(matches: DataFrame, window: int) -> DataFrame:
    """The windows that selected a fingerprint but that its extended match does not cover."""
    hashes = col("place.hashes")
    reached = col("reached")

    def if_unmatched(start: int) -> Column:
        content = struct(
            F.slice(hashes, start + 1, window).alias("hashes"),
            F.slice("numbers", start + 1, window).alias("numbers"),
        )
        covered = reached[start] & reached[start + window - 1]
        return when(_is_window_minimum(hashes, start, window) & ~covered, content)

    windows = array_compact(array(*map(if_unmatched, range(window))))
    return matches.select("place", inline(windows))
