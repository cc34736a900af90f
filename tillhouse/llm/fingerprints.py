"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

A text is reduced to its distinct terms of middling frequency, so that neither stop words and
typing errors nor order and case change its fingerprint. A large group of copies makes its own
terms frequent, so the frequent terms form a secondary lexicon for texts that consist largely of
them. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    getbit,
    inline_outer,
    isnotnull,
    lit,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import settle, size_aware_lookup, text_or_empty

DIGEST_LENGTH = 12
# A term's subsets are the bits of one long.
MAX_SUBSETS = 63
SUBSETS_PER_TIER = 8


@dataclass(frozen=True)
class Lexicon:
    """The terms that fingerprints are made of, and random subsets of them.

    Attributes:
        terms: Each ``term`` in the band, with a bit in ``subsets`` for every subset that holds it.
        size: The number of those terms.
        secondary: The same for the terms that are too frequent for the band.
        secondary_size: The number of those terms.
        subsets: The number of subsets. The first is the whole lexicon.
        thinning: Each subset's expected size as a share of the size of the one before it.
        seed: What the subsets were drawn with.
    """

    terms: DataFrame
    size: int
    secondary: DataFrame
    secondary_size: int
    subsets: int
    thinning: float
    seed: int

    def likeness(self, first: Column, second: Column) -> Column:
        """From two fingerprints, an estimate of the Jaccard similarity of the terms they cover.

        A subset that holds any of the terms agrees if it misses all those that differ. Over
        geometrically thinner subsets, that is expected log(1 - J) / log(thinning) times for a
        similarity J, whatever the length of the texts. Equal fingerprints give exactly 1.
        """
        digests = split(first, ":"), split(second, ":")
        agreeing = zip_with(*digests, lambda a, b: when((a == b) & (a != ""), a))
        estimate = 1 - F.pow(lit(self.thinning), array_size(array_compact(agreeing)))
        return when(first == second, 1.0).otherwise(estimate)


def build_lexicon(
    docs: DataFrame,
    band: tuple[float, float] = (0.2, 0.8),
    subsets: int = MAX_SUBSETS,
    thinning: float = 0.88,
    seed: int = 0,
) -> Lexicon:
    """The terms of all ``docs`` whose inverse document frequency lies within ``band``.

    Terms are lower-cased runs of letters and digits. The frequency is log(N / df) / log(N) over
    all N rows: 0 for a term in every row, and 1 for a term in one. The terms below the band make
    the secondary lexicon.
    """
    if not 1 <= subsets <= MAX_SUBSETS:
        raise ValueError(f"subsets must be from 1 to {MAX_SUBSETS}")

    rows = docs.count()
    counts = (
        docs.select(explode(_distinct_terms()).alias("term")).groupBy("term").count()
    )
    counts = counts.filter(col("count") >= rows ** (1 - band[1]))
    frequent = (col("count") > rows ** (1 - band[0])).alias("frequent")
    bits = _subset_bitmask(col("term"), subsets, thinning, seed).alias("subsets")
    both = settle(counts.select("term", bits, frequent))
    terms = both.filter(~col("frequent")).drop("frequent")
    secondary = both.filter("frequent").drop("frequent")
    return Lexicon(
        terms, terms.count(), secondary, secondary.count(), subsets, thinning, seed
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    keys: tuple[str, ...] = ("doc_id",),
    min_terms: int = 5,
    frequent_share: float = 0.4,
) -> DataFrame:
    """The ``keys`` of every row, and its ``fingerprint``: one digest per subset, joined by colons.

    A digest covers the text's sorted terms in that subset, and is empty if there are none. The
    terms are those in the band, joined by the secondary ones if these are ``frequent_share`` of
    all the text's terms or more. The default is under a half, so that a text of which only half
    is a much copied one is still found to be like it.

    Fewer than ``min_terms`` terms would match unrelated texts, so such a text is digested by all
    its terms, the rare ones too. Only a text without any term, a null or empty one included, has
    a single digest of the whole text instead.
    """
    names = [f"key_{index}" for index in range(len(keys))]
    rows = docs.select(
        *(col(key).alias(name) for key, name in zip(keys, names, strict=True)),
        xxhash64(text_or_empty()).alias("text_hash"),
        _distinct_terms().alias("terms"),
    )
    # The first term carries all of them, so rare terms need no rows, which would repeat the keys.
    carried = inline_outer(arrays_zip("terms", array("terms"))).alias(
        "term", "all_terms"
    )
    terms = rows.select(*names, "text_hash", carried)
    entries = lexicon.terms.withColumn("frequent", lit(False))
    entries = entries.unionByName(lexicon.secondary.withColumn("frequent", lit(True)))
    terms = size_aware_lookup(
        terms, entries, lexicon.size + lexicon.secondary_size, "term", "left"
    )

    # The first term of every row is passed on in any case, so that no row or repeat is lost.
    is_first = isnotnull("all_terms")
    is_known = isnotnull("subsets")
    frequent = col("frequent")
    entry = struct("term", "subsets")
    texts = terms.filter(is_first | is_known).groupBy(*names, "text_hash")
    texts = texts.agg(
        collect_set(when(~frequent, entry)).alias("in_band"),
        collect_set(when(frequent, entry)).alias("secondary"),
        # Unlike ``first``, this does not copy the array again for every term.
        collect_set("all_terms")[0].alias("all_terms"),
        count_if(is_first).cast("int").alias("repeats"),
    )
    texts = texts.withColumn(
        "chosen", _select_entries(lexicon, min_terms, frequent_share)
    )

    of_terms = _concat_digests(col("chosen"), lexicon.subsets)
    of_text = lower(lpad(F.hex("text_hash"), 16, "0"))
    fingerprint = when(F.size("chosen") > 0, of_terms).otherwise(of_text)
    return texts.select(
        *(col(name).alias(key) for key, name in zip(keys, names, strict=True)),
        explode(array_repeat(fingerprint, "repeats")).alias("fingerprint"),
    )


def _subset_bitmask(term: Column, subsets: int, thinning: float, seed: int) -> Column:
    """A bit for every subset that holds the term, whatever its frequency."""

    def with_bit(bits: Column, subset: Column) -> Column:
        draw = shiftrightunsigned(xxhash64(lit(seed), subset, term), 11) / 2.0**53
        return 2 * bits + (draw < F.pow(lit(thinning), subset)).cast("long")

    return aggregate(sequence(lit(subsets - 1), lit(0)), lit(0).cast("long"), with_bit)


def _select_entries(lexicon: Lexicon, min_terms: int, frequent_share: float) -> Column:
    """The sorted entries to digest, from a text's ``in_band``, ``secondary`` and ``all_terms``."""

    def entry(term: Column) -> Column:
        bits = _subset_bitmask(term, lexicon.subsets, lexicon.thinning, lexicon.seed)
        return struct(term.alias("term"), bits.alias("subsets"))

    in_band = F.size("in_band")
    secondary = F.size("secondary")
    crowded = secondary >= frequent_share * F.size("all_terms")
    return sort_array(
        when(~crowded & (in_band >= min_terms), col("in_band"))
        .when(
            crowded & (in_band + secondary >= min_terms), concat("in_band", "secondary")
        )
        .otherwise(transform("all_terms", entry))
    )


def _concat_digests(known: Column, subsets: int) -> Column:
    """The digests of sorted lexicon entries in each subset.

    Most entries are in none of the thin subsets, so a tier of subsets first sets those aside.
    """

    def digest(text: Column) -> Column:
        return substring(md5(text), 1, DIGEST_LENGTH)

    def of_tier(first: int) -> Column:
        def of_subset(entries: Column, index: Column) -> Column:
            chosen = F.filter(
                entries, lambda entry: getbit(entry.subsets, index + first) == 1
            )
            return digest(array_join(chosen.term, " "))

        count = min(SUBSETS_PER_TIER, subsets - first)
        bits = (1 << count) - 1 << first
        in_tier = F.filter(known, lambda entry: entry.subsets.bitwiseAND(bits) != 0)
        return transform(array_repeat(in_tier, count), of_subset)

    digests = concat(*map(of_tier, range(0, subsets, SUBSETS_PER_TIER)))
    return replace(array_join(digests, ":"), digest(lit("")))


def _distinct_terms() -> Column:
    terms = regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return array_distinct(terms)
