"""Deduplicate passages by hashing paragraphs, lines, or sentences within lines."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count_if,
    crc32,
    inline,
    inline_outer,
    lit,
    max_by,
    min_by,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.corpus import (
    nest_document,
    document_rank,
    find_repeat_occurrences,
    settle,
    size_aware_lookup,
    unnest_document,
)
from tillhouse.llm.units import TextSegmenter, SelfRepeat, Run
from tillhouse.llm.workers import apply_text_udf
from tillhouse.operators.joins import lookup

# Digests are matched in this many passes, so executor disks hold only one subset at a time.
NUM_PASSES = 2

DIGESTS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "digest": pa.binary()})
)
SELF_REPEATS_TYPE = pa.list_(pa.struct(dict.fromkeys(SelfRepeat._fields, pa.int32())))
HASHED_TEXT_TYPE = pa.struct({"units": DIGESTS_TYPE, "echoes": SELF_REPEATS_TYPE})
CONTEXT_TYPE = pa.list_(
    pa.struct({"at": pa.int32(), "before": pa.string(), "after": pa.string()})
)
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
DEDUPLICATED_TEXT_TYPE = pa.struct({"text": pa.string(), "spans": SPANS_TYPE})


def remove_repeated_passages(
    docs: DataFrame, unit: str = "sentence", min_chars: int = 50
) -> DataFrame:
    """Keep the first occurrence of each text unit and remove later duplicates.

    Units are compared by a 128-bit digest of their lowercased words. Occurrences are ordered by
    document rank, then by position in the document. A passage repeated within a single document
    also keeps its first occurrence.

    Args:
        unit: ``paragraph`` and ``line`` remove whole units. ``sentence`` splits lines further and
            extends each match word by word into adjacent sentences. It therefore also removes
            passages that were pasted mid-sentence or have no punctuation.
        min_chars: Shorter units are compared together with their neighbours, because short text
            such as "Yes." repeats by chance rather than by copying.

    Returns:
        Every row with its deduplicated ``text``, the ``removed_spans`` as ``start`` and exclusive
        ``end`` code point offsets into the original text, and the total ``removed_chars``. Null
        text stays null. Identical rows are not deduplicated against each other.
    """
    segmenter = TextSegmenter(unit, min_chars)
    runs = settle(_merge_into_runs(_find_repeated_units(docs, segmenter)))
    if segmenter.within_lines:
        runs = _with_context(runs, docs, segmenter)
    run_struct = struct(*(name for name in Run._fields if name in runs.columns))
    runs = settle(runs.groupBy("rank").agg(collect_list(run_struct).alias("runs")))

    def dedup_text(
        text: str | None, doc_runs: list[dict] | None
    ) -> tuple[str | None, list]:
        return (
            segmenter.cut(text, (Run(**run) for run in doc_runs))
            if doc_runs
            else (text, [])
        )

    @arrow_udf(from_arrow_type(DEDUPLICATED_TEXT_TYPE))
    def dedup_batch(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs, strict=True)
        return pa.array(
            (dedup_text(text.as_py(), doc_runs.as_py()) for text, doc_runs in pairs),
            DEDUPLICATED_TEXT_TYPE,
        )

    rows = lookup(nest_document(docs, document_rank()), runs, "rank")
    rows = rows.select("document", dedup_batch("document.text", "runs").alias("cut"))
    spans = col("cut.spans")
    total = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return unnest_document(
        rows, text=col("cut.text"), removed_spans=spans, removed_chars=total
    )


def _find_repeated_units(docs: DataFrame, segmenter: TextSegmenter) -> DataFrame:
    """Return each duplicate unit's location (``place``) and first occurrence (``earliest``).

    Duplicates within a document are detected during hashing and skip the corpus-wide search.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(map(segmenter.digests, texts.to_pylist()), HASHED_TEXT_TYPE)

    def location(start: str = "start", end: str = "end") -> Column:
        return struct("rank", col(start).alias("start"), col(end).alias("end"))

    def run_pass(pass_index: int) -> DataFrame:
        subset = units.where(crc32("digest") % NUM_PASSES == pass_index)
        return settle(find_repeat_occurrences(subset, "digest").drop("digest"))

    digests = apply_text_udf(
        docs.sparkSession,
        compute_digests,
        from_arrow_type(HASHED_TEXT_TYPE).simpleString(),
    )
    hashed = settle(
        docs.select(document_rank(), digests.alias("found")).select("rank", "found.*")
    )
    units = hashed.select("rank", inline("units"))
    units = units.select("digest", location().alias("place"))
    self_repeats = hashed.select("rank", inline("echoes"))
    self_repeats = self_repeats.select(
        location().alias("place"), location("opening", "closing").alias("earliest")
    )
    return reduce(DataFrame.unionByName, map(run_pass, range(NUM_PASSES)), self_repeats)


def _merge_into_runs(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping duplicate units into runs.

    Each run has its document's ``rank`` and ``start`` and ``end`` word offsets. ``opening`` is
    where the original of its first unit starts, and ``closing`` is where that of its last ends.
    """

    def original_position(boundary: str) -> Column:
        return struct("earliest.rank", col("earliest")[boundary].alias("at"))

    # collect_set deduplicates the units of heavily repeated rows map-side, before the shuffle.
    doc_units = collect_set(struct("place.start", "place.end", "earliest")).alias(
        "units"
    )
    units = (
        duplicates.groupBy("place.rank").agg(doc_units).select("rank", inline("units"))
    )
    window = Window.partitionBy("rank").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    units = units.withColumn("run", count_if(col("start") > prev_max_end).over(window))
    return units.groupBy("rank", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        min_by(original_position("start"), struct("start", -col("end"))).alias(
            "opening"
        ),
        max_by(original_position("end"), struct("end", -col("start"))).alias("closing"),
    )


def _with_context(
    runs: DataFrame, docs: DataFrame, segmenter: TextSegmenter
) -> DataFrame:
    """Add the words ``before`` and ``after`` each original, read once for all its duplicates."""

    @arrow_udf(from_arrow_type(CONTEXT_TYPE))
    def extract_context(texts: pa.Array, positions: pa.Array) -> pa.Array:
        contexts = map(
            segmenter.surroundings,
            (text.as_py() for text in texts),
            positions.to_pylist(),
        )
        return pa.array(contexts, CONTEXT_TYPE)

    positions = runs.select(inline(array("opening", "closing")))
    doc_positions = settle(
        positions.groupBy("rank").agg(collect_set("at").alias("places"))
    )
    (count,) = doc_positions.agg(zeroifnull(F.sum(size("places")))).first()
    originals = size_aware_lookup(
        docs.select(document_rank(), "text"), doc_positions, count, "rank", "inner"
    )
    context = settle(
        originals.select("rank", inline_outer(extract_context("text", "places")))
    )
    for boundary, side in (("opening", "before"), ("closing", "after")):
        runs = lookup(
            runs, context.select(struct("rank", "at").alias(boundary), side), boundary
        )
    return runs
