"""Mixing sources to target weights by weighted sampling (Efraimidis and Spirakis, 2006).

Only built-in functions are used. The sample is fixed by one cut-off key per source, so texts are
filtered where they lie and no source is ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import (
    nest_document,
    settle,
    unnest_document,
    text_or_empty,
    word_count,
)
from tillhouse.operators.joins import lookup

# Keys are grouped into this many bands per unit of their logarithm. Whatever the quality weights
# are, no band then expects more than 1 in 2,700 of a source's documents.
BANDS_PER_LOG = 1024
MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class MixResult:
    """The outcome of mixing.

    Attributes:
        draws: For every input row its ``doc_id``, ``source``, ``size``, the ``source_size`` and
            ``target`` of its source, and how many ``copies`` of it the mix takes.
        documents: The input rows, each as many times as the mix takes it.
    """

    draws: DataFrame
    documents: DataFrame


def prose_ratio() -> Column:
    """A cheap quality weight: the share of the text that is white space or small letters."""
    prose = regexp_replace(text_or_empty(), r"[^\p{Ll}\s\p{Lo}\p{M}]+", "")
    return try_divide(length(prose), length("text"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights of ``cycle`` in turn."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[position % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> MixResult:
    """Repeat and sample documents until each ``source`` fills its part of a token budget.

    The budget is divided by weight. No source gives more than ``max_epochs`` times its size, and
    what it cannot give is divided among the others. A source is first taken whole as often as its
    target allows. For the rest, each document draws an exponential key divided by its quality,
    and those with the smallest keys are taken once more, up to the running total nearest to the
    target. Keys depend on the seed, id and text alone, so reruns agree under any partitioning,
    and repeats of a row are taken or left together.

    Args:
        weights: A ``weight`` for each ``source``, of which null is one. Weights of one source add
            up. A source without a positive weight, or of size 0, gives nothing.
        share: The budget, as a share of the size of all documents.
        size: Each document's size; by default its words. Null and negative sizes count as 0.
        quality: Each document's sampling weight; by default 1. Documents whose weight is null,
            NaN or not positive are drawn last.
    """
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    key = _sampling_key(lit(1.0) if quality is None else quality, seed).alias("key")
    # Unlike the bare value, the struct joins to itself when the source is null.
    origin = struct(col("source").cast("string").alias("source")).alias("origin")

    draws = settle(docs.select("doc_id", origin, size.alias("size"), key))
    sources = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(origin).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = settle(
        _compute_targets(sources.join(weights, "origin", "left"), share, max_epochs)
    )
    plan = settle(targets.join(_compute_cutoffs(draws, targets), "origin", "left"))

    on_cutoff = (col("key") == col("cutoff")) & col("inclusive")
    drawn = when((col("key") < col("cutoff")) | on_cutoff, 1).otherwise(0)
    copies = (col("epochs") + drawn).alias("copies")
    repeated = lookup(nest_document(docs, origin, key), plan, "origin").select(
        "document", explode(array_repeat(lit(0), copies))
    )
    described = lookup(draws, plan, "origin").select(
        "doc_id", "origin.source", "size", "source_size", "target", copies
    )
    return MixResult(described, unnest_document(repeated))


def _sampling_key(quality: Column, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return -log((bits + 0.5) / 2.0**52) / least(weight, lit(1 / MIN_QUALITY))


def _compute_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Each source's ``target`` and whole ``epochs``, from windows over one row per source.

    Sources reach their limit in the order of limit per weight. Supposing that just those before
    a source are full gives a budget per unit of weight for the others, which is never above the
    true one and is equal to it for the first source that is not full.
    """
    weight = when(col("weight") > 0, col("weight"))
    limit = col("source_size") * float(max_epochs)
    turn = struct(weight.isNull(), limit / weight, "origin")
    filling = Window.orderBy(turn)
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    remaining = Window.orderBy(turn.desc()).rowsBetween(Window.unboundedPreceding, 0)

    budget = F.sum("source_size").over(everything) * float(share)
    level = (budget - zeroifnull(F.sum(limit).over(earlier))) / F.sum(weight).over(
        remaining
    )
    wanted = zeroifnull(F.max("level").over(everything) * weight)
    targets = sources.withColumn("level", level).withColumn(
        "target", least(limit, wanted)
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    return targets.select("origin", "source_size", "target", epochs.alias("epochs"))


def _compute_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """The key at which each source's running total passes what its whole epochs leave open.

    Prefix sums over bands of keys find the band where that happens, and only it is sorted.
    """
    rest = col("target") - col("epochs") * col("source_size")
    open_targets = targets.select("origin", rest.alias("rest")).filter(col("rest") > 0)
    draws = draws.withColumn("band", floor(log("key") * BANDS_PER_LOG))

    bands = _find_cutoff_step(
        lookup(draws, open_targets, "origin", "inner"), "band"
    ).drop("size")
    keys = _find_cutoff_step(
        lookup(draws, settle(bands), ["origin", "band"], "inner"), "key"
    )
    nearer_with_it = 2 * col("rest") >= col("size")
    return keys.select(
        "origin", col("key").alias("cutoff"), nearer_with_it.alias("inclusive")
    )


def _find_cutoff_step(rows: DataFrame, step: str) -> DataFrame:
    """The ``step`` in which the summed ``size`` exceeds ``rest``, with the rest at its start."""
    steps = rows.groupBy("origin", "rest", step).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("origin").orderBy(step)) - col(
        "size"
    )
    steps = steps.withColumn("rest", col("rest") - before)
    return steps.filter((col("rest") >= 0) & (col("rest") < col("size")))
