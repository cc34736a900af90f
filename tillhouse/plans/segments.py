"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, inline, struct, when

from tillhouse.functions.dates import date_literal
from tillhouse.functions.numeric import first_match, rounded_mean
from tillhouse.plans.orders import buyers

# Segment names and their minimum recency, frequency and monetary scores, in priority order.
SEGMENTS = (
    ("Champions", 3, 3, 3),
    ("Loyal Customers", 3, 2, 1),
    ("Promising", 3, 1, 1),
    ("At Risk", 2, 2, 1),
)
DEFAULT_SEGMENT = "Need Attention"
NO_PURCHASES = "No purchases"


@dataclass(frozen=True)
class RfmThresholds:
    """Thresholds for scores 4, 3 and 2. Nulls and values that meet no threshold score 1."""

    recency_days: tuple[int, int, int] = (30, 60, 90)
    frequency: tuple[int, int, int] = (5, 3, 2)
    monetary: tuple[int, int, int] = (2000, 1000, 300)


def customer_segments(
    orders: DataFrame, as_of: datetime, thresholds: RfmThresholds | None = None
) -> DataFrame:
    """Score and segment each buyer in the silver ``orders`` as of the given date."""
    recency = datediff(date_literal(as_of), "last_order_date").alias("recency_days")
    rfm_metrics = buyers(orders).select("customer_id", recency, "frequency", "monetary")
    return with_segment(rfm_metrics, thresholds)


def with_segment(
    rfm_metrics: DataFrame, thresholds: RfmThresholds | None = None
) -> DataFrame:
    """Add RFM scores and assign each row to the first segment whose minimum scores it meets."""
    cutoffs = thresholds or RfmThresholds()
    scores = {
        "r_score": _score(
            col("recency_days") <= cutoff for cutoff in cutoffs.recency_days
        ),
        "f_score": _score(col("frequency") >= cutoff for cutoff in cutoffs.frequency),
        "m_score": _score(col("monetary") >= cutoff for cutoff in cutoffs.monetary),
    }
    r, f, m = map(col, scores)
    segment_cases = (
        ((r >= min_r) & (f >= min_f) & (m >= min_m), name)
        for name, min_r, min_f, min_m in SEGMENTS
    )
    return rfm_metrics.withColumns(scores).withColumns(
        {
            "rfm_score": 100 * r + 10 * f + m,
            "segment": first_match(segment_cases, DEFAULT_SEGMENT),
        }
    )


def segment_transitions(
    features: DataFrame, snapshots: Sequence[datetime]
) -> DataFrame:
    """Count buyers by segment transition between consecutive snapshots.

    ``features`` is the output of ``feature_snapshots`` for ``snapshots``, which must be in
    ascending order. Each buyer's few rows are aggregated into one, then exploded into one
    transition per pair of consecutive snapshots.
    """

    def segment_at(snapshot: datetime) -> Column:
        return F.max(
            when(col("snapshot_date") == date_literal(snapshot), col("segment"))
        )

    pairs = (
        struct(date_literal(b), segment_at(a), segment_at(b))
        for a, b in pairwise(snapshots)
    )
    transitions = array(*pairs).cast(
        "array<struct<snapshot_date: date, from_segment: string, to_segment: string>>"
    )
    return (
        with_segment(features)
        .groupBy("customer_id")
        .agg(transitions.alias("moves"))
        .select(inline("moves"))
        .dropna("all", subset=["from_segment", "to_segment"])
        .fillna(NO_PURCHASES)
        .groupBy("snapshot_date", "from_segment", "to_segment")
        .agg(count("*").alias("customer_count"))
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Return the customer count and exactly rounded mean RFM metrics for each segment."""
    return segments.groupBy("segment").agg(
        count("*").alias("customer_count"),
        rounded_mean("monetary", 28, 2).alias("avg_monetary"),
        rounded_mean("frequency", 18, 2).alias("avg_frequency"),
        rounded_mean("recency_days", 12, 1).alias("avg_recency"),
    )


def _score(conditions: Iterable[Column]) -> Column:
    return first_match(zip(conditions, (4, 3, 2), strict=True), 1)
