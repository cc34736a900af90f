"""Cluster customers by recency, frequency and monetary value (RFM), without fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.records import Record, records_to_df
from tillhouse.jobs.run import Run
from tillhouse.session import materialize, run_concurrently
from tillhouse.storage.lake import GOLD, MODELS, Lake

MODEL = "rfm_centres"
# One row per cluster. ``centre`` is in scaled units: (feature - mean) * factor.
MODEL_SCHEMA = (
    "cluster int, centre array<double>, mean array<double>, factor array<double>"
)
FEATURES = {
    "log_recency": "recency_days",
    "log_frequency": "frequency",
    "log_monetary": "monetary",
}

NUM_CLUSTERS = 5
SEEDS = (1, 2, 3)
CELLS_PER_STDDEV = 20


def train_clusters(
    run: Run, segments: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit k-means on the segment table, save the model, and publish each customer's cluster."""
    features = materialize(log_features(segments))
    run.publish(
        MODELS,
        MODEL,
        records_to_df(run.spark, _fit(features, num_clusters), MODEL_SCHEMA),
    )
    return run.publish(GOLD, "customer_clusters", assign_clusters(run.lake, features))


def log_features(segments: DataFrame) -> DataFrame:
    """Log-transform the RFM measures to reduce skew. Null and negative values count as zero."""
    log_cols = (
        log1p(greatest(raw, lit(0))).alias(name) for name, raw in FEATURES.items()
    )
    return segments.select("customer_id", *log_cols)


def assign_clusters(lake: Lake, features: DataFrame) -> DataFrame:
    """Assign each row from ``log_features`` to the nearest cluster centre saved in the lake."""
    candidates = [struct(lit(float("inf")).alias("distance"), lit(0).alias("cluster"))]
    for row in lake.table(MODELS, MODEL).read().collect():
        pairs = zip(_scale_features(row.mean, row.factor), row.centre, strict=True)
        distance = sum((value - centre) ** 2 for value, centre in pairs)
        candidates.append(
            struct(distance.alias("distance"), lit(row.cluster).alias("cluster"))
        )
    return features.withColumn("cluster", array_min(array(*candidates))["cluster"])


def _scale_features(means: Sequence[float], factors: Sequence[float]) -> list[Column]:
    return [
        (col(name) - m) * f for name, m, f in zip(FEATURES, means, factors, strict=True)
    ]


def _fit(features: DataFrame, num_clusters: int) -> list[Record]:
    """Fit the model and return one record per cluster. Constant or empty input gives one cluster."""
    mean_exprs = (zeroifnull(avg(name)) for name in FEATURES)
    factor_exprs = (
        when(F.min(n) < F.max(n), 1 / stddev_pop(n)).otherwise(0.0) for n in FEATURES
    )
    means, factors = features.agg(array(*mean_exprs), array(*factor_exprs)).first()
    centres = [[0.0] * len(FEATURES)]
    if any(factors):
        centres = _fit_best_centres(
            features, _scale_features(means, factors), num_clusters
        )
    return [
        {"cluster": cluster_id, "centre": centre, "mean": means, "factor": factors}
        for cluster_id, centre in enumerate(centres)
    ]


def _fit_best_centres(
    features: DataFrame, scaled_cols: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    """Fit k-means once per seed and return the centres with the lowest training cost.

    Customers are first aggregated into a fine grid of weighted cells. The grid size depends on
    the spread of the features rather than the number of customers, so iterations are cheap.
    """
    cell = struct(*(floor(value * CELLS_PER_STDDEV) for value in scaled_cols)).alias(
        "cell"
    )
    cells = materialize(
        features.groupBy(cell)
        .agg(
            array(*map(avg, scaled_cols)).alias("position"), count("*").alias("weight")
        )
        .sortWithinPartitions("cell")
    ).select(array_to_vector("position").alias("features"), "weight")

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, weightCol="weight", seed=seed, maxIter=100, tol=0.01
        ).fit(cells)

    models = run_concurrently(features.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
