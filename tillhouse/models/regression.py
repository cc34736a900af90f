"""Fit the generalised linear models used for churn and customer value."""

from __future__ import annotations

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame


def fit_glm(
    examples: DataFrame, label: Column, family: str, offset: str | None = None
) -> GeneralizedLinearRegressionModel:
    """Fit a GLM of ``label`` on ``features``. With so few features, a few iterations suffice."""
    estimator = GeneralizedLinearRegression(
        family=family, regParam=1e-4, tol=1e-3, maxIter=50
    )
    columns = ["features", label.cast("double").alias("label")]
    if offset:
        estimator.setOffsetCol(offset)
        columns.append(offset)
    cached = examples.select(*columns).persist()
    try:
        return estimator.fit(cached)
    finally:
        cached.unpersist()
