"""Train the customer and pricing models and store their predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_catalog
from tillhouse.jobs.run import Run
from tillhouse.models import pricing
from tillhouse.models.churn import predict_churn
from tillhouse.models.clusters import train_clusters
from tillhouse.models.value import forecast_value
from tillhouse.session import materialize
from tillhouse.settings import DEFAULT_AS_OF, DEFAULT_MODEL_CUTOFF
from tillhouse.storage.lake import GOLD


def churn_prediction(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime = DEFAULT_MODEL_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict each buyer's risk of churn, defined as no orders in the 90 days from ``cutoff``."""
    orders = open_catalog(spark, path).silver("sales_orders")
    return predict_churn(Run.into(spark, output, as_of), orders, cutoff)


def customer_value_forecast(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    cutoff: datetime = DEFAULT_MODEL_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the 90 days from ``cutoff``."""
    orders = open_catalog(spark, path).silver("sales_orders")
    return forecast_value(Run.into(spark, output, as_of), orders, cutoff)


def rfm_learned_clusters(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Fit five customer clusters on recency, frequency and monetary value (RFM)."""
    segments = open_catalog(spark, path, as_of).gold("customer_segments")
    return train_clusters(Run.into(spark, output, as_of), segments)


def price_elasticity(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    elasticities = pricing.category_elasticity(_load_product_demand(spark, path))
    published_df = Run.into(spark, output, as_of).publish(
        GOLD, "price_elasticity", elasticities
    )
    return published_df.drop("residual_variance")


def price_optimisation(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Recommend a price for each product based on its fitted demand curve and cost."""
    prices = pricing.recommend_prices(materialize(_load_product_demand(spark, path)))
    return Run.into(spark, output, as_of).publish(GOLD, "price_recommendations", prices)


def _load_product_demand(spark: SparkSession, path: str) -> DataFrame:
    catalog = open_catalog(spark, path)
    return pricing.product_demand(
        catalog.sales(profit=False), catalog.silver("products")
    )
