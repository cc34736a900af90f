"""Customer value forecasting: each buyer's expected spend over the next 90 days."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile_approx, when

from tillhouse.functions.numeric import float_ratio
from tillhouse.jobs.run import Run
from tillhouse.models.behaviour import build_buyer_examples
from tillhouse.models.regression import fit_glm
from tillhouse.models.store import load_model, save_model
from tillhouse.storage.lake import GOLD, MODELS, Lake

MODEL = "order_frequency"
# Prior weight, in orders, for shrinking a buyer's mean order value towards the global mean.
PRIOR_ORDERS = 2


def forecast_value(run: Run, orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on orders before ``cutoff`` and publish each buyer's expected spend.

    A Poisson regression predicts order counts, using each buyer's log order rate as an offset.
    Orders on or after the cutoff are used only for ``actual_spend`` and evaluation metrics.
    """
    with run.job("value_model", MODELS, target=f"models/{MODEL}") as job:
        examples = build_buyer_examples(orders, cutoff)
        model = fit_glm(
            examples.training, col("future_orders"), "poisson", offset="log_pace"
        )
        save_model(run, job, MODEL, model)
        forecasts = run.publish(
            GOLD, "value_forecasts", score_value(run.lake, examples.current)
        )
        for name, value in evaluate_forecasts(forecasts).first().asDict().items():
            run.log_metric(job, name, value, "ratio")
    return forecasts


def score_value(lake: Lake, buyers: DataFrame) -> DataFrame:
    """Forecast spend for ``build_buyer_examples`` rows as predicted orders times order value."""
    spend = greatest("spend", lit(0))
    global_mean = buyers.agg(float_ratio(F.sum(spend), F.sum("orders"))).scalar()
    order_value = (spend + PRIOR_ORDERS * global_mean) / (col("orders") + PRIOR_ORDERS)
    model = load_model(lake, MODEL, GeneralizedLinearRegressionModel)
    return model.transform(buyers).select(
        "customer_id",
        col("future_spend").alias("actual_spend"),
        (col("prediction") * order_value).alias("predicted_spend"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row of ratios to actual spend: forecast, absolute error and top-quintile spend."""
    actual = col("actual_spend")
    predicted = col("predicted_spend")
    predicted_p80 = forecasts.agg(percentile_approx(predicted, 0.8)).scalar()
    total_actual = F.sum(actual)
    return forecasts.withColumn(
        "top_spend", when(predicted > predicted_p80, actual)
    ).agg(
        float_ratio(F.sum(predicted), total_actual).alias("predicted_to_actual"),
        float_ratio(F.sum(F.abs(predicted - actual)), total_actual).alias(
            "relative_absolute_error"
        ),
        float_ratio(F.sum("top_spend"), total_actual).alias("top_fifth_share"),
    )
