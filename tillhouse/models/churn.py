"""Churn: the probability that a buyer places no fulfilled order in the next 90 days."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

from tillhouse.functions.numeric import float_ratio
from tillhouse.jobs.run import Run
from tillhouse.models.behaviour import build_buyer_examples
from tillhouse.models.regression import fit_glm
from tillhouse.models.store import load_model, save_model
from tillhouse.storage.lake import GOLD, MODELS, Lake

MODEL = "churn"
SCORE_BINS = 10_000


def predict_churn(
    run: Run, orders: DataFrame, cutoff: datetime, max_periods: int | None = None
) -> DataFrame:
    """Train a logistic regression on orders before ``cutoff`` and publish each buyer's score.

    Orders on or after the cutoff are used only for the ``churned`` column and evaluation metrics.
    Training covers the full history, or the last ``max_periods`` 90-day periods.
    """
    with run.job("churn_model", MODELS, target=f"models/{MODEL}") as job:
        examples = build_buyer_examples(orders, cutoff, max_periods)
        model = fit_glm(examples.training, col("future_orders") == 0, "binomial")
        save_model(run, job, MODEL, model)
        scores = run.publish(
            GOLD, "churn_scores", score_churn(run.lake, examples.current)
        )
        for name, value in evaluate_churn_scores(scores).first().asDict().items():
            run.log_metric(job, name, value, "ratio")
    return scores


def score_churn(lake: Lake, buyers: DataFrame) -> DataFrame:
    """Score rows from ``build_buyer_examples`` with the lake's saved model."""
    model = load_model(lake, MODEL, GeneralizedLinearRegressionModel)
    return model.transform(buyers).select(
        "customer_id",
        (col("future_orders") == 0).alias("churned"),
        col("prediction").alias("churn_probability"),
    )


def evaluate_churn_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and actual churn rates."""
    bins = scores.groupBy(
        floor(col("churn_probability") * SCORE_BINS).alias("bin")
    ).agg(
        count_if("churned").cast("double").alias("gone"),
        count_if(~col("churned")).cast("double").alias("stayed"),
        F.sum("churn_probability").alias("expected"),
    )
    # The unpartitioned window is safe because there is only one row per bin.
    retained_below = F.sum("stayed").over(Window.orderBy("bin")) - col("stayed") / 2
    churned, retained = F.sum("gone"), F.sum("stayed")
    return bins.withColumn("ordered_pairs", col("gone") * retained_below).agg(
        float_ratio(F.sum("ordered_pairs"), churned * retained).alias("area_under_roc"),
        float_ratio(F.sum("expected"), churned + retained).alias(
            "predicted_churn_share"
        ),
        float_ratio(churned, churned + retained).alias("actual_churn_share"),
    )
