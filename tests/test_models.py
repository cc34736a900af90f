"""Tests that evaluate the models on holdout outcomes and synthetic demand curves."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.support.frames import create_df, values
from tests.support.shop import order, product, silver
from tillhouse.catalog import open_catalog
from tillhouse.functions.dates import instant
from tillhouse.models import pricing
from tillhouse.models.churn import predict_churn, score_churn
from tillhouse.models.clusters import FEATURES, assign_clusters, train_clusters
from tillhouse.models.value import forecast_value
from tillhouse.plans.segments import customer_segments
from tillhouse.queries import models
from tillhouse.session import materialize
from tillhouse.settings import DEFAULT_AS_OF, DEFAULT_MODEL_CUTOFF

CUTOFF = DEFAULT_MODEL_CUTOFF
SPARSE_ORDER_CASES = {
    "no orders": [],
    "one order": [order(1, "2025-03-31 23:59:59", total_amount=None)],
    "only refunds": [
        order(key, f"202{key}-01-05", total_amount="-5.00") for key in (3, 4, 5)
    ],
}


@pytest.fixture(scope="module")
def path(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def orders(spark, path) -> DataFrame:
    return materialize(open_catalog(spark, path).silver("sales_orders"))


def to_pandas_by_customer(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("customer_id").sort_index()


def test_churn_scores_meet_auc_threshold_and_are_calibrated(spark, path, lake):
    scores = to_pandas_by_customer(
        models.churn_prediction(spark, path, output=lake.root)
    )
    probability = scores["churn_probability"]
    churned = scores["churned"]
    auc = (probability.rank()[churned].mean() - (churned.sum() + 1) / 2) / (
        ~churned
    ).sum()
    assert probability.between(0, 1).all()
    assert auc >= 0.78
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.1)
    logged_metrics = dict(
        values(lake.control("job_metrics"), "metric_name", "metric_value")
    )
    assert float(logged_metrics["area_under_roc"]) == pytest.approx(auc, abs=0.002)


def test_value_forecasts_approximate_total_spend_and_identify_top_spenders(spark, path):
    forecasts = to_pandas_by_customer(
        models.customer_value_forecast(spark, path)
    ).astype(float)
    actual_total = forecasts["actual_spend"].sum()
    top_quintile = forecasts.nlargest(len(forecasts) // 5, "predicted_spend")
    assert forecasts["predicted_spend"].between(0, np.inf, inclusive="left").all()
    assert 0.6 <= forecasts["predicted_spend"].sum() / actual_total <= 1.5
    assert top_quintile["actual_spend"].sum() / actual_total >= 0.55


@pytest.mark.parametrize("model", [predict_churn, forecast_value])
def test_orders_after_cutoff_do_not_leak_into_predictions(run, orders, model):
    pre_cutoff_df = orders.where(col("order_date") < instant(CUTOFF))
    actual, expected = (
        to_pandas_by_customer(model(run, df, CUTOFF)) for df in (orders, pre_cutoff_df)
    )
    pd.testing.assert_series_equal(actual.iloc[:, -1], expected.iloc[:, -1], rtol=1e-6)


def test_churn_label_window_is_exactly_90_days_from_cutoff(run):
    repeat_order_dates = ("2025-04-01", "2025-06-29 23:59:59", "2025-06-30")
    rows = [order(key, customer_id=key) for key in range(3)]
    rows += [
        order(10 + key, day, customer_id=key)
        for key, day in enumerate(repeat_order_dates)
    ]
    orders_df = silver("sales_orders", [*rows, order(20, "2025-04-01", customer_id=9)])
    churn_labels = values(
        predict_churn(run, orders_df, CUTOFF), "customer_id", "churned"
    )
    assert churn_labels == [(0, False), (1, False), (2, True)]


@pytest.mark.parametrize("shop", SPARSE_ORDER_CASES)
def test_models_handle_sparse_order_history(run, shop):
    orders_df = silver("sales_orders", SPARSE_ORDER_CASES[shop])
    customer_count = min(len(SPARSE_ORDER_CASES[shop]), 1)
    probabilities = values(predict_churn(run, orders_df, CUTOFF), "churn_probability")
    assert [0 <= probability <= 1 for probability in probabilities] == [
        True
    ] * customer_count
    assert (
        values(forecast_value(run, orders_df, CUTOFF), "predicted_spend")
        == [0] * customer_count
    )
    clusters_df = train_clusters(run, customer_segments(orders_df, DEFAULT_AS_OF))
    assert values(clusters_df, "cluster") == [0] * customer_count


def test_clusters_are_compact_and_saved_model_reproduces_assignments(spark, path, lake):
    assignments_df = models.rfm_learned_clusters(spark, path, output=lake.root)
    customers = to_pandas_by_customer(assignments_df)
    features = customers[list(FEATURES)]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers["cluster"]).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert squared_distances[range(len(customers)), customers["cluster"]].mean() <= 1.1
    assert (squared_distances.argmin(axis=1) == customers["cluster"]).mean() >= 0.95
    assert values(assign_clusters(lake, assignments_df.drop("cluster"))) == values(
        assignments_df
    )


def test_scoring_requires_trained_model(lake, orders):
    with pytest.raises(LookupError, match="no model churn"):
        score_churn(lake, orders)


def test_every_product_is_priced_within_bounds_without_reducing_profit(spark, path):
    recommendations_df = models.price_optimisation(spark, path)
    products_df = open_catalog(spark, path).silver("products")
    assert values(recommendations_df, "product_id") == values(products_df, "product_id")
    for row in recommendations_df.collect():
        assert (
            abs(row.recommended_price - row.list_price)
            <= float(row.list_price) * 0.2 + 0.005
        )
        assert row.profit_change_per_unit >= 0


class TestPricing:
    @pytest.fixture
    def demand(self) -> DataFrame:
        """Return synthetic demand: baseline / price**2 for Toys, and perfectly inelastic for Salt."""
        toy_costs = {1: "5.50", 2: "2.00", 3: "9.00", 4: None}
        products = [
            product(key, category="Toys", cost_price=cost)
            for key, cost in toy_costs.items()
        ]
        products += [product(5, category="Salt"), product(6, category="New")]
        sales_rows = [
            (key, str(price), key * 64 // price**2)
            for key in (1, 2)
            for price in (2, 4, 8)
        ]
        sales_rows += [(3, "9", 1000), (5, "1", 3), (5, "2", 3)]
        sales_df = create_df(
            "product_id bigint, unit_price decimal(10,2), quantity int", sales_rows
        )
        sales_df = sales_df.withColumn("status", lit("Shipped"))
        return pricing.product_demand(sales_df, silver("products", products))

    def test_elasticity_is_recovered_regardless_of_baseline_demand(self, demand):
        assert values(
            pricing.category_elasticity(demand).drop("residual_variance")
        ) == [
            ("Salt", 1, 2, 0, None),
            ("Toys", 2, 6, pytest.approx(-2), pytest.approx(1)),
        ]

    def test_recommended_price_maximizes_profit_within_bounds(self, demand):
        recommendations_df = pricing.recommend_prices(demand)
        assert values(
            recommendations_df, "product_id", "recommended_price", "basis"
        ) == [
            (1, "11.00", "optimum"),
            (2, "8.00", "lower limit"),
            (3, "12.00", "upper limit"),
            (4, "10.00", "no cost"),
            (5, "12.00", "upper limit"),
            (6, "10.00", "no demand curve"),
        ]
        prices = np.arange(800, 1201) / 100
        for row in recommendations_df.dropna().collect():
            profits = (prices - float(row.cost_price)) * prices**row.elasticity
            assert prices[profits.argmax()] == float(row.recommended_price)
