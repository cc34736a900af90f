"""Buyer examples with point-in-time features and labels from the following 90 days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    when,
)

from tillhouse.functions.dates import date_literal
from tillhouse.functions.numeric import money_or_zero
from tillhouse.functions.records import records_to_df
from tillhouse.plans.orders import is_fulfilled
from tillhouse.session import materialize

HORIZON_DAYS = 90

# Add-one smoothing: two synthetic one-time buyers, one of whom ordered again. Their effect on real
# data is negligible, but they keep the fit defined when a shop has no history or only one class.
_ONE_TIME_BUYER = {
    "recency": 90,
    "tenure": 90,
    "orders": 1,
    "last_quarter": 1,
    "last_year": 1,
}
_PRIOR_EXAMPLES = [{**_ONE_TIME_BUYER, "future_orders": outcome} for outcome in (0, 1)]


@dataclass(frozen=True)
class BuyerExamples:
    """Buyers with their ``features``, ``future_orders`` and ``future_spend``.

    Attributes:
        training: Historical buyer snapshots whose prediction horizons end by the cutoff.
        current: Buyer snapshots as of the cutoff. Their labels are for evaluation only.
    """

    training: DataFrame
    current: DataFrame


def build_buyer_examples(
    orders: DataFrame, cutoff: datetime, max_periods: int | None = None
) -> BuyerExamples:
    """Build all examples in one pass over silver orders. ``cutoff`` is truncated to midnight.

    Training snapshots are taken every 90 days back from the cutoff, over the full history or for
    up to ``max_periods`` periods. Features always use all orders before the snapshot date.
    """
    # Explode each order into every period back to the one whose horizon contains it.
    order_period = ceil(
        datediff(date_literal(cutoff), "order_date") / HORIZON_DAYS
    ).cast("int")
    last_period = least(greatest(order_period, lit(0)), lit(max_periods))
    periods = explode(sequence(lit(0), last_period))
    age = col("age")
    in_history = age > 0
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    snapshots = materialize(
        orders.filter(is_fulfilled())
        .withColumn("periods_back", periods)
        .withColumn(
            "age",
            datediff(date_literal(cutoff), "order_date")
            - col("periods_back") * HORIZON_DAYS,
        )
        .filter(in_history | in_horizon)
        .groupBy("periods_back", "customer_id")
        .agg(
            F.min(when(in_history, age)).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(in_history).alias("orders"),
            count_if(in_history & (age <= HORIZON_DAYS)).alias("last_quarter"),
            count_if(in_history & (age <= 365)).alias("last_year"),
            money_or_zero(F.sum(when(in_history, col("total_amount")))).alias("spend"),
            count_if(in_horizon).alias("future_orders"),
            money_or_zero(F.sum(when(in_horizon, col("total_amount")))).alias(
                "future_spend"
            ),
        )
        .filter(col("orders") > 0)
    )
    prior = records_to_df(
        snapshots.sparkSession,
        _PRIOR_EXAMPLES,
        ", ".join(f"{name} int" for name in _PRIOR_EXAMPLES[0]),
    )
    is_current = col("periods_back") == 0
    training = snapshots.filter(~is_current).unionByName(
        prior, allowMissingColumns=True
    )
    return BuyerExamples(
        _with_features(training), _with_features(snapshots.filter(is_current))
    )


def _with_features(buyers: DataFrame) -> DataFrame:
    """Add ``features`` and ``log_pace``, the log of the buyer's historical order rate per horizon.

    No feature grows with the order count, so a high-volume account such as the walk-in customer
    looks like any other regular customer and cannot distort the fit.
    """
    recency = col("recency")
    tenure = col("tenure")
    order_count = col("orders")
    orders_per_day = order_count / (tenure + HORIZON_DAYS)
    missed_orders = least((recency - 1) * orders_per_day, lit(20.0))
    features = array(
        log1p(recency),
        log1p(tenure),
        recency / tenure,
        1 / order_count,
        1 / sqrt(order_count),
        col("last_quarter") / order_count,
        col("last_year") / order_count,
        log1p(missed_orders),
    )
    return buyers.withColumns(
        {
            "features": array_to_vector(features),
            "log_pace": log(orders_per_day * HORIZON_DAYS),
        }
    )
