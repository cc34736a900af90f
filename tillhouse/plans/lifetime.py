"""Customer lifetime value (LTV): each buyer's total spend on fulfilled orders to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from tillhouse.functions.numeric import percentage, rounded_mean
from tillhouse.operators.median import exact_median
from tillhouse.operators.scd2 import current_versions
from tillhouse.plans.dimensions import UNKNOWN
from tillhouse.plans.orders import buyers
from tillhouse.session import materialize

ALL_BUYERS = "ALL"
PERCENTILES = (10, 25, 50, 75, 90, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000


def repeat_rate() -> Column:
    """Return the percentage of buyers who ordered more than once."""
    return percentage(count_if(col("frequency") > 1), count("*"), 2)


def value_by_group(grouped_buyers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the repeat purchase rate and exact mean and median LTV, grouped by ``keys``."""
    buyer_stats = materialize(grouped_buyers.select(*keys, "frequency", "monetary"))
    totals = buyer_stats.groupBy(*keys).agg(
        count("*").alias("total_customers"),
        count_if(col("frequency") > 1).alias("repeat_customers"),
        repeat_rate().alias("repeat_purchase_rate"),
        rounded_mean("monetary", 28, 2).alias("avg_ltv"),
    )
    medians = exact_median(buyer_stats, keys, "monetary").withColumnRenamed(
        "median", "median_ltv"
    )
    return totals.join(medians, list(keys), "left")


def value_by_tier(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute LTV metrics per current loyalty tier (scope ``tier``) and overall (scope ``all``)."""
    tiers = current_versions(customers).select("customer_id", "loyalty_tier")
    tier = coalesce("loyalty_tier", lit(UNKNOWN))
    tier_by_scope = create_map(lit("tier"), tier, lit("all"), lit(ALL_BUYERS))
    grouped_buyers = (
        buyers(orders)
        .join(tiers, "customer_id", "left")
        .select(
            explode(tier_by_scope).alias("scope", "loyalty_tier"),
            "frequency",
            "monetary",
        )
    )
    return value_by_group(grouped_buyers, ["scope", "loyalty_tier"])


def value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate LTV percentiles per first-purchase year and overall in a single pass."""
    cohorts = array(year("first_order_date").cast("string"), lit(ALL_BUYERS))
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("monetary", fractions, QUANTILE_ACCURACY)
    ltv_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        buyers(orders)
        .filter(col("monetary").isNotNull())
        .select(explode(cohorts).alias("cohort"), "monetary")
        .groupBy("cohort")
        .agg(count("*").alias("customer_count"), estimates.alias("estimates"))
        .select(
            "cohort", "customer_count", explode(ltv_by_percentile).alias("pct", "ltv")
        )
        .select("cohort", "pct", "customer_count", "ltv")
    )
