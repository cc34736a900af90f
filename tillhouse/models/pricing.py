"""Estimate price elasticity of demand and recommend prices.

Demand is modelled as quantity = level * price ** elasticity. Each product has its own level (a
fixed effect), so estimates use only within-product price variation, not differences across products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    when,
    zeroifnull,
)

from tillhouse.functions.numeric import first_match, float_ratio
from tillhouse.operators.joins import lookup
from tillhouse.plans.orders import is_fulfilled

# Prior standard deviation of a product's elasticity around its category's.
ELASTICITY_SPREAD = 0.5
# The fitted curve extrapolates poorly to prices far from those observed.
MAX_PRICE_CHANGE = 0.2


def product_demand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each silver product with centred regression sums for x = ln price, y = ln quantity.

    ``sxx``, ``sxy`` and ``syy`` cover fulfilled order lines and are null unless the product sold
    at two or more prices. Single-pass partial aggregation keeps bestsellers from causing skew.
    """
    x, y = log("unit_price"), log("quantity")
    quantity_varies = F.min("quantity") < F.max("quantity")
    moments = (
        sales.filter(is_fulfilled())
        .groupBy("product_id")
        .agg(
            (F.min("unit_price") < F.max("unit_price")).alias("price_varies"),
            count("*").alias("line_count"),
            regr_sxx(y, x).alias("sxx"),
            when(quantity_varies, regr_sxy(y, x)).otherwise(0.0).alias("sxy"),
            when(quantity_varies, regr_syy(y, x)).otherwise(0.0).alias("syy"),
        )
        .filter("price_varies")
        .drop("price_varies")
    )
    product_details = products.select(
        "product_id", "product_name", "category", "unit_price", "cost_price"
    )
    return product_details.join(moments, "product_id", "left")


def category_elasticity(demand: DataFrame) -> DataFrame:
    """Compute each category's least-squares elasticity and fit statistics from ``product_demand``."""
    sxx = F.sum("sxx")
    sxy = F.sum("sxy")
    syy = F.sum("syy")
    degrees_of_freedom = greatest(F.sum("line_count") - count("*") - 1, lit(1))
    return (
        demand.filter(col("sxx").isNotNull())
        .groupBy("category")
        .agg(
            count("*").alias("product_count"),
            F.sum("line_count").alias("line_count"),
            float_ratio(sxy, sxx).alias("elasticity"),
            float_ratio(sxy * sxy, sxx * syy).alias("r_squared"),
            (F.abs(syy - float_ratio(sxy * sxy, sxx)) / degrees_of_freedom).alias(
                "residual_variance"
            ),
        )
    )


def recommend_prices(
    demand: DataFrame, max_change: float = MAX_PRICE_CHANGE
) -> DataFrame:
    """Recommend each product's most profitable price within ``max_change`` of its list price.

    Each product's elasticity is shrunk towards its category's, more so when it has little data.
    Profit peaks at cost * e / (e + 1) if the elasticity e is below -1, and otherwise rises with
    the price. A product without a cost, or whose category has no demand curve, keeps its price.
    ``profit_change_per_unit`` is the expected profit change per unit sold at the list price.
    """
    category_priors = category_elasticity(demand).select(
        "category",
        col("elasticity").alias("prior"),
        (col("residual_variance") / ELASTICITY_SPREAD**2).alias("prior_weight"),
    )
    prior = col("prior")
    weight = col("prior_weight")
    posterior = coalesce(
        float_ratio(col("sxy") + prior * weight, col("sxx") + weight), prior
    )

    price = col("unit_price")
    cost = col("cost_price")
    elasticity = col("elasticity")
    min_price = price * (1 - max_change)
    max_price = price * (1 + max_change)
    optimal_price = when(elasticity < -1, cost * elasticity / (elasticity + 1))
    basis = (
        when(cost.isNull() | (cost <= 0), "no cost")
        .when(elasticity.isNull(), "no demand curve")
        .when(optimal_price < min_price, "lower limit")
        .when(optimal_price <= max_price, "optimum")
        .otherwise("upper limit")
    )
    price_by_basis = {
        "lower limit": min_price,
        "optimum": optimal_price,
        "upper limit": max_price,
    }
    proposed_price = first_match(
        ((col("basis") == name, p) for name, p in price_by_basis.items()), price
    )

    recommended = col("recommended_price")
    demand_factor = F.pow(float_ratio(recommended, price), zeroifnull(elasticity))
    profit_change = when(
        cost > 0, (recommended - cost) * demand_factor - (price - cost)
    ).otherwise(0.0)
    return (
        lookup(demand, category_priors, "category")
        # Clamp positive elasticity to zero: it is treated as noise, not a reason to charge more.
        .withColumn("elasticity", when(posterior > 0, 0.0).otherwise(posterior))
        .withColumn("basis", basis)
        .withColumn("recommended_price", proposed_price.cast("decimal(12,2)"))
        .select(
            "product_id",
            "product_name",
            "category",
            price.alias("list_price"),
            cost,
            elasticity,
            recommended,
            "basis",
            (100 * (demand_factor - 1)).alias("demand_change_pct"),
            profit_change.alias("profit_change_per_unit"),
        )
    )
