"""Tests for the gold tables and their reports, using hand-calculated expected values."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.frames import values
from tests.support.shop import customer, line, order, product, silver, store
from tillhouse.plans import audits, cohorts, dimensions, facts, kpis, sales, segments
from tillhouse.settings import DEFAULT_AS_OF


@pytest.fixture(scope="module")
def orders() -> DataFrame:
    return silver(
        "sales_orders",
        [
            order(
                1, "2025-04-30 23:59:59", total_amount="100.00", shipping_cost="5.00"
            ),
            order(
                2,
                "2025-04-02",
                customer_id=2,
                total_amount="50.00",
                status="processing",
            ),
            order(
                3,
                "2025-04-03",
                customer_id=3,
                total_amount="999.00",
                status="Cancelled",
            ),
            order(4, "2025-06-01", total_amount="30.00", status="Shipped"),
            order(5, "2025-06-15", customer_id=3, total_amount=None),
        ],
    )


@pytest.fixture(scope="module")
def lines() -> DataFrame:
    return silver(
        "order_lines",
        [
            line(1, quantity=9, discount_amt="1.00"),
            line(2, product_id=404),
            line(3, order_id=3, quantity=2, discount_amt=None),
            line(4, order_id=4, unit_price="28.99"),
            line(5, order_id=404),
        ],
    )


@pytest.fixture(scope="module")
def fact(orders, lines) -> DataFrame:
    current_df = silver("customers", [customer(1)]).withColumn("is_current", lit(True))
    expired_df = current_df.withColumns(
        {"is_current": lit(False), "customer_sk": lit("expired")}
    )
    products_df = silver("products", [product(1)])
    return facts.fact_sales(
        lines, orders, current_df.unionByName(expired_df), products_df
    )


def test_fact_sales_drops_only_orphan_lines(fact):
    matched_sk, fallback_sk = (
        hashlib.sha256(key).hexdigest() for key in (b"1|buyer1@example.test", b"3")
    )
    columns = (
        "line_id",
        "customer_sk",
        "order_date_key",
        "line_amount",
        "gross_profit",
    )
    assert values(fact, *columns) == [
        (1, matched_sk, 20250430, "89.00", "35.00"),
        (2, matched_sk, 20250430, "10.00", "10.00"),
        (3, fallback_sk, 20250403, None, None),
        (4, matched_sk, 20250601, "28.99", "22.99"),
    ]


def test_shipping_is_counted_once_per_order(fact):
    report_df = sales.by_store_quarter(fact, silver("stores", [store(1)]))
    assert values(
        report_df, "fiscal_period", "order_count", "revenue", "shipping_total"
    ) == [("FY2025Q2", 2, "127.99", "5.00")]


def test_daily_calendar_has_no_gaps(spark, fact):
    dim_date_df = dimensions.dim_date(
        spark, DEFAULT_AS_OF, date(2025, 1, 1), date(2025, 12, 31)
    )
    daily_df = sales.daily_calendar(
        fact.withColumn("store_type", lit("Online")), dim_date_df
    )
    actual = values(daily_df, "calendar_date", "is_holiday", "revenue")
    assert len(actual) == 33
    assert actual[:2] == [("2025-04-30", False, "99.00"), ("2025-05-01", True, "0.00")]


def test_revenue_uses_booked_orders_and_basket_metrics_use_all_orders(orders, lines):
    all_time_metrics = ("50.00", 130.0, 130.0)
    assert values(kpis.monthly_kpis(orders, lines)) == [
        (2025, 4, "2025-04", 2, "150.00", 2, 75.0, 6.0, 1.5, *all_time_metrics),
        (2025, 6, "2025-06", 2, "30.00", 2, 30.0, 1.0, 1.0, *all_time_metrics),
    ]


def test_headline_kpis_returns_one_row_for_empty_input():
    assert values(
        kpis.headline_kpis(kpis.latest_month_kpis(silver("sales_orders", [])))
    ) == [(None,) * 5]


def test_total_mismatch_tolerance_is_inclusive(orders, lines):
    assert values(
        audits.find_total_mismatches(orders, lines), "order_id", "difference"
    ) == [(4, "1.01")]


def test_cohort_retention_in_long_matrix_and_pivot_formats(orders):
    retention_df = cohorts.cohort_analysis(orders)
    assert values(
        retention_df, "cohort_label", cohorts.PERIOD, "cohort_size", "retention_rate"
    ) == [
        ("2025-04", 0, 2, "100.00"),
        ("2025-04", 2, 2, "50.00"),
        ("2025-06", 0, 1, "100.00"),
    ]
    assert values(
        cohorts.cohort_matrix(retention_df), "cohort_label", cohorts.PERIOD, "band"
    ) == [
        ("2025-04", 0, "80+"),
        ("2025-04", 2, "40-59"),
        ("2025-06", 0, "80+"),
        ("2025-06", 2, "none"),
    ]
    assert values(cohorts.cohort_pivot(retention_df)) == [
        ("2025-04", 2, "100.00", None, "50.00"),
        ("2025-06", 1, "100.00", None, None),
    ]


def test_rfm_segments_at_score_boundaries():
    cases = (
        ("2025-06-01", 5, "400.00", 444, "Champions"),
        ("2025-05-02", 4, "250.00", 333, "Champions"),
        ("2025-05-02", 3, "333.33", 332, "Loyal Customers"),
        ("2025-05-31", 1, None, 311, "Promising"),
        ("2025-05-01", 2, "150.00", 222, "At Risk"),
        ("2025-04-02", 1, "5000.00", 214, "Need Attention"),
        ("2025-04-01", 5, "5000.00", 144, "Need Attention"),
    )
    rows = [
        order(
            10 * customer_id + i,
            order_date,
            customer_id=customer_id,
            total_amount=total,
        )
        for customer_id, (order_date, order_count, total, _, _) in enumerate(cases)
        for i in range(order_count)
    ]
    segments_df = segments.customer_segments(
        silver("sales_orders", rows), DEFAULT_AS_OF
    )
    assert values(segments_df, "customer_id", "rfm_score", "segment") == [
        (customer_id, *case[3:]) for customer_id, case in enumerate(cases)
    ]


def test_rfm_thresholds_are_configurable(orders):
    thresholds = segments.RfmThresholds(frequency=(2, 1, 1), monetary=(100, 50, 10))
    segments_df = segments.customer_segments(orders, DEFAULT_AS_OF, thresholds)
    assert values(segments_df, "customer_id", "rfm_score") == [(1, 444), (3, 431)]


@pytest.mark.parametrize("without_age", ["65+", "Unknown"])
def test_age_groups(without_age):
    birth_dates = (
        "2020-01-01",
        "2000-07-02",
        "2000-06-30",
        "1960-07-02",
        "1960-06-30",
        None,
    )
    df = silver(
        "customers",
        [customer(key, date_of_birth=dob) for key, dob in enumerate(birth_dates)],
    )
    dim_customer_df = dimensions.dim_customer(df, DEFAULT_AS_OF, without_age)
    assert values(dim_customer_df, "customer_id", "age_group") == list(
        enumerate(("18-24", "18-24", "25-34", "55-64", "65+", without_age))
    )


def test_margin_categories():
    costs = ("5.00", "7.00", "9.00", "9.01", None)
    df = silver(
        "products", [product(key, cost_price=cost) for key, cost in enumerate(costs)]
    )
    assert values(dimensions.dim_product(df), "product_id", "margin_category") == list(
        enumerate(("High Margin", "Mid Margin", "Low Margin", "Unknown", "Unknown"))
    )
