"""Verify that each query with a SQL equivalent matches its reference SQL."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.sql import SQL_DEFINITIONS, assert_same_rows, run_sql
from tillhouse.plans.dimensions import dim_date
from tillhouse.queries import all_queries, customers, gold, loads, streams
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.tables import SOURCES

QUERIES = all_queries()

# These reports use only bronze, silver and gold, so a lake and its extracts give the same results.
LAYER_REPORTS = (
    "cohort_matrix",
    "customer_lifetime_value",
    "daily_sales_calendar",
    "fk_orphans",
    "kpi_series",
    "price_elasticity",
    "profit_restatement",
    "revenue_reconciliation",
    "sales_by_category_month",
    "sales_by_customer_profile",
    "sales_by_segment_category",
    "sales_by_store_quarter",
    "sales_by_tier_at_order_time",
    "segment_distribution",
)
# The reference SQL reads all source rows, but an initial load reads only those changed after 1900.
INITIAL_LOAD_QUERIES = ("lake_full_run", "lake_change_feed_run")
CASES = [
    *(
        (data, name)
        for name in QUERIES
        if name in SQL_DEFINITIONS
        for data in ("sample", "awkward")
    ),
    *(("lake", name) for name in LAYER_REPORTS),
]


def read_initial_load(folder: Path) -> dict[str, pa.Table]:
    return {
        name: run_sql(f"FROM {name} WHERE {table.changed_at} > '1900-01-01'", folder)
        for name, table in SOURCES.items()
    }


@pytest.mark.computed_ahead
@pytest.mark.parametrize(("data", "name"), CASES)
def test_query_matches_reference_sql(computed_ahead, folders, data, name):
    sources = read_initial_load(folders[data]) if name in INITIAL_LOAD_QUERIES else {}
    expected = run_sql(SQL_DEFINITIONS[name], folders[data], **sources)
    result = computed_ahead.get(timeout=3600)[data, name]
    assert isinstance(result, pa.Table), result
    assert_same_rows(result, expected)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_monthly_kpis_match_sql_with_approximate_median(spark, folders, data):
    kpis = gold.gold_agg_monthly_kpis(spark, str(folders[data])).toArrow()
    expected = run_sql(SQL_DEFINITIONS["exact_monthly_kpis"], folders[data])
    assert_same_rows(kpis.drop_columns("median_customer_ltv"), expected)

    buyers = run_sql(SQL_DEFINITIONS["buyer_totals"], folders[data])
    totals = sorted(map(float, buyers["monetary"].drop_null().to_pylist()))
    candidates = [
        value
        for rank, value in enumerate(totals, 1)
        if abs(rank - len(totals) / 2) <= 1
    ]
    (median,) = kpis["median_customer_ltv"].unique().to_pylist()
    assert median in candidates


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_bronze_orders_preserve_source_values_and_add_load_metadata(
    spark, folders, data
):
    bronze_df = loads.bronze_orders_append(spark, str(folders[data]))
    expected = run_sql(SQL_DEFINITIONS["orders_of_two_loads"], folders[data])
    assert_same_rows(bronze_df.drop("_source_system", "_run_id").toArrow(), expected)

    first, second = (
        bronze_df.select("_extracted_at", "_run_id", "_source_system")
        .distinct()
        .collect()
    )
    assert first["_run_id"] != second["_run_id"]
    assert (
        first["_source_system"] == second["_source_system"] == "order_database_extracts"
    )


def test_streamed_bronze_lines_match_source(spark, folders):
    result = streams.stream_bronze_ingest(spark, str(folders["awkward"])).toArrow()
    source_sql = (
        "SELECT *, 'dbo.sales_order_lines' AS _source_table FROM sales_order_lines"
    )
    assert_same_rows(
        result.drop_columns("_batch_id"), run_sql(source_sql, folders["awkward"])
    )
    assert len(result["_batch_id"].drop_null().unique()) == 3


def test_retention_pivot_matches_cohort_table_rates(spark, folders):
    pivot = customers.cohort_retention_pivot(spark, str(folders["sample"]))
    rates = pivot.unpivot(
        ["cohort_label", "cohort_size"], None, "month", "retention_rate"
    ).dropna()
    expected_sql = f"""
        SELECT cohort_label, cohort_size, 'month_' || order_period_months AS month, retention_rate
        FROM ({SQL_DEFINITIONS["gold_cohort_analysis"]})"""
    assert_same_rows(rates.toArrow(), run_sql(expected_sql, folders["sample"]))


def test_date_dimension_matches_sql(spark, folders):
    expected = run_sql(SQL_DEFINITIONS["gold_dim_date"], folders["sample"])
    assert expected.num_rows == 4018
    assert_same_rows(dim_date(spark, DEFAULT_AS_OF).toArrow(), expected)
