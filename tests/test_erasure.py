"""Tests for applying erasure requests during loads and to the audit copy of customer history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from tests.support.frames import values
from tests.support.shop import Row, customer, extracts, raw
from tillhouse.catalog import GOLD_TABLES, LakeCatalog
from tillhouse.jobs.erasure import erase_customers
from tillhouse.jobs.load import run_load
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import load_table
from tillhouse.plans.silver import SILVER_TABLES

VERSION_COLUMNS = ("customer_id", "scd_version", "effective_end_date", "is_current")


def with_run_month(run: Run, month: int, **settings: bool) -> Run:
    return replace(
        run, at=datetime(2025, month, 1), settings=replace(run.settings, **settings)
    )


def test_erasure_keeps_all_audit_versions_and_is_idempotent(run):
    deactivated_versions = [
        customer(1, phone="555"),
        customer(1, "2025-02-01", city="Patra", is_active=False),
    ]
    raw_df = raw("customers", [*deactivated_versions, customer(2)])
    history_df = erase_customers(run, raw_df)
    assert values(history_df, *VERSION_COLUMNS, "is_erased") == [
        (1, 1, "2025-02-01", False, True),
        (1, 2, "2025-07-01", False, True),
        (2, 1, None, True, False),
    ]
    contact_hashes = filter(
        None, values(history_df, "email") + values(history_df, "phone")
    )
    assert [len(digest) for digest in contact_hashes] == [64] * 4
    next_day_run = replace(run, at=run.at + timedelta(days=1))
    assert values(erase_customers(next_day_run, raw_df)) == values(history_df)


def test_erased_customer_gets_next_scd_version_on_reactivation(run):
    def load_customers(month: int, *rows: Row) -> None:
        batch_df = raw("customers", rows)
        load_table(
            with_run_month(run, month, erasure=month == 1),
            SILVER_TABLES["customers"],
            batch_df,
        )

    load_customers(1, customer(1), customer(2, is_active=False))
    load_customers(2, customer(1, is_active=False, city="Patra"))
    load_customers(3, customer(1, is_active=False), customer(2))
    load_customers(4, customer(1))
    load_customers(5, customer(1, city="Patra"))
    assert values(LakeCatalog(run.lake).silver("customers"), *VERSION_COLUMNS) == [
        (1, 1, "2025-02-01", False),
        (1, 2, "2025-05-01", False),
        (1, 3, None, True),
        (2, 1, None, True),
    ]


def test_enabling_erasure_applies_earlier_requests_to_silver_and_gold(run, tmp_path):
    source = extracts(
        tmp_path, customers=[customer(1, phone="555", is_active=False), customer(2)]
    )
    run_load(with_run_month(run, 2), source, skip_quality=True)
    run_load(
        with_run_month(run, 3, erasure=True, incremental_facts=True),
        source,
        skip_quality=True,
    )

    catalog = LakeCatalog(run.lake)
    history_df = catalog.silver("customers")
    dimension_df = catalog.gold("dim_customer")
    assert values(history_df, *VERSION_COLUMNS) == [
        (1, 1, "2025-03-01", False),
        (2, 1, None, True),
    ]
    contact_hashes = (
        values(history_df, "email")
        + values(history_df, "phone")
        + values(dimension_df, "email")
    )
    assert [len(digest) for digest in contact_hashes if digest] == [64] * 4
    assert values(dimension_df, "customer_id") == [2]
    assert {"full_name", "first_name", "last_name", "date_of_birth"}.isdisjoint(
        dimension_df.columns
    )
    assert values(catalog.gold("fact_sales")) == values(
        GOLD_TABLES["fact_sales"](catalog)
    )
