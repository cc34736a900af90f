"""Tests for incrementally updating the fact table from silver changes."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame

from tests.support.frames import values
from tests.support.outages import failing_once
from tests.support.shop import Row, customer, line, order, product, raw
from tillhouse.catalog import GOLD_TABLES, LakeCatalog
from tillhouse.jobs.gold import FACT, build_fact
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import load_table
from tillhouse.plans.facts import MONTH
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.storage.compaction import compact
from tillhouse.storage.table import Table

LATER = "2025-06-30"


def deliver(run: Run, **tables: list[Row]) -> None:
    for name, rows in tables.items():
        incoming_df = raw(SILVER_TABLES[name].source.name, rows)
        load_table(run, SILVER_TABLES[name], incoming_df, incoming_df)


def read_stored_fact(run: Run) -> DataFrame:
    build_fact(run, LakeCatalog(run.lake))
    return run.lake.table("gold", FACT).read()


def rebuild_fact(run: Run) -> DataFrame:
    return GOLD_TABLES[FACT](LakeCatalog(run.lake))


@pytest.fixture
def run(run: Run) -> Run:
    """Return an incremental run on a lake with one sale per month and one orphan order line."""
    settings = replace(run.settings, incremental_facts=True)
    run = replace(run, settings=settings)
    deliver(
        run,
        customers=[customer(1)],
        products=[product(1)],
        sales_orders=[order(month, f"2025-0{month}-15") for month in (1, 2, 3, 4)],
        order_lines=[line(key, order_id=key) for key in (1, 2, 3, 4, 6)],
    )
    read_stored_fact(run)
    return run


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_update_applies_all_pending_loads_and_skips_unaffected_partitions(
    run, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", broadcast_keys)
    before_df = run.lake.table("gold", FACT).read()
    deliver(
        run, sales_orders=[order(2, LATER, order_date="2025-05-15"), order(6, LATER)]
    )
    with failing_once(Table, "commit"), pytest.raises(OSError):
        read_stored_fact(run)
    corrected_lines = [line(key, LATER, order_id=key, quantity=5) for key in (2, 3)]
    deliver(run, order_lines=[*corrected_lines, line(4, LATER, order_id=99)])

    after_df = read_stored_fact(run)
    assert values(after_df, "line_id", "order_month") == [
        (1, 1),
        (2, 5),
        (3, 3),
        (6, 6),
    ]
    assert values(after_df) == values(rebuild_fact(run))
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "/order_month=1/" in unchanged_file
    assert set(read_stored_fact(run).inputFiles()) == set(after_df.inputFiles())


def test_email_and_cost_changes_propagate_to_existing_facts_after_compaction(run):
    deliver(run, order_lines=[line(7)])
    read_stored_fact(run)
    assert compact(run.lake.table("gold", FACT), ["order_date"]) == 2

    deliver(run, products=[product(1, LATER, cost_price="9.00")])
    assert set(values(read_stored_fact(run), "gross_profit")) == {"1.00"}
    deliver(run, customers=[customer(1, LATER, email="new@example.test")])
    assert values(read_stored_fact(run)) == values(rebuild_fact(run))
    dim_customer_df = GOLD_TABLES["dim_customer"](LakeCatalog(run.lake))
    assert set(values(read_stored_fact(run), "customer_sk")) == set(
        values(dim_customer_df, "customer_sk")
    )


def test_changes_to_unused_dimension_columns_rewrite_no_files(run):
    files_before = run.lake.table("gold", FACT).read().inputFiles()
    renamed_product = product(1, LATER, product_name="Urn")
    moved_customer = customer(1, LATER, city="Patra")
    deliver(run, products=[renamed_product], customers=[moved_customer])
    assert set(read_stored_fact(run).inputFiles()) == set(files_before)


def test_externally_written_fact_table_is_rebuilt(run):
    run.publish("gold", FACT, rebuild_fact(run).filter("line_id = 1"), MONTH)
    assert values(read_stored_fact(run)) == values(rebuild_fact(run))
