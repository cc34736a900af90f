"""Tests that once a lake masks a PII column, no job writes it in plaintext to silver or downstream."""

from __future__ import annotations

import hashlib
from dataclasses import replace

import pytest

from tests.support.frames import values
from tests.support.shop import Row, customer, extracts, raw, write_parquet
from tillhouse.cli import main
from tillhouse.jobs.bronze import append_extract
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import load_from_bronze, load_table
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.queries.history import scd2_change_log, scd2_history_backfill
from tillhouse.queries.silver import customers_pii_masking
from tillhouse.sources.tables import CUSTOMERS


def hashed_email(key: int) -> str:
    return hashlib.sha256(customer(key)["email"].encode()).hexdigest()


def with_masked_columns(run: Run, *columns: str) -> Run:
    return replace(run, settings=replace(run.settings, masked_columns=columns))


def load(run: Run, rows: list[Row], *masked_columns: str, full: bool = False) -> None:
    run = with_masked_columns(run, *masked_columns)
    incoming_df = raw("customers", rows)
    load_table(
        run, SILVER_TABLES["customers"], incoming_df, None if full else incoming_df
    )


@pytest.mark.parametrize("full", [True, False])
@pytest.mark.parametrize("asked_in", [1, 2])
def test_masking_enabled_in_one_load_applies_to_all_loads(run, asked_in, full):
    for day in (1, 2, 3):
        rows = [customer(key, f"2025-01-0{day}") for key in range(1, day + 1)]
        load(run, rows, *(["email"] if day == asked_in else []), full=full)
    history_df = run.lake.table("silver", "customers").read()
    assert values(history_df, "customer_id", "scd_version", "email") == [
        (key, 1, hashed_email(key)) for key in (1, 2, 3)
    ]


def test_masking_applies_when_load_has_no_new_customers(run):
    append_extract(run, CUSTOMERS, raw("customers", [customer(1)]), "shop")
    for load_run in (
        run,
        with_masked_columns(run, "email"),
        with_masked_columns(run, "email"),
    ):
        load_from_bronze(load_run, SILVER_TABLES["customers"])
    assert values(run.lake.table("silver", "customers").read(), "email") == [
        hashed_email(1)
    ]


@pytest.mark.parametrize("asked_by", ["load", "stream"])
def test_batch_and_streaming_jobs_share_masking_policy(run, tmp_path, asked_by):
    stream_args = ["stream", run.lake.root, "customer_history", str(tmp_path / "new")]
    if asked_by == "load":
        load(run, [customer(1)], "email")
    for key, options in (
        (1, ["--mask", "email"] if asked_by == "stream" else []),
        (2, []),
    ):
        write_parquet(
            tmp_path / f"new/customers/{key}.parquet", CUSTOMERS.schema, [customer(key)]
        )
        assert main([*stream_args, *options]) == 0
    history_df = run.lake.table("silver", "customer_history").read()
    assert values(history_df, "customer_id", "email") == [
        (key, hashed_email(key)) for key in (1, 2)
    ]
    load(run, [customer(1)])
    assert values(run.lake.table("silver", "customers").read(), "email") == [
        hashed_email(1)
    ]


def test_queries_writing_to_masked_lake_hash_exactly_once(spark, run, tmp_path):
    load(run, [customer(1)], "email")
    source_path = extracts(tmp_path / "extracts").path
    lake_root = run.lake.root
    expected = [hashed_email(1)]
    assert (
        values(scd2_history_backfill(spark, source_path, output=lake_root), "email")
        == expected
    )
    assert (
        values(scd2_change_log(spark, source_path, output=lake_root), "new_email")
        == expected
    )
    assert (
        values(customers_pii_masking(spark, lake_root, output=lake_root), "email")
        == expected
    )
