"""Tests for streaming jobs: late-arriving data, restarts and failures between writes in a batch."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.frames import Rows, values
from tests.support.outages import failing_once
from tests.support.shop import (
    change_body,
    customer,
    line,
    order,
    product,
    raw,
    silver,
    write_parquet,
)
from tillhouse.catalog import LakeCatalog
from tillhouse.jobs.run import Run
from tillhouse.quality.rules import RULES_TABLE, Rule, to_rule_table
from tillhouse.sources.change_feed import MESSAGE_SCHEMA
from tillhouse.sources.tables import ORDER_LINES, ORDERS, SOURCES
from tillhouse.storage.table import Table
from tillhouse.streaming.ingest import ingest_files
from tillhouse.streaming.landing import STREAM_JOBS, LandingZone
from tillhouse.streaming.quality import get_extract_results_table
from tillhouse.streaming.replay import Archive, replay


@pytest.fixture
def deliver(run, tmp_path) -> Callable[..., None]:
    """Return a helper that lands one file per source and runs a job on all available data."""

    def land_and_process(job_name: str, **rows_by_source: Rows) -> None:
        for name, rows in rows_by_source.items():
            schema = SOURCES[name].schema if name in SOURCES else MESSAGE_SCHEMA
            write_parquet(tmp_path / name / f"{uuid.uuid4().hex}.parquet", schema, rows)
        STREAM_JOBS[job_name](
            run, LandingZone(run.spark, str(tmp_path))
        ).awaitTermination()

    return land_and_process


def message(key: int, order_id: int, body: str | None) -> tuple:
    return key, order_id, "2025-07-04", body


def test_batch_retry_is_idempotent(lake, deliver):
    ingest = partial(deliver, "bronze_sales_order_lines")
    with failing_once(Run, "log_metric"), pytest.raises(StreamingQueryException):
        ingest(sales_order_lines=[line(1), line(1)])
    ingest(sales_order_lines=[line(1)])
    ingest()
    assert values(lake.table("bronze", "sales_order_lines").read(), "_batch_id") == [
        0,
        0,
        1,
    ]


def test_messages_are_written_exactly_once_after_failure_between_commits(lake, deliver):
    messages = [
        message(1, 1, change_body()),
        message(2, 1, "{cut off"),
        message(3, 1, None),
    ]
    with failing_once(Table, "commit", call=2), pytest.raises(StreamingQueryException):
        deliver("order_changes", order_change_feed=messages)
    deliver("order_changes")
    assert values(lake.table("bronze", "order_changes").read(), "message_id") == [1]
    assert values(
        lake.table("bronze", "order_changes_quarantine").read(), "verdict", "body"
    ) == [
        ("malformed", "{cut off"),
        ("tombstone", None),
    ]


def test_late_arriving_order_does_not_overwrite_newer_version(lake, deliver):
    upsert = partial(deliver, "silver_sales_orders")
    upsert(sales_orders=[order(1, "2025-03-01"), order(2, "2025-01-01")])
    late_fields = {"status": " pending", "landed_at": "2025-04-01"}
    upsert(sales_orders=[order(key, "2025-02-01", **late_fields) for key in (1, 2)])
    orders_df = lake.table("silver", "sales_orders").read()
    assert values(orders_df, "order_id", "status") == [(1, "Delivered"), (2, "Pending")]


def test_only_newer_cdc_message_restores_deleted_order(run, lake, deliver):
    run.publish("silver", "sales_orders", silver("sales_orders", map(order, (1, 2, 3))))
    deletes = [message(key, key, change_body("d", 5)) for key in (1, 2, 9)]
    deliver("silver_order_changes", order_change_feed=deletes)
    stale_changes = [
        message(11, 1, change_body("u", 4)),
        message(19, 9, change_body("c", 4)),
    ]
    newer_changes = [
        message(12, 2, change_body("c", 6, status="lost")),
        message(13, 2, change_body("c", 6)),
    ]
    deliver("silver_order_changes", order_change_feed=stale_changes + newer_changes)
    deliver(
        "silver_sales_orders",
        sales_orders=[order(key, "2025-08-01") for key in (1, 2, 3)],
    )
    assert values(
        LakeCatalog(lake).silver("sales_orders"), "order_id", "order_month"
    ) == [
        (2, 7),
        (3, 8),
    ]


def test_batches_clean_up_temp_directories(deliver, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "tillhouse.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    for key in (1, 2, 3):
        deliver("customer_history", customers=[customer(key)])
        deliver("daily_store_kpis", sales_orders=[order(key)])
    assert list((tmp_path / "shared").iterdir()) == []


def test_late_customer_rows_split_and_merge_scd2_versions(lake, deliver):
    def read_versions() -> list:
        history_df = lake.table("silver", "customer_history").read()
        return values(
            history_df, "customer_id", "scd_version", "city", "effective_end_date"
        )

    unchanged_row = (2, 1, "Volos", None)
    run_job = partial(deliver, "customer_history")
    run_job(
        customers=[customer(1, "2025-01-01"), customer(1, "2025-03-01"), customer(2)]
    )
    run_job(customers=[customer(1, "2025-02-01", city="Patra", landed_at="2025-04-01")])
    assert read_versions() == [
        (1, 1, "Volos", "2025-02-01"),
        (1, 2, "Patra", "2025-03-01"),
        (1, 3, "Volos", None),
        unchanged_row,
    ]
    run_job(customers=[customer(1, "2025-02-01", landed_at="2025-05-01")])
    assert read_versions() == [(1, 1, "Volos", None), unchanged_row]


def test_live_fact_handles_late_arriving_orders_and_updates(run, lake, deliver):
    run.publish("silver", "products", silver("products", [product(1)]))
    run_job = partial(deliver, "live_fact_sales")
    run_job(
        sales_order_lines=[line(1), line(2), line(3, order_id=2)],
        sales_orders=[order(1)],
    )
    with failing_once(Table, "commit", call=3), pytest.raises(StreamingQueryException):
        run_job(
            sales_order_lines=[line(2, "2025-02-01", quantity=0)],
            sales_orders=[order(1, "2025-02-01", status="returned"), order(2)],
        )
    run_job()
    fact_df = lake.table("gold", "live_fact_sales").read()
    assert values(fact_df, "line_id", "status", "gross_profit") == [
        (1, "Returned", "4.00"),
        (3, "Delivered", "4.00"),
    ]


def test_order_corrections_retract_kpi_contributions_after_failure(lake, deliver):
    run_job = partial(deliver, "daily_store_kpis")
    run_job(sales_orders=[order(key, f"2025-01-0{key}") for key in (1, 2, 3)])
    backdated_order = order(2, "2025-02-01", order_date="2025-01-01")
    with failing_once(Table, "commit", call=2), pytest.raises(StreamingQueryException):
        run_job(
            sales_orders=[backdated_order, order(3, "2025-02-01", status="Cancelled")]
        )
    run_job()
    kpis_df = lake.table("gold", "daily_store_kpis").read()
    assert values(kpis_df) == [("2025-01-01", 1, 2, 1, "20.00")]


def test_quality_rules_evaluate_full_extract_across_batches(run, lake, deliver):
    rules = [
        Rule(1, "once", "sales_orders", "order_number", "unique"),
        Rule(2, "fresh", "sales_orders", "order_date", "freshness"),
    ]
    run.publish("control", RULES_TABLE, to_rule_table(run.spark, rules))
    deliver("quality_sales_orders", sales_orders=[order(1)])
    deliver(
        "quality_sales_orders",
        sales_orders=[order(1), order(1, landed_at="2025-01-12")],
    )
    results_df = get_extract_results_table(lake, ORDERS).read()
    assert values(
        results_df, "landed_at", "rule_id", "total_records", "passed_records"
    ) == [
        ("2025-01-10", 1, 2, 1),
        ("2025-01-10", 2, 2, 2),
        ("2025-01-12", 1, 1, 1),
        ("2025-01-12", 2, 1, 0),
    ]


def test_query_stays_active_with_trigger_interval(run, lake, tmp_path):
    run = replace(
        run, settings=replace(run.settings, stream_interval="100 milliseconds")
    )
    (tmp_path / "sales_orders").mkdir()
    query = STREAM_JOBS["bronze_sales_orders"](
        run, LandingZone(run.spark, str(tmp_path))
    )
    try:
        for key in (1, 2):
            raw("sales_orders", [order(key)]).write.parquet(
                f"{tmp_path}/sales_orders/{key}"
            )
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(lake.table("bronze", "sales_orders").read(), "order_id") == [1, 2]


def test_source_without_rules_produces_no_quality_results(lake, deliver):
    deliver("quality_sales_orders", sales_orders=[order(1)])
    assert get_extract_results_table(lake, ORDERS).read().isEmpty()


@pytest.mark.parametrize("days", [(), (5,), (1, 2, 2, 30)])
def test_backfill_ingests_each_archived_row_exactly_once(run, lake, days):
    lines_df = raw(
        "sales_order_lines", [line(day, f"2025-01-{day:02d}") for day in days]
    )
    replay(
        partial(ingest_files, run, ORDER_LINES), Archive(lines_df, ORDER_LINES.schema)
    )
    assert values(lake.table("bronze", "sales_order_lines").read(), "line_id") == list(
        days
    )


def test_live_job_resumes_after_backfill_and_ingests_file_with_old_mtime(
    run, deliver, tmp_path
):
    archive = Archive(raw("sales_order_lines", [line(1)]), ORDER_LINES.schema)
    replay(partial(ingest_files, run, ORDER_LINES), archive)
    restored_path = tmp_path / "sales_order_lines/restored.parquet"
    write_parquet(restored_path, ORDER_LINES.schema, [line(2)])
    os.utime(restored_path, (1e9, 1e9))
    deliver("bronze_sales_order_lines", sales_order_lines=[line(3)])
    assert values(run.lake.table("bronze", "sales_order_lines").read(), "line_id") == [
        1,
        2,
        3,
    ]
