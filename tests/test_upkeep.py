"""Tests for incremental refresh and retention enforcement between full loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql.functions import lit

from tests.support.frames import create_df, values
from tests.support.shop import change_body, extracts, line, order
from tillhouse.catalog import ExtractCatalog
from tillhouse.jobs.gold import FACT, build_table, refresh_fact
from tillhouse.jobs.load import run_load
from tillhouse.jobs.logs import import_logs, run_log_maintenance
from tillhouse.queries.monitoring import audit_log_retention, latest_runs
from tillhouse.sources.change_feed import MESSAGE_SCHEMA
from tillhouse.storage import files
from tillhouse.streaming.orders import merge_change_feed
from tillhouse.streaming.replay import Archive, replay

YESTERDAY = datetime(2025, 6, 30)
LAST_NIGHT = "2025-06-30 22:00:00"


def test_incremental_refresh_matches_rebuild_and_skips_unaffected_partitions(
    run, tmp_path
):
    source = extracts(
        tmp_path,
        sales_orders=[
            *(order(month, f"2025-0{month}-15") for month in (1, 2, 3, 4)),
            order(2, LAST_NIGHT, order_date="2025-05-15"),
            order(6, LAST_NIGHT),
        ],
        sales_order_lines=[
            *(line(key, order_id=key) for key in (1, 2, 3, 4, 6)),
            line(7, order_id=4),
            line(3, LAST_NIGHT, order_id=3, quantity=0),
            line(4, LAST_NIGHT, order_id=6),
        ],
    )
    before_df = build_table(run, ExtractCatalog(source.as_it_was(YESTERDAY)), FACT)
    for _ in range(2):
        refresh_fact(run, ExtractCatalog(source), since=YESTERDAY)

    after_df = run.lake.table("gold", FACT).read()
    assert values(after_df, "line_id", "order_month") == [
        (1, 1),
        (2, 5),
        (4, 6),
        (6, 6),
        (7, 4),
    ]
    assert values(after_df) == values(ExtractCatalog(source).gold(FACT))
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "/order_month=1/" in unchanged_file


def test_refresh_does_not_restore_orders_deleted_by_cdc(run, tmp_path):
    source = extracts(tmp_path, sales_order_lines=[line(1, LAST_NIGHT)])
    messages_df = create_df(MESSAGE_SCHEMA, [(1, 1, LAST_NIGHT, change_body("d"))])
    archive = Archive(messages_df, MESSAGE_SCHEMA, "enqueued_at")
    replay(partial(merge_change_feed, run), archive, deliveries=1)
    build_table(run, ExtractCatalog(source), FACT)
    refresh_fact(run, ExtractCatalog(source), since=YESTERDAY)
    assert values(run.lake.table("gold", FACT).read()) == []


def test_retention_keeps_rows_at_cutoff_or_with_null_timestamp(run):
    rows = [(1, "2025-06-20 23:59:59.999999"), (2, "2025-06-21"), (3, None)]
    logs = {
        "error_log": create_df("error_id bigint, occurred_at timestamp_ntz", rows),
        "data_quality_log": create_df("log_id bigint, run_at timestamp_ntz", rows),
    }
    for _ in range(2):
        import_logs(run.lake, logs)
        run_log_maintenance(run, days=10)
        for name, log_df in logs.items():
            assert values(run.lake.control(name), *log_df.columns) == rows[1:]


def test_lake_retention_deletes_expired_rows_and_compacts_files(run, tmp_path):
    run_load(replace(run, at=datetime(2025, 2, 1)), extracts(tmp_path))
    assert len(run.lake.control("execution_log").inputFiles()) == 40
    report_df = audit_log_retention(run.spark, run.lake.root)
    assert dict(values(report_df, "table_name", "rows_removed"))["execution_log"] == 20
    assert values(latest_runs(run.spark, run.lake.root), "job_name") == ["log_upkeep"]
    assert len(run.lake.control("execution_log").inputFiles()) <= 2
    watermarks_df = run.lake.control("load_watermarks")
    assert (watermarks_df.count(), len(watermarks_df.inputFiles())) == (5, 1)


def test_journal_entry_is_not_lost_during_concurrent_compaction(lake, monkeypatch):
    journal = lake.journal("error_log")
    original_publish = files.publish_text
    journal.add({"error_id": 1})

    def compact_then_publish(*args) -> None:
        monkeypatch.undo()
        journal.fold(lit(True), "occurred_at")
        original_publish(*args)

    monkeypatch.setattr(files, "publish_text", compact_then_publish)
    journal.add({"error_id": 2})
    assert values(journal.read(), "error_id") == [1, 2]
