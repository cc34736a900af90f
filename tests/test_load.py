"""Tests for the source-to-gold load: table contents, logging and error handling."""

from __future__ import annotations

import hashlib
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.support.frames import values
from tests.support.outages import failing_once
from tests.support.shop import customer, extracts, line, order, raw, write_parquet
from tillhouse.catalog import GOLD_TABLES, LakeCatalog
from tillhouse.jobs import load
from tillhouse.jobs.bronze import append_extract, run_bronze
from tillhouse.jobs.load import run_load
from tillhouse.jobs.quality import QualityGateError
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import load_from_bronze, replay_customer_loads
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.quality.rules import Rule
from tillhouse.settings import WatermarkBasis
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.sources.tables import ORDER_LINES, ORDERS
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import Table

JUNE = datetime(2025, 6, 1)
AUGUST = datetime(2025, 8, 1)
FAILING_RULE = Rule(
    1, "has_phone", "silver_customers", "phone", "not_null", severity="CRITICAL"
)


def with_settings(run: Run, **overrides) -> Run:
    return replace(run, settings=replace(run.settings, **overrides))


def read_table_values(run: Run, table: str, *columns: str) -> list:
    return values(run.lake.table(*table.split("/")).read(), *columns)


def read_log_values(run: Run, log_name: str, *columns: str) -> list:
    return values(run.lake.control(log_name), *columns)


class TestBronze:
    def test_appends_only_changes_strictly_after_watermark(self, run, tmp_path):
        rows = [order(1, "2025-05-01")]
        june_run = replace(run, at=JUNE)
        run_bronze(
            june_run,
            extracts(tmp_path / "june", sales_orders=rows),
            ["sales_orders", "typo"],
        )
        rows += [
            order(2, "2025-06-01"),
            order(3, "2025-06-01 00:00:00.000001", status=" new "),
        ]
        july_source = extracts(tmp_path / "july", sales_orders=rows)
        run_bronze(run, july_source, ["sales_orders"])

        assert read_table_values(
            run, "bronze/sales_orders", "order_id", "status", "_extracted_at"
        ) == [
            (1, "Delivered", "2025-06-01"),
            (3, " new ", "2025-07-01"),
        ]
        partition_dirs = Path(run.lake.root).glob("bronze/sales_orders/*/_year=2025/*")
        assert sorted(partition_dir.name for partition_dir in partition_dirs) == [
            "_month=6",
            "_month=7",
        ]

        run_bronze(replace(run, at=AUGUST), july_source, ["sales_orders"])
        assert read_log_values(
            run, "load_watermarks", "last_watermark", "rows_extracted", "status"
        ) == [("2025-08-01", 0, "SKIPPED")]

    def test_change_time_watermark_tolerates_lagging_source_clock(self, run, tmp_path):
        run = with_settings(run, watermark=WatermarkBasis.CHANGE)
        rows = [order(1, "2025-05-01")]
        run_bronze(
            run, extracts(tmp_path / "first", sales_orders=rows), ["sales_orders"]
        )
        rows += [order(2, "2025-05-01"), order(3, "2025-05-02")]
        run_bronze(
            run, extracts(tmp_path / "second", sales_orders=rows), ["sales_orders"]
        )
        assert read_table_values(run, "bronze/sales_orders", "order_id") == [1, 1, 2, 3]
        assert read_log_values(run, "load_watermarks", "last_watermark") == [
            "2025-05-02"
        ]

    def test_arrival_time_watermark_ingests_late_rows_exactly_once(self, run, tmp_path):
        run = with_settings(run, watermark=WatermarkBasis.ARRIVAL)
        batches = (
            [order(1, "1899-12-31", landed_at="2025-05-01 02:00:00.5")],
            [],
            [order(2, "2024-01-01", landed_at="2025-05-01 02:00:00.6")] * 2,
        )
        for batch_id, rows in enumerate(batches):
            write_parquet(
                tmp_path / f"sales_orders.parquet/{batch_id}.parquet",
                ORDERS.schema,
                rows,
            )
            run_bronze(run, ExtractFolder(run.spark, str(tmp_path)), ["sales_orders"])
        assert read_table_values(run, "bronze/sales_orders", "order_id") == [1, 2, 2]
        assert read_log_values(
            run, "load_watermarks", "last_watermark", "max_change_time"
        ) == [("2025-05-01 02:00:00.600000", "2024-01-01")]

    def test_null_change_time_raises_alert(self, run, tmp_path):
        source = extracts(
            tmp_path, sales_orders=[order(1), order(2, last_modified=None)]
        )
        run_bronze(run, source, ["sales_orders"])
        assert read_log_values(run, "execution_log", "rows_written", "rows_failed") == [
            (1, 1)
        ]
        assert read_log_values(run, "alerts", "subject") == [
            "Undated rows in sales_orders"
        ]


class TestSilver:
    def test_late_row_does_not_supersede_newer_stored_or_rejected_row(self, run):
        batches = (
            [
                line(1, "2025-03-01"),
                line(2, "2025-03-01", quantity=0),
                line(3, "2025-01-01"),
            ],
            [
                line(key, "2025-02-01", quantity=5, landed_at="2025-04-01")
                for key in (1, 2, 3)
            ],
            [],
        )
        for rows in batches:
            append_extract(run, ORDER_LINES, raw("sales_order_lines", rows), "shop")
            load_from_bronze(run, SILVER_TABLES["order_lines"])
        assert read_table_values(run, "silver/order_lines", "line_id", "quantity") == [
            (1, 1),
            (3, 5),
        ]
        assert run.lake.table("silver", "order_lines").version().number == 2

    def test_schema_evolution_handles_missing_and_added_columns(self, run):
        missing_column_df = raw("sales_orders", [order(1)]).drop("payment_method")
        added_column_df = raw("sales_orders", [order(2)]).selectExpr(
            "*", "'web' AS channel"
        )
        for df in (missing_column_df, added_column_df):
            append_extract(run, ORDERS, df, "shop")
            load_from_bronze(run, SILVER_TABLES["sales_orders"])
        assert read_table_values(
            run, "silver/sales_orders", "order_id", "payment_method", "channel"
        ) == [
            (1, None, None),
            (2, "Cash", "web"),
        ]

    def test_replay_resumes_from_first_incomplete_load(self, run):
        city_by_date = {
            "2025-01-01": "A",
            "2025-01-10": "Undone",
            "2025-01-20": "A",
            "2025-09-09": "B",
        }
        raw_df = raw(
            "customers",
            [customer(1, day, city=city) for day, city in city_by_date.items()],
        )
        load_times = [datetime(2025, month, 1) for month in (1, 2, 3)]
        with failing_once(Table, "commit", call=3), pytest.raises(OSError):
            replay_customer_loads(run, raw_df, load_times)
        replay_customer_loads(run, raw_df, load_times)
        assert read_table_values(
            run, "silver/customers", "scd_version", "city", "effective_start_date"
        ) == [
            (1, "A", "2025-01-01"),
            (2, "B", "2025-03-01"),
        ]
        assert read_log_values(run, "execution_log", "status") == [
            "FAILED",
            *["SUCCESS"] * 3,
        ]


class TestStages:
    def test_two_masked_loads_build_gold_despite_failed_quality_rule(
        self, run, tmp_path
    ):
        run = with_settings(run, masked_columns=("email", "phone"))
        source = extracts(
            tmp_path,
            customers=[customer(1), customer(1, "2025-06-15", city="Patra")],
            sales_order_lines=[line(1), line(2, "2025-06-15")],
        )
        run_load(replace(run, at=JUNE), source.as_it_was(JUNE), skip_quality=True)
        assert run_load(run, source, [FAILING_RULE]) == {
            "bronze": "SUCCESS",
            "silver": "SUCCESS",
            "quality": "FAILED",
            "gold": "SUCCESS",
            "gold_quality": "SUCCESS",
        }

        digest = hashlib.sha256(b"buyer1@example.test").hexdigest()
        assert read_table_values(run, "silver/customers", "scd_version", "email") == [
            (1, digest),
            (2, digest),
        ]
        assert read_table_values(run, "gold/dim_customer", "city", "email") == [
            ("Patra", digest)
        ]
        gold_counts = [LakeCatalog(run.lake).gold(name).count() for name in GOLD_TABLES]
        assert gold_counts == [4018, 1, 1, 1, 2, 1, 1, 1]
        assert read_log_values(run, "execution_log", "status") == ["SUCCESS"] * (
            18 + 20
        )
        logged_counts = read_log_values(
            run, "execution_log", "job_name", "rows_read", "rows_written"
        )
        assert [row[1:] for row in logged_counts if row[0] == "silver_order_lines"] == [
            (1, 1),
            (1, 1),
        ]
        assert [row[1:] for row in logged_counts if row[0] == "gold_fact_sales"] == [
            (1, 1),
            (2, 2),
        ]

    def test_failing_source_is_retried_with_exponential_backoff(
        self, run, tmp_path, monkeypatch
    ):
        delays = []
        monkeypatch.setattr(load, "time", SimpleNamespace(sleep=delays.append))
        run = with_settings(run, retry_delay=timedelta(seconds=30))
        source = extracts(tmp_path)
        write_parquet(tmp_path / "customers.parquet", "customer_id bigint", [(1,)])

        assert list(run_load(run, source).values()) == ["FAILED", *["SKIPPED"] * 3]
        assert delays == [30, 60, 120]
        assert read_log_values(
            run, "execution_log", "job_name", "attempt", "status"
        ) == [
            *(("bronze_customers", attempt, "FAILED") for attempt in (1, 2, 3, 4)),
            *((stage, 0, "SKIPPED") for stage in ("gold", "quality", "silver")),
        ]
        assert read_log_values(run, "error_log", "error_type") == ["SchemaError"] * 4
        assert read_log_values(run, "alerts", "subject") == ["Stage bronze failed"]
        assert read_log_values(run, "load_watermarks") == []

    def test_retry_recovers_from_transient_failure(self, run, tmp_path):
        with failing_once(Table, "commit"):
            statuses = run_load(
                run, extracts(tmp_path), layer="bronze", tables=["stores"]
            )
        assert statuses == {"bronze": "SUCCESS"}
        assert read_log_values(run, "execution_log", "attempt", "status") == [
            (1, "FAILED"),
            (2, "SUCCESS"),
        ]

    @pytest.mark.parametrize(
        ("fail_fast", "checks"), [(False, "SUCCESS"), (True, "SKIPPED")]
    )
    def test_gold_is_skipped_after_silver_fails(self, run, tmp_path, fail_fast, checks):
        run = with_settings(run, retries=0)
        statuses = run_load(
            run, extracts(tmp_path), tables=["stores"], fail_fast=fail_fast
        )
        assert list(statuses.values()) == ["SUCCESS", "FAILED", checks, "SKIPPED"]

    def test_strict_quality_logs_results_before_aborting(self, run, tmp_path):
        with pytest.raises(QualityGateError, match="has_phone"):
            run_load(
                with_settings(run, strict_quality=True),
                extracts(tmp_path),
                [FAILING_RULE],
            )
        assert read_log_values(run, "data_quality_log", "status") == ["FAIL"]
        assert not run.lake.table("gold", "dim_store").exists()

    def test_sla_breach_raises_alert(self, run, tmp_path):
        run = with_settings(run, service_limit=timedelta(0))
        run_load(run, extracts(tmp_path), layer="bronze", tables=["stores"])
        assert read_log_values(run, "alerts", "subject") == ["Service limit exceeded"]
        assert "total_duration_seconds" in read_log_values(
            run, "job_metrics", "metric_name"
        )

    @pytest.mark.parametrize("layer", ["platinum", "bronze"])
    def test_rejects_unknown_layer_or_missing_source(self, run, layer):
        with pytest.raises(ValueError):
            run_load(run, layer=layer)


class TestRunLog:
    def test_job_status_is_running_until_completion(self, run):
        with run.job("tidy", "gold") as job:
            assert read_log_values(run, "execution_log", "status", "completed_at") == [
                ("RUNNING", None)
            ]
            job.rows_written = 7
        assert read_log_values(run, "execution_log", "status", "rows_written") == [
            ("SUCCESS", 7)
        ]

    def test_logging_failure_does_not_suppress_job_error(self, run):
        with failing_once(Journal, "add", call=2), pytest.raises(KeyError), run.job(
            "tidy", "gold"
        ):
            raise KeyError("the real cause")
        assert read_log_values(run, "error_log", "error_type") == ["KeyError"]
