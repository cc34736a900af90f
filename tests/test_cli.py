from __future__ import annotations

import json
from collections.abc import Callable

import pytest

from tests.support.frames import values
from tests.support.shop import customer, extracts, line, order, write_parquet
from tillhouse.cli import main
from tillhouse.quality.standard_rules import standard_rules
from tillhouse.queries import all_queries
from tillhouse.sources.tables import ORDERS


@pytest.fixture(scope="module")
def loaded(tmp_path_factory) -> str:
    """Load a lake through the CLI and return its root path."""
    folder = tmp_path_factory.mktemp("shop")
    source = extracts(folder / "extracts", sales_order_lines=[line(1), line(2)])
    assert main(["load", str(folder / "lake"), "--extracts", source.path]) == 0
    return str(folder / "lake")


@pytest.fixture
def rows_of(capsys) -> Callable[..., list[dict]]:
    def run_json_command(*args: object) -> list[dict]:
        capsys.readouterr()
        assert main([*map(str, args), "--json"]) == 0
        return [
            json.loads(json_line) for json_line in capsys.readouterr().out.splitlines()
        ]

    return run_json_command


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_query_prints_or_saves_report(spark, loaded, rows_of, tmp_path, capsys):
    query_args = ["query", "sales_by_category_month", loaded]
    (row,) = rows_of(*query_args)
    assert (row["category"], row["revenue"], row["gross_profit"]) == ("Home", 20, 8)
    assert main(query_args) == 0
    assert "|2025-01" in capsys.readouterr().out
    assert main([*query_args, "--save", str(tmp_path / "out")]) == 0
    assert values(spark.read.parquet(str(tmp_path / "out")), "units") == [2]


def test_operations_reports_read_lake_logs(loaded, rows_of):
    (run_stats,) = rows_of("query", "run_window_stats", loaded)
    assert (run_stats["success_rate"], run_stats["check_count"]) == (100, 18)
    latest_runs = rows_of("query", "latest_runs", loaded, "--limit", 3)
    assert [row["position"] for row in latest_runs] == [1, 2, 3]
    assert {
        row["checks_logged"] for row in rows_of("query", "dq_rule_catalog", loaded)
    } == {1}
    assert {
        row["pending_rows"] for row in rows_of("query", "watermark_status", loaded)
    } == {0}
    assert len(rows_of("query", "dq_log_recent", loaded)) == 18
    assert rows_of("query", "recent_errors", loaded) == []
    assert rows_of("query", "run_sla_breaches", loaded) == []
    assert rows_of("query", "scd2_pending_changes", loaded) == []


def test_refreshes_and_compacts_fact_table(loaded, rows_of):
    assert main(["refresh", loaded, "--since", "2025-01-01"]) == 0
    (partition_stats,) = rows_of("compact", loaded, "gold", "fact_sales")
    assert partition_stats["files_after"] == 1
    assert len(rows_of("show", loaded, "gold", "fact_sales")) == 2


def test_json_output_includes_all_rows(loaded, rows_of):
    assert len(rows_of("show", loaded, "gold", "dim_date")) == 4018


def test_upkeep_removes_expired_logs_from_reports(lake, rows_of):
    assert main(["load", lake.root, "--layer", "quality", "--at", "2025-01-01"]) == 0
    assert main(["upkeep", lake.root, "--at", "2025-01-12", "--days", "10"]) == 0
    assert [row["job_name"] for row in rows_of("query", "latest_runs", lake.root)] == [
        "log_upkeep"
    ]


def test_drill_reports_rules_that_detect_invalid_row(loaded, rows_of, tmp_path):
    # Synthetic customer record with an invalid email.
    (tmp_path / "bad.json").write_text(
        '{"customer_id": -1, "email": "nowhere", "country": "GR"}'
    )
    results = rows_of("drill", loaded, "customers", tmp_path / "bad.json")
    (triggered_rule_id,) = [
        row["rule_id"] for row in results if row["status_before"] != row["status_after"]
    ]
    assert standard_rules()[triggered_rule_id - 1].rule_name == "customers_email_format"


def test_custom_rule_failure_aborts_strict_load(lake, tmp_path, caplog):
    rule = {
        "rule_id": 1,
        "rule_name": "enough_customers",
        "target_table": "silver_customers",
        "rule_type": "row_count",
        "rule_params": {"min_rows": 3},
        "severity": "CRITICAL",
    }
    (tmp_path / "rules.json").write_text(json.dumps(rule))
    source = extracts(tmp_path / "extracts", customers=[customer(1), customer(2)])
    assert main(["set-rules", lake.root, str(tmp_path / "rules.json")]) == 0
    assert main(["load", lake.root, "--extracts", source.path, "--strict-quality"]) == 1
    assert "enough_customers" in caplog.text
    assert main(["show", lake.root, "gold", "fact_sales"]) == 1


def test_stream_processes_available_data_and_stops(lake, rows_of, tmp_path):
    write_parquet(
        tmp_path / "landing/sales_orders/night.parquet",
        ORDERS.schema,
        [order(1), order(2)],
    )
    assert (
        main(["stream", lake.root, "daily_store_kpis", str(tmp_path / "landing")]) == 0
    )
    (daily_kpis,) = rows_of("show", lake.root, "gold", "daily_store_kpis")
    assert daily_kpis["total_orders"] == 2


def test_streamed_bronze_can_be_compacted_between_batches(lake, rows_of, tmp_path):
    for batch_number in (1, 2, 3):
        write_parquet(
            tmp_path / f"new/sales_orders/{batch_number}.parquet",
            ORDERS.schema,
            [order(batch_number)],
        )
        assert (
            main(["stream", lake.root, "bronze_sales_orders", str(tmp_path / "new")])
            == 0
        )
        if batch_number == 2:
            (partition_stats,) = rows_of("compact", lake.root, "bronze", "sales_orders")
            assert (
                partition_stats["files_before"],
                partition_stats["files_after"],
            ) == (2, 1)
    assert values(lake.table("bronze", "sales_orders").read(), "order_id") == [1, 2, 3]


def test_quality_checks_run_standalone_and_appear_in_execution_log(lake, rows_of):
    assert main(["load", lake.root, "--layer", "quality"]) == 0
    job_names = {
        row["job_name"]
        for row in rows_of("show", lake.root, "control", "execution_log")
    }
    assert job_names == {"quality_silver", "quality_gold"}


def test_validation_fails_on_schema_mismatch_or_missing_extract(lake, tmp_path, capsys):
    source = extracts(tmp_path / "extracts")
    assert main(["validate", lake.root, source.path]) == 0
    write_parquet(tmp_path / "extracts/stores.parquet", "store_id int", [(1,)])
    assert main(["validate", lake.root, source.path]) == 1
    assert "store_code" in capsys.readouterr().out
    assert main(["validate", lake.root, str(tmp_path / "nowhere")]) == 1


def test_bronze_load_requires_source(lake):
    with pytest.raises(SystemExit, match="--extracts"):
        main(["load", lake.root])


def test_jdbc_load_rejects_arrival_watermark(lake):
    with pytest.raises(SystemExit, match="--extracts"):
        main(["load", lake.root, "--jdbc-url", "jdbc:shop", "--watermark", "arrival"])
