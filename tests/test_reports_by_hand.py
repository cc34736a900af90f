"""Verify reports against hand-calculated values or the output of real loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from tests.support.frames import create_df, values
from tests.support.shop import customer, extracts, line, order, product
from tillhouse.catalog import LakeCatalog
from tillhouse.jobs.load import run_load
from tillhouse.plans import monitoring, quality_log
from tillhouse.queries import audits, customers, history, loads, sales
from tillhouse.storage.lake import JOURNAL_SCHEMAS

JUNE = datetime(2025, 6, 1)


def test_retention_and_segment_transitions_cover_thirty_months(spark, tmp_path):
    shop = extracts(
        tmp_path, sales_orders=[order(1, "2022-12-20"), order(2, "2025-06-20")]
    )
    (cohort,) = values(customers.cohort_retention_pivot(spark, shop.path))
    assert cohort == ("2022-12", 1, "100.00", *[None] * 29, "100.00")

    transitions = values(customers.segment_transitions(spark, shop.path))
    assert [transition[1:] for transition in transitions] == [
        ("No purchases", "Promising", 1),
        ("Promising", "Need Attention", 1),
        *[("Need Attention", "Need Attention", 1)] * 8,
        ("Need Attention", "Loyal Customers", 1),
    ]
    assert (transitions[0][0], transitions[-1][0]) == ("2023-01-01", "2025-07-01")


def test_profit_restatement_baseline_matches_previous_load(run, tmp_path):
    shop = extracts(
        tmp_path,
        products=[
            *map(product, (1, 2)),
            product(1, "2025-06-10", cost_price="9.00"),
            product(2, "2025-06-10", cost_price="1.00", unit_price="0.00"),
        ],
        sales_orders=[
            order(1),
            order(1, "2025-06-10", status="Returned"),
            order(2, "2025-06-10"),
        ],
        sales_order_lines=[
            line(1),
            line(2, product_id=2),
            line(3, "2025-06-10", order_id=2),
        ],
    )
    assert values(audits.profit_restatement(run.spark, shop.path)) == [
        ("2025-01", 2, 1, 1, "8.00", "5.00")
    ]
    run_load(replace(run, at=JUNE), shop.as_it_was(JUNE), skip_quality=True)
    assert values(LakeCatalog(run.lake).gold("fact_sales"), "gross_profit") == [
        "4.00",
        "4.00",
    ]


def test_scd2_pending_changes_match_next_load_and_clear_once_applied(run, tmp_path):
    changes = [
        customer(1, "2025-06-10", city="Patra"),
        customer(2, "2025-05-10", city="Patra", landed_at="2025-06-10"),
        customer(3, "2025-06-10", phone="555"),
        customer(4, "2025-06-10"),
    ]
    shop = extracts(tmp_path, customers=[*map(customer, (1, 2, 3)), *changes])

    def preview_changes(path: str) -> list:
        df = history.scd2_pending_changes(run.spark, path, extracts=shop.path)
        return values(df, "customer_id", "change_type")

    mask_settings = replace(run.settings, masked_columns=("email",))
    run_load(
        replace(run, at=JUNE, settings=mask_settings),
        shop.as_it_was(JUNE),
        skip_quality=True,
    )
    assert (
        preview_changes(run.lake.root)
        == preview_changes(shop.path)
        == [(1, "UPDATE"), (4, "INSERT")]
    )
    run_load(run, shop, skip_quality=True)
    added_df = (
        LakeCatalog(run.lake)
        .silver("customers")
        .filter("month(effective_start_date) = 7")
    )
    assert values(added_df, "customer_id") == [1, 4]
    assert preview_changes(run.lake.root) == []


def test_rerun_reports_each_rule_once_and_overview_reads_gold(spark, lake, samples):
    extracts_path = str(samples / "sf0.001")
    first_run, second_run = (
        values(
            loads.lake_full_run(spark, extracts_path, output=lake.root).drop(
                "row_count"
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run

    lake_overview = sales.dashboard_overview(spark, lake.root).drop("dq_pass_rate")
    extract_overview = sales.dashboard_overview(spark, extracts_path)
    assert values(lake_overview) == values(extract_overview, *lake_overview.columns)
    assert all("/gold/agg_monthly_kpis/" in file for file in lake_overview.inputFiles())


def test_job_reliability_metrics():
    def make_run(status: str, day: int, seconds: str | None = None) -> dict:
        base_record = {"job_name": "load", "started_at": f"2025-06-{day:02d}"}
        return {**base_record, "status": status, "duration_seconds": seconds}

    runs = [
        make_run("SUCCESS", 1, "99"),
        make_run("SUCCESS", 2, "1.0"),
        make_run("SUCCESS", 3, "2.1"),
    ]
    runs += [
        make_run("SUCCESS", 4),
        make_run("FAILED", 5, "50"),
        *[make_run("RUNNING", 6)] * 3,
    ]
    report = monitoring.reliability(
        create_df(JOURNAL_SCHEMAS["execution_log"], runs), since=JUNE
    )
    assert values(report) == [("load", 7, 1, 3, "42.9", "1.6", "2025-06-04")]


def test_pass_rates_per_day_and_table():
    first_day = [
        ("a", status, "2025-06-01 23:59:59") for status in ("PASS", "FAIL", None)
    ]
    others = [
        ("a", "PASS", "2025-06-02"),
        ("b", "WARNING", "2025-06-01"),
        ("b", "PASS", None),
    ]
    log = create_df(
        "target_table string, status string, run_at timestamp_ntz", first_day + others
    )
    assert values(quality_log.daily_pass_rates(log)) == [
        ("2025-06-01", "a", 3, 1, "33.3"),
        ("2025-06-01", "b", 1, 0, "0.0"),
        ("2025-06-02", "a", 1, 0, "100.0"),
    ]


def test_latest_errors_keeps_full_messages_and_sorts_null_timestamps_last():
    timestamps = {1: "2020-01-01", 2: None, 3: "2025-06-01", 4: "2025-06-01", 0: None}
    message = "x" * 500
    rows = [
        {"error_id": n, "occurred_at": ts, "error_message": message}
        for n, ts in timestamps.items()
    ]
    errors = monitoring.latest_errors(
        create_df(JOURNAL_SCHEMAS["error_log"], rows), limit=4
    )
    assert values(errors, "position", "error_id") == [(1, 4), (2, 3), (3, 1), (4, 2)]
    assert values(errors, "error_message") == [message] * 4


def test_runs_by_metadata_merges_job_start_and_end_metadata(run):
    with run.job(
        "tidy", "gold", metadata={"site": 7, "phase": "open", "tags": ["a"]}
    ) as job:
        job.metadata |= {"phase": "done", "dry": False}
    report = monitoring.runs_by_metadata(run.lake.control("execution_log"))
    assert values(report, "meta_key", "meta_value", "run_count") == [
        ("dry", "false", 1),
        ("phase", "done", 1),
        ("site", "7", 1),
    ]


def test_runs_by_metadata_reports_only_final_scalar_values_of_valid_json_objects():
    payloads = [
        r'{"a": 1, "a": "1.5", "b": 1.5, "c": 2, "c": {}, "d\"": "\n"}',
        '{"a": 1',
        "[]",
        None,
    ]
    runs = create_df(
        JOURNAL_SCHEMAS["execution_log"], [{"metadata": text} for text in payloads]
    )
    report = monitoring.runs_by_metadata(runs)
    assert values(report, "meta_key", "meta_value") == [("a", "1.5"), ('d"', "\n")]
