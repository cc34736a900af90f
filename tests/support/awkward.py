"""A small synthetic retail dataset covering the data quality issues the sources allow.

Each column is sampled from a short list of edge-case values, so ties, boundary timestamps, nulls,
extreme amounts and orphaned foreign keys occur in combination within a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from random import Random
from typing import Any

from tests.support.shop import Row, change_body, write_parquet
from tillhouse.quality.evaluation import COUNT_SCHEMA
from tillhouse.quality.rules import RULE_SCHEMA
from tillhouse.sources.change_feed import MESSAGE_SCHEMA
from tillhouse.sources.tables import SOURCES
from tillhouse.storage.lake import JOURNAL_SCHEMAS

Choices = Mapping[str, Sequence[Any]]

ARRIVAL_TIMES = (
    "2023-07-01",
    "2024-01-01",
    "2024-03-10 02:30:00",
    "2025-01-01",
    "2025-04-01 00:00:00.000001",
    "2025-06-01",
    "2025-06-01 00:00:00.000001",
    "2025-06-30",
    "2025-07-01",
    "2025-07-02",
)
TIMES = (
    *ARRIVAL_TIMES,
    "1899-12-31",
    "1900-01-01",
    "2025-06-16 18:00:41.100000",
    "2031-01-01",
)
ORDER_DATES = (
    *TIMES,
    "2024-02-29 23:59:59.999999",
    "2025-04-02",
    "2025-05-01",
    "2025-05-02",
)
LOG_TIMES = (
    "2025-04-01 23:59:59.999999",
    "2025-04-02",
    "2025-06-24",
    "2025-06-24 06:00:00",
    "2025-06-24 06:00:00.500000",
    "2025-06-30",
    "2025-06-30 18:00:00",
    "2025-07-03",
)
TEXTS = (
    "",
    "  ",
    " aNNa  maRÍA ",
    "o'neil-SMITH",
    " ελένη",
    "tab\tin",
    "🙂 ok",
    "Unknown",
)
NULLABLE_TEXTS = (None, *TEXTS)
PRICES = (
    "-1.00",
    "0.00",
    "0.01",
    "3.33",
    "8.00",
    "10.00",
    "10.00",
    "20.00",
    "99999999.99",
)
AMOUNTS = (None, "-20.05", "0.00", "0.01", "9.00", "300.00", "999.99", "9999999999.99")
FLAGS = (True, True, False)
RUN_IDS = ("run-a", "run-b", "RUN-A")

IDS = {
    "customers": [*range(-1, 40), 2**62],
    "products": range(25),
    "stores": range(4),
    "sales_orders": range(250),
    "sales_order_lines": range(700),
}
SOURCE_VALUES: dict[str, Choices] = {
    "customers": {
        **dict.fromkeys(("first_name", "last_name"), TEXTS),
        **dict.fromkeys(("address_line2", "postal_code", "gender"), NULLABLE_TEXTS),
        "email": (
            "a@example.test",
            " A@Example.Test ",
            "a@example.test\n",
            "a@example.test",
            "",
        ),
        "phone": (None, "", "000", "+999 555-0100200", "(999) 5550100200", "5550100"),
        "address_line1": (None, None, None, "1 Main St"),
        "city": (None, "volos", " VOLOS", "Volos"),
        "country": ("gr", " GR "),
        "date_of_birth": (None, "0001-01-01", "1960-07-01", "2000-07-01", "2026-01-01"),
        "loyalty_tier": (None, "gold", "GOLD ", "all", "gold"),
        "is_active": FLAGS,
    },
    "products": {
        **dict.fromkeys(("product_code", "product_name"), TEXTS),
        **dict.fromkeys(("subcategory", "brand"), NULLABLE_TEXTS),
        "category": ("home & GARDEN", " Home & Garden", "unknown", ""),
        "unit_price": PRICES,
        "cost_price": (None, "7.00", "9.00", *PRICES),
        "weight_kg": (None, "0.125"),
        "is_active": FLAGS,
    },
    "stores": {
        **dict.fromkeys(("store_code", "store_name", "country"), TEXTS),
        **dict.fromkeys(("city", "region", "manager_name"), NULLABLE_TEXTS),
        "store_type": ("Online", "online ", "Unknown"),
        "open_date": (None, "2025-06-01"),
        "is_active": FLAGS,
    },
    "sales_orders": {
        **dict.fromkeys(("payment_method", "notes"), NULLABLE_TEXTS),
        **dict.fromkeys(("required_date", "shipped_date"), (None, *ARRIVAL_TIMES)),
        "order_number": TEXTS,
        "customer_id": (*[1] * 25, *range(50), 2**62),
        "store_id": range(5),
        "order_date": ORDER_DATES,
        "status": (
            "delivered",
            " SHIPPED ",
            "Shipped",
            "Processing",
            "cancelled ",
            "Shipped\t",
        ),
        "shipping_cost": (None, "-0.01", "0.00", "999999.99"),
        "discount_pct": (None, "-0.01", "0.00", "100.00", "100.01"),
        "tax_amount": (None, "2.40"),
        "total_amount": AMOUNTS,
    },
    "sales_order_lines": {
        "order_id": (*[7] * 100, *range(50, 260)),
        "product_id": (*[3] * 12, *range(27)),
        "quantity": (-1, 0, 1, 1, 1, 2, 5, 2**31 - 1),
        "unit_price": PRICES,
        "discount_amt": (None, "0.00", "0.00", "-1.00", "25.00"),
    },
}
LOG_VALUES: dict[str, Choices] = {
    "execution_log": {
        "run_id": RUN_IDS,
        "job_name": ("load", "Load", "check"),
        "status": ("SUCCESS", "SUCCESS", "success", "FAILED", "RUNNING"),
        "rows_written": (None, 0, 2**40),
        "started_at": LOG_TIMES,
        "completed_at": (None, *LOG_TIMES),
        "duration_seconds": (None, "-0.050", "0.050", "9999999.999"),
        "metadata": (
            *(
                None,
                "",
                "[1]",
                "{ }",
                '{"cut": ',
                '{"a": 1} tail',
                '{"outcome": "open", "": ""}',
            ),
            r'{"a": 1, "a": "1.5", "b": 1.5, "c": true, "d": {"a": 2}, "e": null, "f\"": "\u00e9"}',
            '{"a": "gone", "a": [1], "b": "true", "c": -7}',
        ),
    },
    "error_log": {
        "run_id": (None, *RUN_IDS),
        "error_message": (None, "", " two\nlines ", "🙂" * 150),
        "is_resolved": (None, True, False),
        "occurred_at": (None, *LOG_TIMES),
    },
    "job_metrics": {
        "run_id": RUN_IDS,
        "job_name": ("load",),
        "metric_date": ("2025-06-30",),
        "metric_name": ("rows_written", "Rows_Read", "arrows", "seconds"),
        "metric_value": (None, "1.0001"),
        "recorded_at": (None, *LOG_TIMES),
    },
    "data_quality_log": {
        "rule_id": (None, 1, 2, 3, 999),
        "run_id": RUN_IDS,
        "target_table": ("silver_customers",),
        "pass_rate_pct": (None, "0.0050", "99.9950"),
        "status": (None, "PASS", "PASS", "pass", "FAIL", "UNKNOWN"),
        "run_at": (None, *LOG_TIMES),
    },
}
LOG_SCHEMAS = JOURNAL_SCHEMAS | {"data_quality_log": f"""
        log_id bigint, run_id string, run_at timestamp_ntz, {COUNT_SCHEMA},
        failed_records bigint, pass_rate_pct decimal(7,4), status string"""}
RULES = (
    ("silver_customers", "email", "unique", None),
    ("silver_customers", "phone", "unique", None),
    ("silver_customers", "phone", "regex", '{"pattern": "^[0-9]"}'),
    ("silver_customers", "age", "range", '{"min": 25, "max": 65}'),
    ("silver_products", "margin_pct", "range", '{"min": 0.5}'),
    ("silver_stores", "open_date", "freshness", '{"max_age_days": 30}'),
    ("silver_sales_orders", "is_suspicious", "not_null", None),
    ("silver_sales_orders", "no_such_column", "not_null", None),
    ("silver_order_lines", "order_id", "unique", None),
    ("silver_order_lines", None, "row_count", '{"min_rows": 100000}'),
    ("gold_fact_sales", "gross_profit", "completeness", None),
    ("gold_customer_segments", "segment", "no_such_type", None),
    ("gold_cohort_analysis", "cohort_label", "unique", None),
    ("customers", "city", "regex", "{}"),
    ("sales_orders", "notes", "unique", None),
    ("sales_orders", "shipped_date", "freshness", '{"max_age_days": 0}'),
    ("sales_orders", None, "row_count", '{"min_rows": 80}'),
    ("no_such_table", None, "row_count", None),
)
WATERMARKS = (
    {"table_name": "src_customers", "last_watermark": "2025-06-16 18:00:41.900000"},
    {"table_name": "src_stores", "last_watermark": "2040-01-01", "status": "SUCCESS"},
    {
        "table_name": "src_sales_orders",
        "last_watermark": "2025-06-01",
        "rows_extracted": 5,
    },
    {"table_name": "SRC_PRODUCTS", "last_watermark": "2025-06-01 00:00:00.000001"},
)


def write_edge_case_extracts(folder: Path, seed: int = 1) -> Path:
    rng = Random(seed)

    def sample_row(choices: Choices, **overrides: Any) -> Row:
        return {
            name: rng.choice(options) for name, options in choices.items()
        } | overrides

    def write_table(name: str, schema: str, rows: Iterable[Row]) -> None:
        rows = list(rows)
        write_parquet(folder / f"{name}.parquet", schema, rng.sample(rows, len(rows)))

    for name, table in SOURCES.items():
        choices = {**SOURCE_VALUES[name], "created_at": TIMES, "last_modified": TIMES}
        versions = [
            sample_row(choices, landed_at=arrival_time, **{table.key: key})
            for key in IDS[name]
            for arrival_time in rng.sample(ARRIVAL_TIMES, rng.choice((1, 1, 2, 3, 8)))
        ]
        write_table(
            name, table.schema, versions + rng.choices(versions, k=len(versions) // 10)
        )

    for name, choices in LOG_VALUES.items():
        id_rows = [
            dict.fromkeys(("log_id", "error_id", "metric_id"), key)
            for key in range(150)
        ]
        write_table(
            name, LOG_SCHEMAS[name], (sample_row(choices, **key) for key in id_rows)
        )

    def make_message(message_id: int) -> Row:
        after = sample_row(
            {
                "status": TEXTS,
                "total_amount": (*AMOUNTS, "1.005", 7),
                "store_id": (1, 2),
            }
        )
        body = change_body(
            rng.choice("cuudx"), rng.choice((-1, 1, 2, 2**63 - 1, None)), **after
        )
        choices = {
            "order_id": range(235, 265),
            "body": (*[body] * 9, body[:-1], None, "[]"),
        }
        return sample_row(
            {**choices, "enqueued_at": ARRIVAL_TIMES}, message_id=message_id
        )

    def make_rule(rule_id: int) -> Row:
        fields = ("target_table", "target_column", "rule_type", "rule_params")
        choices = {
            "threshold_pct": (None, "0.00", "50.00"),
            "severity": (None, "INFO", "CRITICAL"),
        }
        overrides = dict(zip(fields, RULES[rule_id], strict=True))
        return sample_row(
            choices,
            rule_id=rule_id,
            rule_name=f"rule {rule_id}",
            is_active=True,
            **overrides,
        )

    write_table("order_change_feed", MESSAGE_SCHEMA, map(make_message, range(300)))
    write_table(
        "data_quality_rules",
        f"{RULE_SCHEMA}, is_active boolean",
        map(make_rule, range(len(RULES))),
    )
    write_table("load_watermarks", JOURNAL_SCHEMAS["load_watermarks"], WATERMARKS)
    return folder
