"""Default data quality rules, used when a lake has no rule table of its own."""

from __future__ import annotations

import json
from decimal import Decimal

from tillhouse.quality.rules import Rule
from tillhouse.statuses import CRITICAL, INFO, WARNING

# Each entry is (name, silver table, column, rule type, parameters, minimum pass rate, severity).
# Rule ids are assigned by position, starting at 1.
STANDARD_RULES = (
    ("customers_email_not_null", "customers", "email", "not_null", {}, 100, CRITICAL),
    (
        "customers_country_not_null",
        "customers",
        "country",
        "not_null",
        {},
        100,
        CRITICAL,
    ),
    (
        "products_price_not_null",
        "products",
        "unit_price",
        "not_null",
        {},
        100,
        CRITICAL,
    ),
    (
        "orders_customer_id_not_null",
        "sales_orders",
        "customer_id",
        "not_null",
        {},
        100,
        CRITICAL,
    ),
    (
        "orders_order_date_not_null",
        "sales_orders",
        "order_date",
        "not_null",
        {},
        100,
        CRITICAL,
    ),
    ("customers_email_unique", "customers", "email", "unique", {}, 100, CRITICAL),
    ("products_code_unique", "products", "product_code", "unique", {}, 100, CRITICAL),
    (
        "orders_number_unique",
        "sales_orders",
        "order_number",
        "unique",
        {},
        100,
        CRITICAL,
    ),
    (
        "products_price_positive",
        "products",
        "unit_price",
        "range",
        {"min": 0.01, "max": 99999.99},
        100,
        WARNING,
    ),
    (
        "orders_discount_range",
        "sales_orders",
        "discount_pct",
        "range",
        {"min": 0, "max": 100},
        100,
        WARNING,
    ),
    (
        "orderlines_qty_positive",
        "order_lines",
        "quantity",
        "range",
        {"min": 1, "max": 9999},
        100,
        WARNING,
    ),
    (
        "customers_email_format",
        "customers",
        "email",
        "regex",
        {"pattern": r"^[^@]+@[^@]+\.[^@]+$"},
        99,
        WARNING,
    ),
    (
        "customers_phone_format",
        "customers",
        "phone",
        "regex",
        {"pattern": r"^\+?[0-9\-\s]{7,20}$"},
        90,
        INFO,
    ),
    (
        "customers_min_rows",
        "customers",
        None,
        "row_count",
        {"min_rows": 1},
        100,
        CRITICAL,
    ),
    (
        "orders_min_rows",
        "sales_orders",
        None,
        "row_count",
        {"min_rows": 1},
        100,
        CRITICAL,
    ),
    (
        "orders_freshness",
        "sales_orders",
        "order_date",
        "freshness",
        {"max_age_days": 2},
        100,
        WARNING,
    ),
    ("customers_completeness", "customers", "phone", "completeness", {}, 80, INFO),
    (
        "orders_completeness",
        "sales_orders",
        "payment_method",
        "completeness",
        {},
        95,
        WARNING,
    ),
)


def standard_rules() -> list[Rule]:
    return [
        Rule(
            id_,
            name,
            f"silver_{table}",
            col,
            kind,
            json.dumps(params),
            Decimal(rate),
            severity,
        )
        for id_, (name, table, col, kind, params, rate, severity) in enumerate(
            STANDARD_RULES, 1
        )
    ]
