"""Tests for raw-to-silver data cleaning. All names and contact details are synthetic."""

from __future__ import annotations

from tests.support.frames import values
from tests.support.shop import customer, line, order, product, raw, silver, store
from tillhouse.plans.audits import reconcile_row_counts
from tillhouse.plans.silver import SILVER_TABLES


def get_cleaned_values(table: str, row_factory, column: str, cases: list[dict]) -> list:
    """Return the cleaned value of ``column`` for each case, in input order."""
    silver_df = silver(
        table, [row_factory(key, **case) for key, case in enumerate(cases)]
    )
    return [value for _, value in values(silver_df, silver_df.columns[0], column)]


def test_normalizes_customer_text_except_phone_and_street():
    raw_fields = {
        "first_name": "  ada ",
        "last_name": "VAN QUILL",
        "email": " Ada@Example.TEST ",
        "city": "nea ionia",
        "country": " gr",
        "gender": "f ",
        "loyalty_tier": "GOLD",
        "phone": " 555 ",
        "address_line1": "1 mAin ",
    }
    silver_df = silver(
        "customers", [customer(1, date_of_birth="1990-06-15", **raw_fields)]
    )
    expected = ("Ada", "Van Quill", "ada@example.test", "Nea Ionia", "GR", "F", "Gold")
    assert values(silver_df, *raw_fields, "email_valid", "age") == [
        (*expected, " 555 ", "1 mAin ", True, 35)
    ]


def test_normalizes_store_text():
    raw_fields = {
        "store_code": " s-1",
        "store_name": " the Pier ",
        "city": "VOLOS ",
        "country": "gr",
    }
    assert values(silver("stores", [store(1, **raw_fields)]), *raw_fields) == [
        ("S-1", "the Pier", "Volos", "GR")
    ]


def test_deduplication_breaks_last_modified_ties_by_latest_arrival():
    versions = [store(1, landed_at="2025-03-01", is_active=False), store(1)]
    assert values(silver("stores", versions), "is_active") == [False]


def test_rejects_products_whose_latest_price_is_not_positive():
    rows = [
        product(1, product_code=" p-1 ", category="home  OFFICE"),
        product(2, unit_price="0.00"),
        product(3, "2025-01-01"),
        product(3, "2025-02-01", unit_price="-1.00"),
    ]
    assert values(silver("products", rows), "product_code", "category") == [
        ("P-1", "Home  Office")
    ]


def test_margin_requires_positive_cost_and_rounds_half_away_from_zero():
    costs = ("7.99", "8.01", "0.00", "-1.00", None)
    cases = [{"unit_price": "8.00", "cost_price": cost} for cost in costs]
    assert get_cleaned_values("products", product, "margin_pct", cases) == [
        "0.13",
        "-0.13",
        None,
        None,
        None,
    ]


def test_clamps_negative_shipping_cost_to_zero():
    cases = [{"shipping_cost": cost} for cost in ("-9.99", "4.50", None)]
    assert get_cleaned_values("sales_orders", order, "shipping_cost", cases) == [
        "0.00",
        "4.50",
        None,
    ]


def test_resets_out_of_range_discount_to_zero():
    cases = [
        {"discount_pct": discount} for discount in ("150.00", "-0.01", "100.00", None)
    ]
    assert get_cleaned_values("sales_orders", order, "discount_pct", cases) == [
        "0.00",
        "0.00",
        "100.00",
        None,
    ]


def test_flags_zero_total_orders_as_suspicious_unless_cancelled():
    cases = [
        {"status": status, "total_amount": total}
        for status in ("delivered", " CANCELLED ")
        for total in ("0.00", "-1.00", None)
    ]
    flags = get_cleaned_values("sales_orders", order, "is_suspicious", cases)
    assert flags == [True, False, None, False, False, False]


def test_order_lines_require_positive_quantity_and_price_and_have_exact_totals():
    rows = [
        line(1, quantity=3, unit_price="0.10", discount_amt="0.31"),
        line(2, discount_amt=None),
        line(3, quantity=2**31 - 1, unit_price="99999999.99"),
        line(4, quantity=0),
        line(5, quantity=-3),
        line(6, unit_price="0.00"),
    ]
    assert values(silver("order_lines", rows), "line_id", "line_total_calc") == [
        (1, "-0.01"),
        (2, None),
        (3, "214748364678525163.53"),
    ]


def test_bronze_and_silver_row_counts_reconcile():
    rows = [
        line(1),
        line(1),
        line(1),
        line(2),
        line(2, "2025-02-01", quantity=0),
        line(3),
    ]
    counts_df = reconcile_row_counts(
        raw("sales_order_lines", rows), SILVER_TABLES["order_lines"]
    )
    assert counts_df.first().asDict() == {
        "bronze_rows": 6,
        "copy_rows": 2,
        "superseded_rows": 1,
        "rejected_rows": 1,
        "silver_rows": 2,
    }
