"""Tests for SCD Type 2 history, merged incrementally or rebuilt from all raw rows."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.support.frames import configured, create_df, values
from tests.support.shop import customer, order, raw, silver
from tillhouse.functions.dates import instant
from tillhouse.operators import scd2
from tillhouse.operators.timeline import Timeline
from tillhouse.plans import history
from tillhouse.plans.duplicates import duplicate_clusters

TRACKING = scd2.ChangeTracking("id", tracked=("city",), refreshed=("phone",))
JUNE, JULY, AUGUST = (datetime(2025, month, 1) for month in (6, 7, 8))


def load(*rows: tuple) -> DataFrame:
    return create_df("id int, city string, phone string, zip string", rows)


def merge_history(existing: list[tuple], incoming: list[tuple]) -> DataFrame:
    initial_df = scd2.create_initial_versions(load(*existing), JUNE)
    return scd2.merge_versions(initial_df, load(*incoming), TRACKING, JULY)


@pytest.mark.parametrize(
    ("old", "new"), [("Volos", "Patra"), (None, "Patra"), ("Volos", None)]
)
def test_tracked_change_expires_and_inserts_in_one_merge(old, new):
    assert values(
        merge_history([(1, old, "111", "A")], [(1, new, "222", "B")])
    ) == sorted(
        [
            (1, old, "111", "A", "2025-06-01", "2025-07-01", False, 1),
            (1, new, "222", "B", "2025-07-01", None, True, 2),
        ],
        key=lambda row: row[1] or "",
    )


@pytest.mark.parametrize("city", ["Volos", None])
def test_untracked_change_updates_only_refreshed_columns(city):
    assert values(merge_history([(1, city, "111", "A")], [(1, city, None, "B")])) == [
        (1, city, None, "A", "2025-06-01", None, True, 1)
    ]


def test_new_keys_start_at_version_one_and_missing_keys_are_retained():
    assert values(
        merge_history([(1, "Volos", "111", "A")], [(2, None, None, None)])
    ) == [
        (1, "Volos", "111", "A", "2025-06-01", None, True, 1),
        (2, None, None, None, "2025-07-01", None, True, 1),
    ]


def test_merge_is_idempotent():
    incoming = [(1, "Patra", "222", "B"), (2, None, None, None)]
    merged_df = merge_history([(1, "Volos", "111", "A")], incoming)
    assert values(
        scd2.merge_versions(merged_df, load(*incoming), TRACKING, AUGUST)
    ) == values(merged_df)
    assert scd2.pending_changes(merged_df, load(*incoming), TRACKING).isEmpty()


@pytest.mark.parametrize("hot", [(), (0, 1)])
def test_rebuilt_history_and_change_log_match_sequential_reference(hot):
    rng = Random(6)
    rows = []
    expected_versions = []
    expected_changes = []
    for key, row_count in enumerate((300, 80, 6, 2, 1)):
        key_rows, city = [], None
        for event_time in range(row_count):
            if not 100 < event_time < 220:
                city = rng.choice((city, city, None, "Volos", "Patra"))
            key_rows.append((key, event_time, city, rng.choice((None, "111", "222"))))
        rows += key_rows
        city_runs = [
            list(city_run) for _, city_run in groupby(key_rows, key=lambda row: row[2])
        ]
        for version, city_run in enumerate(city_runs, 1):
            (_, start, city, _), phone = city_run[0], city_run[-1][3]
            end = city_runs[version][0][1] if version < len(city_runs) else None
            expected_versions.append(
                (key, version, phone, city, start, end, end is None)
            )
            expected_changes.append(
                (key, version, start, key_rows[start - 1][2] if start else None, city)
            )

    df = create_df(
        "id int, at int, city string, phone string", rng.sample(rows, len(rows))
    )
    timeline = Timeline("id", ["at"], hot)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        history_df = scd2.build_history(df, TRACKING, timeline)
        change_log_df = scd2.change_log(df, TRACKING, timeline)
    assert values(history_df) == expected_versions
    assert (
        values(change_log_df, "id", "scd_version", "changed_at", "old_city", "new_city")
        == expected_changes
    )


def test_erasure_skips_reactivated_customers_and_is_idempotent():
    raw_df = raw(
        "customers",
        [
            customer(1, "2025-01-01"),
            customer(1, "2025-02-01", city="Patra", is_active=False),
            customer(2, "2025-01-01", is_active=False),
            customer(2, "2025-02-01"),
        ],
    )
    history_df = history.customer_history(raw_df)
    for erased_at in (JULY, AUGUST):
        requests_df = history.erasure_requests(raw_df).withColumn(
            "erased_at", instant(erased_at)
        )
        history_df = history.erase(history_df, requests_df)
        assert values(
            history_df, "customer_id", scd2.END, scd2.CURRENT, "is_erased"
        ) == [
            (1, "2025-02-01", False, True),
            (1, "2025-07-01", False, True),
            (2, None, True, False),
        ]


def test_point_in_time_join_uses_tier_effective_at_order_time():
    customers = [
        customer(1, "2025-02-01", loyalty_tier="gold"),
        customer(1, "2025-03-01 00:00:00.000001", loyalty_tier=None),
    ]
    orders_df = silver(
        "sales_orders", [order(month, f"2025-0{month}-01") for month in (1, 2, 3, 4)]
    )
    report_df = history.sales_by_tier_at_order_time(
        orders_df, raw("customers", customers)
    )
    assert values(report_df, "year_month", "loyalty_tier") == [
        ("2025-01", "No history"),
        ("2025-02", "Gold"),
        ("2025-03", "Gold"),
        ("2025-04", "Unknown"),
    ]


def test_duplicate_clusters_are_transitive_and_ignore_placeholders():
    # These contact details are synthetic.
    accounts = [
        (5, " One@example.test", None),
        (3, "one@EXAMPLE.test ", "+999 555-0100"),
        (9, "two@example.test", "(999) 5550100"),
        (4, "two@example.test", "123456"),
        (6, " ", "12-34-56"),
        (7, "", None),
        (8, "one@example.test\t", None),
    ]
    clusters_df = duplicate_clusters(
        create_df("customer_id bigint, email string, phone string", accounts)
    )
    assert values(clusters_df) == [
        (3, 3, 4),
        (4, 3, 4),
        (5, 3, 4),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
        (9, 3, 4),
    ]
