"""Factories for raw rows with valid defaults, so tests specify only the relevant fields.

All names and contact details in the tests are synthetic.
"""

from __future__ import annotations

import json
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.frames import Rows, arrow_table, create_df
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.sources.tables import SOURCES

Row = dict[str, Any]
DEFAULT_DATE = "2025-01-10"


def _make_row(at: str, given: Row, **defaults: Any) -> Row:
    """Build a row whose audit timestamps default to ``at``, then apply the ``given`` overrides."""
    return {"created_at": at, "last_modified": at, "landed_at": at, **defaults, **given}


def customer(key: int, at: str = DEFAULT_DATE, **given: Any) -> Row:
    return _make_row(
        at,
        given,
        customer_id=key,
        first_name="Ada",
        last_name="Quill",
        email=f"buyer{key}@example.test",
        city="Volos",
        country="GR",
        loyalty_tier="Bronze",
        is_active=True,
    )


def product(key: int, at: str = DEFAULT_DATE, **given: Any) -> Row:
    return _make_row(
        at,
        given,
        product_id=key,
        product_code=f"P-{key}",
        product_name="Kettle",
        category="Home",
        unit_price="10.00",
        cost_price="6.00",
        is_active=True,
    )


def store(key: int, at: str = DEFAULT_DATE, **given: Any) -> Row:
    return _make_row(
        at,
        given,
        store_id=key,
        store_code=f"S-{key}",
        store_name="Harbour",
        store_type="Physical",
        country="GR",
        is_active=True,
    )


def order(key: int, at: str = DEFAULT_DATE, **given: Any) -> Row:
    return _make_row(
        at,
        given,
        order_id=key,
        order_number=f"SO-{key}",
        customer_id=1,
        store_id=1,
        order_date=at,
        status="Delivered",
        total_amount="10.00",
        payment_method="Cash",
    )


def line(key: int, at: str = DEFAULT_DATE, **given: Any) -> Row:
    return _make_row(
        at,
        given,
        line_id=key,
        order_id=1,
        product_id=1,
        quantity=1,
        unit_price="10.00",
        discount_amt="0.00",
    )


def change_body(op: Any = "u", lsn: Any = 1, **given: Any) -> str:
    """Build the JSON body of an order CDC message."""
    after = {
        "customer_id": 1,
        "store_id": 1,
        "status": "Pending",
        "order_date": "2025-07-04T09:30:00",
        "total_amount": "12.50",
    }
    return json.dumps(
        {"op": op, "lsn": lsn, "after": None if op == "d" else after | given}
    )


def raw(source: str, rows: Rows) -> DataFrame:
    return create_df(SOURCES[source].schema, rows)


def silver(table_name: str, rows: Rows) -> DataFrame:
    table = SILVER_TABLES[table_name]
    return table.build(raw(table.source.name, rows), DEFAULT_AS_OF)


def write_parquet(path: Path, schema: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)


def extracts(folder: Path, **tables: Rows) -> ExtractFolder:
    """Write extracts for all five source tables. Omitted tables get a single default row."""
    row_factories = dict(
        zip(SOURCES, (customer, product, store, order, line), strict=True)
    )
    for name, table in SOURCES.items():
        write_parquet(
            folder / f"{name}.parquet",
            table.schema,
            tables.get(name, [row_factories[name](1)]),
        )
    return ExtractFolder(SparkSession.active(), str(folder))
