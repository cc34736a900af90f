"""Tests for parsing order CDC messages. The malformed and invalid payloads are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tests.support.frames import create_df, values
from tests.support.shop import change_body
from tillhouse.sources.change_feed import MESSAGE_SCHEMA, parse_messages

PAYLOAD_COLUMNS = (
    "op",
    "lsn",
    "customer_id",
    "store_id",
    "order_date",
    "status",
    "total_amount",
)
BODIES = {
    "tombstone": [None],
    "malformed": [
        "",
        "null",
        '"text"',
        f"[{change_body()}]",
        change_body()[:-1],
        change_body() + "}",
        change_body() + " trailing",
        change_body() + change_body(),
        change_body() + ",0]",
        change_body().replace('"', "'"),
    ],
    "invalid": [
        "{}",
        '{"op": "u", "lsn": 1}',
        '{"op": "c", "lsn": 1, "after": "text"}',
        '{"op": "c", "lsn": 1, "after": []}',
        *(change_body(op=op) for op in ("U", "u ", "r", None, 1)),
        *(change_body(lsn=lsn) for lsn in (None, "1", 1.5, 2**63, True)),
        *(change_body(customer_id=key) for key in (None, "1", 1.5, [1], {"id": 1})),
        *(change_body(status=status) for status in (None, 5, True, ["Shipped"])),
        *(
            change_body(total_amount=total)
            for total in (12.5, "", "1.005", "1e2", "1\n", "12345678901")
        ),
        change_body(order_date="2025-02-30T00:00:00"),
        change_body(order_date="2025-07-04T24:00:00"),
        change_body(order_date="2025-07-04 09:30:00"),
        change_body(order_date="2025-07-04T09:30:00Z"),
    ],
    "ok": [
        f" {change_body()}\n",
        change_body("c", 2**63 - 1, channel={"new": [1]}),
        change_body(total_amount=None, status=""),
        change_body(
            total_amount="-9999999999.9", last_modified="unreadable", order_number=7
        ),
        '{"after": 5, "op": "d", "lsn": -1}',
        '{"after": {"customer_id": {"id": [1]}}, "op": "d", "lsn": 1}',
    ],
}


def parse_bodies(*bodies: str | None) -> DataFrame:
    return parse_messages(
        create_df(MESSAGE_SCHEMA, [{"body": body} for body in bodies])
    )


@pytest.mark.parametrize("verdict", BODIES)
def test_classifies_messages_by_validity(verdict):
    parsed_df = parse_bodies(*BODIES[verdict])
    assert dict(values(parsed_df, "body", "verdict")) == dict.fromkeys(
        BODIES[verdict], verdict
    )
    if verdict != "ok":
        assert set(values(parsed_df, *PAYLOAD_COLUMNS)) == {
            (None,) * len(PAYLOAD_COLUMNS)
        }


def test_casts_payload_fields_without_cleaning():
    assert values(
        parse_bodies(change_body("u", 8, status=" shipped "), change_body("d", 9)),
        *PAYLOAD_COLUMNS,
    ) == [
        ("d", 9, None, None, None, None, None),
        ("u", 8, 1, 1, "2025-07-04 09:30:00", " shipped ", "12.50"),
    ]
