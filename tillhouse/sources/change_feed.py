"""Parsing of order CDC messages: JSON from the database log, delivered by a message broker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    is_variant_null,
    schema_of_variant,
    when,
)

from tillhouse.functions.json_text import STRICT_JSON_OPTIONS, is_single_json_object

CHANGE_FEED = "order_change_feed"
MESSAGE_SCHEMA = (
    "message_id bigint, order_id bigint, enqueued_at timestamp_ntz, body string"
)

OK = "ok"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"
INVALID = "invalid"
UPSERT_OPS, DELETE_OP = ("c", "u"), "d"

# CDC metadata columns on a silver order, taken from the message that set its current state.
LOG_POSITION = ("_lsn", "_message_id")
DELETED = "_deleted"

# String fields also accept JSON numbers. Where numbers must be rejected and a format check
# cannot detect them, use a variant, which preserves the JSON type.
BODY_SCHEMA = """
    op string, lsn bigint,
    after struct<
        order_number string, customer_id bigint, store_id bigint, order_date string,
        status variant, total_amount variant, payment_method string, last_modified string>"""

AMOUNT_PATTERN = r"^-?\d{1,10}(\.\d{1,2})?\z"
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def parse_messages(messages: DataFrame) -> DataFrame:
    """Classify each message in a ``verdict`` column and add typed change columns if it is ``ok``.

    A ``tombstone`` has a null body. A ``malformed`` body is not a single complete JSON object. An
    ``invalid`` one lacks a known operation, an LSN or, except for deletes, a valid order. Bad
    input never raises an error, unknown fields are ignored, and values are not cleaned.
    """
    after = col("_change.after")
    order_columns = {
        "order_number": after["order_number"],
        "customer_id": after["customer_id"],
        "store_id": after["store_id"],
        "order_date": _cast_if_matches(
            after["order_date"], TIME_PATTERN, "timestamp_ntz"
        ),
        "status": _variant_as_string(after["status"]),
        "total_amount": _cast_if_matches(
            _variant_as_string(after["total_amount"]), AMOUNT_PATTERN, "decimal(12,2)"
        ),
        "payment_method": after["payment_method"],
        "last_modified": _cast_if_matches(
            after["last_modified"], TIME_PATTERN, "timestamp_ntz"
        ),
    }
    is_amount_null = after["total_amount"].isNull() | is_variant_null(
        after["total_amount"]
    )
    is_valid_order = is_amount_null | col("total_amount").isNotNull()
    for name in ("customer_id", "store_id", "order_date", "status"):
        is_valid_order &= col(name).isNotNull()

    op = col("_change.op")
    lsn = col("_change.lsn")
    parse_status = (
        when(col("body").isNull(), TOMBSTONE)
        .when(~is_single_json_object(col("body")), MALFORMED)
        .when(
            lsn.isNotNull()
            & ((op == DELETE_OP) | (op.isin(*UPSERT_OPS) & is_valid_order)),
            OK,
        )
        .otherwise(INVALID)
    )
    is_ok = col("verdict") == OK
    return (
        messages.withColumn(
            "_change", from_json("body", BODY_SCHEMA, STRICT_JSON_OPTIONS)
        )
        .withColumns(order_columns)
        .withColumn("verdict", parse_status)
        .select(
            *messages.columns,
            "verdict",
            when(is_ok, op).alias("op"),
            when(is_ok, lsn).alias("lsn"),
            *(
                when(is_ok & (op != DELETE_OP), col(name)).alias(name)
                for name in order_columns
            ),
        )
    )


def _variant_as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))
