"""Convert small lists of Python records (rules, log entries, file checks) to Spark values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

Record = Mapping[str, Any]

# Spark's default JSON timestamp format only has millisecond precision.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def to_json(value: object) -> str:
    """Serialise to JSON that Spark parses with ``JSON_OPTIONS``. Handles datetimes and decimals."""

    def serialise(item: object) -> str:
        return (
            item.isoformat(timespec="microseconds")
            if isinstance(item, datetime)
            else str(item)
        )

    return json.dumps(value, default=serialise)


def record_array(records: Iterable[Record], schema: str) -> Column:
    """Return the records as a literal array of structs matching the DDL ``schema``."""
    return from_json(
        lit(to_json(list(records))), f"array<struct<{schema}>>", JSON_OPTIONS
    )


def records_to_df(
    spark: SparkSession, records: Iterable[Record], schema: str
) -> DataFrame:
    """Convert the records to a DataFrame that can be evaluated without a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(record_array(records, schema)))
