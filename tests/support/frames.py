"""Small tables from Python values, and results back as Python values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[Mapping[str, Any] | Sequence[Any]]


def arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Times, dates and decimals can be given as text. What a mapping leaves out is null."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    columns = [pa.array([row.get(field.name) for row in records]) for field in fields]
    return pa.table(columns, names=fields.names).cast(fields)


def create_df(schema: str, rows: Rows) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def sort_rows(rows: Iterable[Sequence[Any]]) -> list[tuple]:
    """The rows sorted, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def values(rows: DataFrame, *columns: str) -> list:
    """The sorted rows, with times and decimals as text. One column gives plain values."""

    def plain(value: Any) -> Any:
        return (
            str(value).removesuffix(" 00:00:00")
            if isinstance(value, date | Decimal)
            else value
        )

    found = sort_rows(rows.select(*columns or "*").collect())
    return [plain(row[0]) if len(row) == 1 else tuple(map(plain, row)) for row in found]


@contextmanager
def configured(options: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session for a while."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name) for name in options}
    try:
        for name, value in options.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)
