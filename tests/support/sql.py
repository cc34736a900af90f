"""Helpers for validating query results against their reference SQL definitions."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.support.frames import sort_rows
from tillhouse.queries.definitions import SQL_FOLDER, load_definitions

SQL_DEFINITIONS = load_definitions(SQL_FOLDER)


def run_sql(sql: str, folder: Path, **table_overrides: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB over a folder of extracts, substituting any ``table_overrides``."""
    with duckdb.connect() as connection:
        for file in folder.glob("*.parquet"):
            if file.stem not in table_overrides:
                connection.execute(
                    f"CREATE VIEW {file.stem} AS FROM read_parquet('{file}')"
                )
        for name, table in table_overrides.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )
