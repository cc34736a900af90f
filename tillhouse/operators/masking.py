"""PII masking with deterministic hashes, so masked columns remain joinable."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.text import sha256_hex

MASKED = "masked"


def mask_columns(df: DataFrame, columns: Iterable[str], salt: str = "") -> DataFrame:
    """Replace ``columns`` with their SHA-256 hashes, preserving nulls and skipping missing columns.

    Clean and validate first, since neither works on a hash. Without a ``salt`` the hashes can
    be joined across systems, but short values such as phone numbers can be brute-forced.
    """
    existing = set(df.columns)
    return df.withColumns(
        {name: sha256_hex(col(name), salt) for name in columns if name in existing}
    )


def mark_masked(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Tag ``columns`` as masked in the schema metadata, which is persisted with the table."""
    for name in set(columns) & set(df.columns):
        df = df.withMetadata(name, {MASKED: True})
    return df


def masked_in(schema: StructType) -> set[str]:
    """Return the names of the columns tagged by ``mark_masked``."""
    return {field.name for field in schema if field.metadata.get(MASKED)}
