"""The source interface and an implementation backed by a folder of Parquet extracts."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import instant
from tillhouse.sources.tables import SourceTable, landed_by
from tillhouse.storage import files
from tillhouse.storage.table import MissingTableError


class Source(Protocol):
    """A system that source tables can be extracted from."""

    system: str

    def extract(self, table: SourceTable, since: datetime | None = None) -> DataFrame:
        """Read the table with its actual schema rather than the declared one.

        Rows that changed before ``since`` may be skipped as an optimization.
        """


@dataclass(frozen=True)
class ExtractFolder:
    """A folder that holds each table as a file or folder named ``<table>.parquet``."""

    spark: SparkSession
    path: str
    visible_until: datetime | None = None
    system: str = "order_database_extracts"

    def as_it_was(self, as_of: datetime) -> ExtractFolder:
        """Return a point-in-time view of the folder, for running a load as of an earlier time."""
        return replace(self, visible_until=as_of)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given DDL ``schema``, or infer the schema from its files."""
        return self.spark.read.load(self._locate(name), "parquet", schema)

    def declared(self, table: SourceTable) -> DataFrame:
        """Read a source table with its declared schema."""
        return self._visible(self.read(table.name, table.schema))

    def extract(self, table: SourceTable, since: datetime | None = None) -> DataFrame:
        """Read only the files that contain changes, merging their schemas."""
        location = self._locate(table.name)
        reader = self.spark.read.option("mergeSchema", True)
        if since is None or not files.is_folder(self.spark, location):
            return self._visible(reader.parquet(location))
        changed_files = self._files_changed(table, since)
        if not changed_files:
            return self.declared(table).limit(0)
        return self._visible(
            reader.option("basePath", location).parquet(*changed_files)
        )

    def _files_changed(self, table: SourceTable, since: datetime) -> list[str]:
        """Find changed files by scanning one column, as ``timestamp_ntz`` has no data skipping."""
        changed_at = col(table.changed_at)
        df = self.declared(table).filter(
            (changed_at >= instant(since)) | changed_at.isNull()
        )
        return [
            unquote(url)
            for (url,) in df.select("_metadata.file_path").distinct().collect()
        ]

    def _locate(self, name: str) -> str:
        location = f"{self.path}/{name}.parquet"
        if not files.exists(self.spark, location):
            raise MissingTableError(f"no table at {location}")
        return location

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(landed_by(self.visible_until)) if self.visible_until else df
