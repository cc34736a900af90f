"""Append-only record logs, written without a Spark job and read as DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.functions.records import JSON_OPTIONS, Record, records_to_df, to_json
from tillhouse.operators.dedup import latest_per_key
from tillhouse.storage import files
from tillhouse.storage.table import WriteStep, Table, TableVersion, cluster_by_range

REVISION = "revision"
COMPACTING = "folding"


@dataclass(frozen=True)
class Journal:
    """A log with a DDL ``schema``, storing compacted records in Parquet and recent ones in JSON.

    New files are written to the highest-numbered folder. ``fold`` rolls over to a new folder and
    compacts the earlier ones into the Parquet table, after which readers skip them.

    If ``key`` is set, a record supersedes those with the same key and a lower ``revision``. This
    allows closing a running job's entry or advancing a watermark without modifying any file.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str | None = None

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def add(self, *records: Record) -> None:
        lines = "".join(to_json(record) + "\n" for record in records)
        name = uuid.uuid4().hex
        self._write(
            lambda folder: files.publish_text(
                self.spark, f"{folder}/{name}.json", lines
            )
        )

    def add_rows(self, df: DataFrame) -> None:
        """Import records that were previously stored elsewhere."""
        self._write(
            lambda folder: df.write.options(**JSON_OPTIONS).json(folder, mode="append")
        )

    def read_with_revisions(self) -> DataFrame:
        return self._read(self._folded.version(), self._last_folder())

    def read(self) -> DataFrame:
        return self.read_with_revisions().drop(REVISION)

    def fold(self, predicate: Column, sort_column: str) -> int:
        """Compact atomically into sorted files, retaining and counting ``predicate`` matches."""
        if not self.exists():
            return 0
        base = self._folded.version()
        last_index = self._last_folder()
        files.make_folder(self.spark, self._folder(last_index + 1))
        df = cluster_by_range(
            self._read(base, last_index).filter(predicate), [sort_column]
        )
        return self._folded.commit(
            base, df, keep=(), step=WriteStep(COMPACTING, last_index)
        )

    @property
    def _folded(self) -> Table:
        return Table(self.spark, f"{self.path}/_folded")

    def _folder(self, index: int) -> str:
        return f"{self.path}/_later/{index}" if index else self.path

    def _last_folder(self) -> int:
        return files.find_last_file_number(self.spark, self._folder)

    def _write(self, write: Callable[[str], None]) -> None:
        """Write to the latest folder, retrying if a concurrent compaction may have missed it."""
        written_index = None
        while (last_index := self._last_folder()) != written_index:
            write(self._folder(last_index))
            written_index = last_index

    def _read(self, compacted: TableVersion, last_index: int) -> DataFrame:
        schema = f"{self.schema}, {REVISION} bigint"
        if not self.exists():
            return records_to_df(self.spark, [], schema)
        folders = map(
            self._folder, range(compacted.steps.get(COMPACTING, -1) + 1, last_index + 1)
        )
        df = self.spark.read.schema(schema).options(**JSON_OPTIONS).json(list(folders))
        if compacted.number:
            df = df.unionByName(self._folded.read(compacted), allowMissingColumns=True)
        return latest_per_key(df, [self.key], [REVISION]) if self.key else df
