"""Parquet tables with atomic commits.

Spark writes every change to a new directory. Only after the write completes is a small version
file published, listing the paths that now make up the table::

    fact_sales/_write=3f2a/order_year=2025/order_month=6/part-00000.parquet
    fact_sales/_versions/0000000002.json

Data files are immutable. Readers never see a partial write, a job can overwrite the table it is
reading, and a failed job leaves the table unchanged. Writers use optimistic concurrency control:
on a version conflict, appends and rewrites are retried, and any other operation fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructType

from tillhouse.storage import files

WRITE_FOLDER = "_write"
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Unlike Spark's default codec, zstd also compresses IDs, timestamps and hex-encoded hashes.
COMPRESSION = "zstd"
# IDs and timestamps quickly overflow the small dictionary, so Parquet v2 falls back to delta encoding.
ENCODING = {"parquet.writer.version": "v2", "parquet.dictionary.page.size": 64 * 1024}
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed version."""


class WriteStep(NamedTuple):
    """A numbered unit of work from one writer, such as a streaming micro-batch.

    The step is committed atomically with its rows, so after a crash the writer can check whether
    it was already applied.
    """

    writer: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's metadata after ``number`` commits.

    Attributes:
        paths: The data directories or files in the snapshot.
        steps: The last step committed by each writer.
        inputs: The upstream table versions the rows were derived from, if the writer provided them.
    """

    number: int = 0
    fields: Sequence[dict] = ()
    partition_by: Sequence[str] = ()
    paths: Sequence[str] = ()
    steps: Mapping[str, int] = field(default_factory=dict)
    inputs: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields})

    def includes(self, step: WriteStep | None) -> bool:
        return (
            step is not None
            and self.steps.get(step.writer, step.number - 1) >= step.number
        )


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path`` with a target file size of ``file_bytes``.

    Write methods return the number of rows written.
    """

    spark: SparkSession
    path: str
    file_bytes: int = TARGET_FILE_BYTES
    inputs: Mapping[str, int] = field(default_factory=dict, compare=False)

    def built_from(self, inputs: Mapping[str, int]) -> Table:
        """Return a handle to this table that records ``inputs`` as the lineage of every write."""
        return replace(self, inputs=inputs)

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest. Version 0 is the state before the first write."""
        if number is None:
            number = files.find_last_file_number(self.spark, self._version_file)
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_file(number)))
        )

    def version_before(self, step: WriteStep) -> TableVersion:
        """Return the last version before ``step``, whether or not the step has been committed."""
        version = self.version()
        while version.includes(step):
            version = self.version(version.number - 1)
        return version

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self, version: TableVersion | None = None, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given or latest version, optionally restricted to a subset of its ``paths``."""
        version = version or self.version()
        if version.number == 0:
            raise MissingTableError(f"no table at {self.path}")
        paths = version.paths if paths is None else paths
        reader = self.spark.read.schema(version.schema.add(WRITE_FOLDER, StringType()))
        df = reader.option("basePath", self.path).parquet(*self.locate(paths))
        return df.select(*(f"`{name}`" for name in version.schema.names))

    def locate(self, paths: Sequence[str]) -> list[str]:
        return [f"{self.path}/{path}" for path in paths]

    def paths_without(
        self, version: TableVersion, removed_files: Sequence[str]
    ) -> list[str]:
        """Return the version's paths minus ``removed_files``, expanding affected folders to files."""
        affected_folders = {path.partition("/")[0] for path in removed_files}
        folders_to_expand = [path for path in version.paths if path in affected_folders]
        expanded_files = map(
            relative_path, self.read(version, folders_to_expand).inputFiles()
        )
        return sorted(
            {*version.paths, *expanded_files} - {*folders_to_expand, *removed_files}
        )

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        step: WriteStep | None = None,
        cluster_by: Sequence[str] = (),
        arranged: bool = False,
    ) -> int:
        """Overwrite the table's data and schema with ``rows``.

        With ``cluster_by``, each file in a partition holds one sorted range of those columns.
        Set ``arranged`` if the rows are already range-partitioned by a key, to write them as is.
        """
        if cluster_by and not arranged:
            rows = cluster_by_range(rows, [*partition_by, *cluster_by])
        elif partition_by and not arranged:
            # Rebalance so tasks don't each write to every partition; large partitions are still split.
            rows = rows.hint("rebalance", *partition_by)
        base = replace(self.version(), fields=(), partition_by=partition_by)
        return self.commit(base, rows, keep=(), step=step)

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        step: WriteStep | None = None,
        constants: Mapping[str, object] | None = None,
    ) -> int:
        """Append ``rows``. New columns are added to the schema and are null in existing rows.

        ``constants`` are literal columns added to every row. If they cover the partition columns,
        tasks skip the pre-write sort regardless of the session configuration.
        """

        def commit_append(base: TableVersion) -> int:
            if base.number == 0:
                base = replace(base, partition_by=partition_by)
            return self.commit(
                base, rows, keep=base.paths, step=step, constants=constants
            )

        return self._on_newest(commit_append)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the table with ``transform`` if it exists, without losing concurrent appends."""
        if not self.exists():
            return 0
        return self._on_newest(
            lambda base: self.commit(base, transform(self.read(base)), keep=())
        )

    def commit(
        self,
        base: TableVersion,
        rows: DataFrame,
        keep: Sequence[str],
        step: WriteStep | None = None,
        constants: Mapping[str, object] | None = None,
    ) -> int:
        """Commit the next version after ``base``, containing the paths in ``keep`` plus ``rows``.

        This is a no-op if ``base`` already includes ``step``, which makes retries idempotent.
        """
        if base.includes(step):
            return 0
        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        if constants:
            # Add literals after observe(), or Spark cannot tell they are constant and sorts by them.
            observed_df = observed_df.withColumns(
                {name: lit(value) for name, value in constants.items()}
            )
        schema = _merge_schemas(base.schema, observed_df.schema)
        folders = self._write(observed_df, base.partition_by)
        rows_written = observation.get["rows"]

        version = TableVersion(
            number=base.number + 1,
            fields=schema.jsonValue()["fields"],
            partition_by=base.partition_by,
            paths=[*keep, *folders] if rows_written else keep,
            steps={**base.steps, step.writer: step.number} if step else base.steps,
            inputs=self.inputs,
        )
        files.publish_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        return rows_written

    def _write(self, rows: DataFrame, partition_by: Sequence[str]) -> list[str]:
        """Write ``rows`` as uncommitted data files and return the folders that contain them."""
        folder = generate_folder_name()
        write_parquet_files(rows, f"{self.path}/{folder}", partition_by)
        return [folder]

    def _on_newest(self, commit: Callable[[TableVersion], int]) -> int:
        """Run ``commit`` against the latest version, retrying on concurrent write conflicts."""
        while True:
            base = self.version()
            try:
                return commit(base)
            except FileExistsError:
                if self.version().number == base.number:
                    raise

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def generate_folder_name() -> str:
    """Return a globally unique folder name for a write."""
    return f"{WRITE_FOLDER}={uuid.uuid4().hex}"


def write_parquet_files(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` as Parquet to a new folder.

    By default, each task sorts its rows by partition before writing. Concurrent output writers
    avoid the sort by keeping one file open per partition. The setting is session-wide, so it is
    enabled only if not already configured, and is left on because other writes may be in progress.
    """
    conf = rows.sparkSession.conf
    if partition_by and conf.get(OPEN_FILES_SETTING, None) is None:
        conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    writer = rows.write.options(**ENCODING)
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=COMPRESSION
    )


def cluster_by_range(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``rows`` so that each output file holds one range of ``columns``."""
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def relative_path(url: str) -> str:
    """Convert a data file URL reported by Spark to a path relative to the table root."""
    path = unquote(url)
    return path[path.rindex(f"/{WRITE_FOLDER}=") + 1 :]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raise ``TypeError`` if a column changes type."""
    types = {column.name: column.dataType.simpleString() for column in existing}
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if types.get(column.name, incoming_type) != incoming_type:
            raise TypeError(
                f"column {column.name} is {types[column.name]}, not {incoming_type}"
            )
    return StructType(
        [*existing, *(column for column in incoming if column.name not in types)]
    )
