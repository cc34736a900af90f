"""Small-file compaction for tables."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, struct

from tillhouse.functions.text import pack_digest, unpack_digest
from tillhouse.operators.frames import union_all, add_missing_columns
from tillhouse.storage.table import Table, TableVersion, relative_path

FILE_METADATA_COLUMNS = ("_metadata.file_path", "_metadata.file_size")


def data_files(table: Table, version: TableVersion) -> DataFrame:
    """List each data file's partition values, path and size without reading its contents."""
    reader = table.spark.read.format("binaryFile").option("basePath", table.path)
    files_df = add_missing_columns(
        reader.load(table.locate(version.paths)), version.schema
    )
    return files_df.select(*version.partition_by, *FILE_METADATA_COLUMNS)


def compact(
    table: Table, cluster_by: Sequence[str], digest_columns: Sequence[str] = ()
) -> int:
    """Compact each partition's small files to the target file size without changing any rows.

    Output files are sorted by ``cluster_by``, so Parquet statistics enable data skipping on those
    columns. Files of at least half the target size are not rewritten, which keeps reruns cheap.
    Readers see the old files until all new ones are complete. ``digest_columns`` are string
    columns that mostly hold digests; they are packed to half their size for the shuffle and sort.
    """
    base = table.version()
    small_files: dict[tuple, dict[str, int]] = defaultdict(dict)
    small_files_df = data_files(table, base).filter(
        col("file_size") < table.file_bytes / 2
    )
    for *partition, url, size in small_files_df.collect():
        small_files[tuple(partition)][relative_path(url)] = size

    single_output_files, multi_output_files = {}, {}
    for file_sizes in small_files.values():
        if len(file_sizes) > 1:
            fits_in_one_file = sum(file_sizes.values()) <= table.file_bytes
            (single_output_files if fits_in_one_file else multi_output_files).update(
                file_sizes
            )

    sort_by = [*base.partition_by, *cluster_by]
    packed_columns = {
        name: pack_digest(name) for name in digest_columns if name not in sort_by
    }
    dfs = []
    if single_output_files:
        df = table.read(base, list(single_output_files)).withColumns(packed_columns)
        dfs.append(
            _repartition_one_task_per_partition(df, base.partition_by, len(small_files))
        )
    if multi_output_files:
        num_files = math.ceil(sum(multi_output_files.values()) / table.file_bytes)
        df = table.read(base, list(multi_output_files)).withColumns(packed_columns)
        dfs.append(df.repartitionByRange(num_files, *sort_by))
    if not dfs:
        return 0
    retained_paths = table.paths_without(
        base, [*single_output_files, *multi_output_files]
    )
    compacted_df = union_all(dfs).sortWithinPartitions(*sort_by)
    compacted_df = compacted_df.withColumns(
        {name: unpack_digest(name) for name in packed_columns}
    )
    return table.built_from(base.inputs).commit(base, compacted_df, retained_paths)


def _repartition_one_task_per_partition(
    df: DataFrame, partition_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Assign up to ``num_partitions`` table partitions one task each, avoiding hash collisions."""
    if not partition_by:
        return df.repartition(1)
    df = df.withColumn("_folder", struct(*partition_by))
    # This global window only processes one row per table partition.
    task_id = row_number().over(Window.orderBy("_folder")) - 1
    task_ids_df = df.select("_folder").distinct().withColumn("_task", task_id)
    assigned_df = df.join(broadcast(task_ids_df), "_folder").drop("_folder")
    return assigned_df.repartitionById(num_partitions, "_task").drop("_task")
