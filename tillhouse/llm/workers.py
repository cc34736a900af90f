"""Run the library's vectorized code in the executors' Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.llm.corpus import text_or_empty
from tillhouse.session import scratch_folder
from tillhouse.storage.files import write_bytes_atomically

Batches = Iterator[pa.RecordBatch]

# Vectorized code needs tens of bytes of memory per byte of text, so limit the input per call.
SLICE_BYTES = 2 << 20

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors, so workers can import it without installing it."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(tillhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    zip_path = f"{scratch_folder(spark, 'library')}.zip"
    write_bytes_atomically(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    splits = (np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist()
    return list(map(slice, [0, *splits], [*splits, len(texts)]))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of the text column as an Arrow UDF, treating null text as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        with _release_arrow_memory():
            return pa.concat_arrays(
                [func(texts[rows]) for rows in slice_by_bytes(texts)]
            )

    ship_library(spark)
    return arrow_udf(process_batch, return_type)(text_or_empty())


def map_arrow_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""

    def process_partition(batches: Batches) -> Batches:
        with _release_arrow_memory():
            yield from func(batches)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


@contextmanager
def _release_arrow_memory() -> Iterator[None]:
    """Release unused Arrow pool memory on exit, which a reused worker would otherwise retain."""
    yield
    pa.default_memory_pool().release_unused()
