"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, using the session's storage credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def find_last_file_number(spark: SparkSession, path_of: Callable[[int], str]) -> int:
    """Return the highest file number, or 0, without listing. Assumes gapless numbering from 1."""

    def is_missing(number: int) -> bool:
        return not exists(spark, path_of(number))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last file in sort order matching the glob ``pattern``, if any."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file or folder ``draft`` to ``path``, which must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(_locate(spark, draft)[1], hadoop_path):
        raise FileExistsError(path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    publish(spark, temp_path, path)
