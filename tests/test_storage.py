from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, sha2, when

from tests.support.frames import create_df, values
from tillhouse.operators.keys import KeySet
from tillhouse.storage import merge
from tillhouse.storage.compaction import compact, data_files
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import MissingTableError, WriteStep, Table, relative_path

SCHEMA = "id bigint, note string"


@pytest.fixture
def table(lake) -> Table:
    return lake.table("silver", "things")


def create_range_df(start: int, end: int, files: int = 1) -> DataFrame:
    df = SparkSession.active().range(start, end, numPartitions=files)
    return df.withColumn("note", lit("old"))


def list_data_files(table: Table) -> set[str]:
    return set(map(relative_path, table.read().inputFiles()))


class TestTable:
    def test_read_raises_for_missing_table_but_not_for_empty_table(self, table):
        with pytest.raises(MissingTableError):
            table.read()
        assert table.replace(create_df(SCHEMA, []), ["note"]) == 0
        assert table.read().columns == ["id", "note"]
        assert table.read().isEmpty()

    def test_self_overwrite_preserves_previous_versions(self, table):
        table.replace(create_range_df(0, 2))
        assert table.replace(table.read().select((col("id") + 5).alias("shifted"))) == 2
        assert values(table.read()) == [5, 6]
        assert values(table.read(table.version(1)), "id") == [0, 1]

    def test_failed_write_leaves_table_unchanged(self, table):
        table.replace(create_range_df(0, 2))
        failing_expr = when(col("id") < 99, "new").otherwise(
            raise_error("disk on fire")
        )
        with pytest.raises(PySparkException, match="disk on fire"):
            table.append(
                create_range_df(0, 100, files=8).withColumn("note", failing_expr)
            )
        assert values(table.read()) == [(0, "old"), (1, "old")]

    def test_hex_hashes_compress_to_near_binary_size(self, table):
        table.replace(
            create_range_df(0, 5000).select(
                sha2(col("id").cast("string"), 256).alias("h")
            )
        )
        assert sum(values(data_files(table, table.version()), "file_size")) < 5000 * 40

    def test_write_steps_are_idempotent_per_writer(self, table):
        steps = (
            WriteStep("a", 0),
            WriteStep("a", 0),
            WriteStep("b", 0),
            WriteStep("a", 1),
            WriteStep("a", 0),
        )
        assert [table.append(create_range_df(0, 1), step=step) for step in steps] == [
            1,
            0,
            1,
            1,
            0,
        ]
        assert table.version_before(WriteStep("b", 0)).number == 1

    def test_commit_from_stale_version_fails(self, table):
        table.replace(create_range_df(0, 1))
        stale_version = table.version()
        table.append(create_range_df(1, 2))
        with pytest.raises(FileExistsError):
            table.commit(stale_version, create_range_df(2, 3), stale_version.paths)
        assert values(table.read(), "id") == [0, 1]

    def test_rewrite_retries_after_concurrent_append(self, table):
        table.append(create_range_df(0, 4))

        def filter_with_concurrent_append(df: DataFrame) -> DataFrame:
            if table.version().number == 1:
                table.append(create_range_df(4, 8))
            return df.filter("id % 2 = 1")

        table.rewrite(filter_with_concurrent_append)
        assert values(table.read(), "id") == [1, 3, 5, 7]

    def test_append_allows_new_columns_but_rejects_type_changes(self, table):
        table.append(create_df("id bigint, month int", [(1, 7)]), ["month"])
        table.append(
            create_df("extra string, month int, id bigint", [("new", None, 2)])
        )
        assert values(table.read()) == [(1, 7, None), (2, None, "new")]
        with pytest.raises(TypeError, match="id is bigint"):
            table.append(create_df("id string, month int", [("x", 7)]))


class TestMerge:
    @pytest.fixture(params=["few keys", "many keys"])
    def stored(self, request, table, monkeypatch) -> Table:
        """Write IDs 0 to 39 across four files, for both broadcast and non-broadcast merges."""
        table.replace(create_range_df(0, 40, files=4))
        if request.param == "many keys":
            monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 0)
        return table

    def test_upsert_rewrites_only_files_with_matching_keys(self, stored):
        files_before = list_data_files(stored)
        assert (
            merge.upsert_into(stored, create_df(SCHEMA, [(3, None), (50, "new")]), "id")
            == 2
        )
        merge.upsert_into(
            stored, create_df(f"{SCHEMA}, extra int", [(4, "wider", 1)]), "id"
        )

        expected = {key: ("old", None) for key in range(40)}
        expected |= {3: (None, None), 4: ("wider", 1), 50: ("new", None)}
        assert values(stored.read()) == [(key, *rest) for key, rest in expected.items()]
        assert len(files_before & list_data_files(stored)) == 3

    def test_replace_keys_supports_deletes_and_multiple_rows_per_key(self, stored):
        keys = KeySet(create_df("id bigint", [(key,) for key in (*range(11), 10)]))
        for _ in range(2):
            source_df = create_df(SCHEMA, [(10, "a"), (10, "b"), (99, "c")])
            merge.replace_keys(stored, keys, source_df, step=WriteStep("stream", 0))
        unchanged_rows = [(key, "old") for key in range(11, 40)]
        assert values(stored.read()) == [
            (10, "a"),
            (10, "b"),
            *unchanged_rows,
            (99, "c"),
        ]

    def test_replace_keys_allows_new_columns_and_counts_only_source_rows(self, stored):
        source_df = create_df("id bigint, extra int", [(3, 1)])
        assert (
            merge.replace_keys(stored, KeySet(source_df.select("id")), source_df) == 1
        )
        assert values(stored.read().filter("id IN (3, 4)")) == [
            (3, None, 1),
            (4, "old", None),
        ]

    @pytest.mark.parametrize("incoming", [[], [(40, "old")]])
    def test_upsert_with_no_matching_keys(self, stored, incoming):
        merge.upsert_into(stored, create_df(SCHEMA, incoming), "id")
        assert values(stored.read(), "id") == list(range(40 + len(incoming)))


class TestCompaction:
    @pytest.mark.parametrize(
        ("file_bytes", "expected_files"), [(10**8, {1}), (20_000, {2, 3, 4})]
    )
    def test_merges_and_sorts_files_without_changing_data(
        self, table, file_bytes, expected_files
    ):
        table = replace(table, file_bytes=file_bytes)
        df = create_range_df(0, 8000, files=8)
        table.append(
            df.withColumns({"day": F.hash("id"), "month": col("id") % 2}), ["month"]
        )
        before_df = table.read()

        assert compact(table, ["day"]) == 8000
        assert values(table.read()) == values(before_df)
        file_counts_df = data_files(table, table.version()).groupBy("month").count()
        assert set(values(file_counts_df, "count")) <= expected_files
        for file in list_data_files(table):
            days = pq.ParquetFile(Path(table.path, file)).read()["day"].to_pylist()
            assert days == sorted(days)

    def test_skips_already_compacted_table(self, table):
        table.append(create_range_df(0, 40, files=4))
        assert [compact(table, ["id"]) for _ in range(2)] == [40, 0]


def test_journal_returns_latest_revision_per_key(spark, tmp_path):
    journal = Journal(
        spark, str(tmp_path / "log"), "name string, at timestamp_ntz", key="name"
    )
    assert journal.read().isEmpty()
    journal.add({"name": "a", "at": datetime(2025, 1, 1, 0, 0, 0, 1), "revision": 2})
    journal.add({"name": "a", "revision": 1}, {"name": "b", "revision": 1})
    assert values(journal.read()) == [("a", "2025-01-01 00:00:00.000001"), ("b", None)]
