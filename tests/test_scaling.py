"""Test the optimizations for large and skewed data using small datasets."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    when,
)

from tests.support.awkward import write_edge_case_extracts
from tests.support.frames import configured, create_df, values
from tests.support.shop import (
    customer,
    extracts,
    line,
    order,
    product,
    raw,
    write_parquet,
)
from tests.support.sql import SQL_DEFINITIONS, assert_same_rows, run_sql
from tillhouse.catalog import GOLD_TABLES, ExtractCatalog, LakeCatalog
from tillhouse.functions.dates import date_literal
from tillhouse.functions.text import pack_digest, unpack_digest
from tillhouse.jobs.bronze import append_extract
from tillhouse.jobs.gold import FACT, KPIS, build_fact, build_table
from tillhouse.jobs.silver import load_from_bronze, load_table, run_silver
from tillhouse.operators.dedup import (
    latest_per_key_clustered,
    latest_per_key,
    find_candidate_duplicate_keys,
    range_partition_versions,
)
from tillhouse.operators.joins import KeyRanges, lookup
from tillhouse.operators.keys import KeySet, count_distinct_keys
from tillhouse.operators.upsert import upsert
from tillhouse.plans.history import customer_history
from tillhouse.plans.kpis import monthly_kpis
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.quality.checks import bind_rule
from tillhouse.quality.evaluation import compute_check_counts
from tillhouse.quality.standard_rules import standard_rules
from tillhouse.queries import all_queries
from tillhouse.session import materialize, run_concurrently, shared_folder
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.sources.tables import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS, landed_by
from tillhouse.storage.compaction import compact
from tillhouse.storage.merge import merge_into, replace_keys, upsert_into
from tillhouse.storage.table import OPEN_FILES_SETTING, Table
from tillhouse.streaming.customers import maintain_history
from tillhouse.streaming.facts import LIVE_FACT_TABLE, LIVE_FACT_COLUMNS, maintain_fact
from tillhouse.streaming.ingest import ingest_files
from tillhouse.streaming.micro_batch import read_file_stream
from tillhouse.streaming.replay import Archive, replay

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
# These settings make Spark plan megabyte-sized inputs as it would terabyte-sized ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}
# Queries that take a different code path for hot keys, high key cardinality or large tables.
SIZE_DEPENDENT = (
    "stream_customers_scd2",
    "stream_fact_sales",
    "stream_order_kpis",
    "stream_change_feed_merge",
    "fact_sales_month_refresh",
    "lake_incremental_facts",
    "customer_erasure",
    "customers_scd2_merge",
    "order_lines_upsert",
    "scd2_change_log",
    "sales_by_tier_at_order_time",
    "row_metrics_series",
    "late_rows_audit",
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by its first file scan."""
    with configured({"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffles(df: DataFrame, column: str) -> int:
    """Return the number of shuffles in the physical plan that include ``column``."""

    def count_exchanges(node) -> int:
        children = node.children()
        child_count = sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )
        return child_count + (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )

    with configured({"spark.sql.adaptive.enabled": "false", **LARGE_SCALE_CONF}):
        return count_exchanges(df.select("*")._jdf.queryExecution().executedPlan())


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` with auto-broadcast disabled and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        children = node.children()
        metric = node.metrics().get("shuffleBytesWritten")
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    with configured({"spark.sql.adaptive.enabled": "false", **LARGE_SCALE_CONF}):
        df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def get_write_stage_memory(spark: SparkSession, job_group: str) -> list[int]:
    """Return the peak execution memory in bytes of each stage in ``job_group`` that wrote rows."""
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = [stage_id for job in jobs for stage_id in job.stageIds]
    stage_attempts = [
        context.statusStore().stageData(stage_id, False, None, False, None)
        for stage_id in stage_ids
    ]
    # In a long session, the status store evicts skipped stages first, even recent ones. They wrote no rows.
    stages = [attempts.last() for attempts in stage_attempts if attempts.nonEmpty()]
    return [stage.peakExecutionMemory() for stage in stages if stage.outputRecords()]


@contextmanager
def shuffles_in_writes(column: str) -> Iterator[list[int]]:
    """Record how many times ``column`` is shuffled in each table write that includes it."""
    counts, original_commit = [], Table.commit

    def commit_spy(table, base, df, *args, **kwargs) -> int:
        if column in df.columns:
            counts.append(count_shuffles(df, column))
        return original_commit(table, base, df, *args, **kwargs)

    with patch.object(Table, "commit", commit_spy):
        yield counts


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(300_000, numPartitions=20).withColumn("key", key)


@pytest.fixture
def shop(tmp_path) -> ExtractCatalog:
    """Return a catalog covering three months, with two orders per month and two lines per order."""
    orders = [order(key, f"2025-0{1 + key // 2}-15") for key in range(6)]
    lines = [line(key, order_id=key // 2) for key in range(12)]
    return ExtractCatalog(
        extracts(tmp_path / "shop", sales_orders=orders, sales_order_lines=lines)
    )


@pytest.fixture
def in_place(monkeypatch) -> Iterator[None]:
    """Enable in-place deduplication at any row count and read each file in its own task."""
    monkeypatch.setattr("tillhouse.operators.dedup.MIN_IN_PLACE_ROWS", 0)
    with configured({"spark.sql.files.maxPartitionBytes": "4m"}):
        yield


@pytest.fixture
def nightly_lines(tmp_path) -> DataFrame:
    """Read six files of 20 new lines. Each later file also voids the previous file's first new line."""
    for night in range(6):
        day, first_id = f"2025-01-1{night}", night * 20
        voided = [line(first_id - 20, day, quantity=0)] if night else []
        lines = [*voided, *(line(key, day) for key in range(first_id, first_id + 20))]
        write_parquet(
            tmp_path / "nights" / f"{night}.parquet", ORDER_LINES.schema, lines
        )
    return SparkSession.active().read.parquet(str(tmp_path / "nights"))


def test_lookup_splits_hot_key_across_tasks_with_deduplicated_right_side(skewed):
    lookup_df = latest_per_key(skewed, ["key"], ["id"]).withColumnRenamed(
        "id", "newest"
    )
    with configured(LARGE_SCALE_CONF):
        by_partition = lookup(skewed, lookup_df, "key").groupBy(spark_partition_id())
        sizes = [
            row[1] for row in by_partition.agg(F.count("newest"), F.sum("id")).collect()
        ]
    assert sum(sizes) == 300_000
    assert max(sizes) < 30_000


def test_lookup_shuffle_size_is_close_to_plain_join(spark):
    left_df, right_df = (
        materialize(spark.range(count, numPartitions=2)) for count in (50_000, 40_000)
    )
    baseline_bytes = measure_shuffle_bytes(left_df.join(right_df, "id", "left"))
    assert measure_shuffle_bytes(lookup(left_df, right_df, "id")) < 1.1 * baseline_bytes


def test_large_scale_code_paths_match_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.timeline.HOT_KEY_ROWS", 8)
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 25)
    folder = write_edge_case_extracts(tmp_path, seed=2)

    def assert_matches_sql(name: str) -> None:
        result = all_queries()[name](spark, str(folder))
        assert_same_rows(result.toArrow(), run_sql(SQL_DEFINITIONS[name], folder))

    with configured({COALESCE_PARTITIONS_KEY: "false"}):
        run_concurrently(spark, assert_matches_sql, SIZE_DEPENDENT)


def test_latest_per_key_applies_window_group_limit_before_shuffle(skewed):
    _, before_shuffle = get_executed_plan(
        latest_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "name",
    [
        "cohort_matrix",
        "daily_sales_calendar",
        "dashboard_overview",
        "kpi_series",
        "run_window_stats",
        "sales_by_customer_profile",
        "sales_by_tier_at_order_time",
    ],
)
def test_reports_avoid_forced_broadcasts_cartesian_joins_and_python_udfs(
    spark, samples, name
):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(all_queries()[name](spark, str(samples / "sf0.001")))
    assert [
        node for node in ("Broadcast", "Cartesian", "EvalPython") if node in plan
    ] == []


def test_report_prunes_unused_columns(spark, samples, capsys):
    all_queries()["sales_by_category_month"](spark, str(samples / "sf0.001")).explain(
        "formatted"
    )
    scans = [
        text for text in capsys.readouterr().out.splitlines() if "ReadSchema" in text
    ]
    assert len(scans) == 3
    assert not any(
        name in scan for scan in scans for name in ("notes", "brand", "created_at")
    )


def test_overview_from_extracts_reuses_orders_shuffle(spark, samples):
    overview = all_queries()["dashboard_overview"](spark, str(samples / "sf0.001"))
    overview.collect()
    assert "ReusedExchange" in get_executed_plan(overview)


def test_quality_rules_share_one_scan_per_table(spark, samples):
    df = ExtractFolder(spark, str(samples / "sf0.001")).declared(ORDERS)
    rules = [
        rule for rule in standard_rules() if rule.target_table == "silver_sales_orders"
    ]
    results = compute_check_counts(
        df, [bind_rule(rule, df, date_literal(DEFAULT_AS_OF)) for rule in rules]
    )
    assert get_executed_plan(results).count("FileScan") == 1


@pytest.mark.parametrize(("month", "expected"), [(2, [3]), (3, [])])
def test_incremental_extract_fully_scans_only_files_with_changes(
    spark, tmp_path, month, expected
):
    for key in (1, 2, 3):
        file = tmp_path / "sales_orders.parquet" / f"night {key}.parquet"
        write_parquet(file, ORDERS.schema, [order(key, f"2025-0{key}-01")])
    df = ExtractFolder(spark, str(tmp_path)).extract(
        ORDERS, since=datetime(2025, month, 2)
    )
    assert values(df, "order_id") == expected
    assert not expected or count_scanned_rows(df) == 1


def test_incremental_silver_load_skips_older_bronze_files(run):
    for day in ("2025-01-01", "2025-02-01"):
        append_extract(
            run, ORDER_LINES, raw("sales_order_lines", [line(1, day)]), "shop"
        )
        with patch.object(
            KeySet, "rows_in", autospec=True, side_effect=KeySet.rows_in
        ) as spy:
            load_from_bronze(run, SILVER_TABLES["order_lines"])
    assert count_scanned_rows(spy.call_args.args[1]) == 1


@pytest.mark.parametrize("name", ["sales_orders", "order_lines", "stream state"])
def test_incremental_load_rewrites_few_rows_and_logs_only_batch_row_count(
    run, samples, name
):
    table = SILVER_TABLES.get(name, SILVER_TABLES["order_lines"])
    cutoff = datetime(2025, 6, 30)
    source_df = ExtractFolder(run.spark, str(samples / "sf0.01")).declared(table.source)
    target = run.lake.table("silver", name)
    incremental_df = source_df.filter(~landed_by(cutoff))

    def load_batch(batch_df: DataFrame) -> None:
        if name in SILVER_TABLES:
            load_table(run, table, batch_df)
        else:
            upsert_into(target, table.source.latest(batch_df), table.source.key)

    with configured(
        {"spark.sql.shuffle.partitions": "32", COALESCE_PARTITIONS_KEY: "false"}
    ):
        load_batch(source_df.filter(landed_by(cutoff)))
    initial_df = target.read()
    assert len(initial_df.inputFiles()) >= 32
    load_batch(incremental_df)
    latest_version = target.version()
    assert (
        target.read(latest_version, latest_version.paths[-1:]).count()
        < initial_df.count() / 5
    )
    if name in SILVER_TABLES:
        logged_counts = values(run.lake.control("execution_log"), "rows_written")
        assert logged_counts == [
            table.build(incremental_df, run.at).count(),
            initial_df.count(),
        ]


def test_customer_micro_batch_scans_existing_rows_once(run):
    with patch(
        "tillhouse.streaming.customers.customer_history", wraps=customer_history
    ) as spy:
        archive = Archive(raw("customers", [customer(1)]), CUSTOMERS.schema)
        replay(partial(maintain_history, run), archive, deliveries=1)
    (affected_df,) = spy.call_args.args
    assert all("/interim-" in file for file in affected_df.inputFiles())


def test_compaction_reads_small_files_directly_without_path_filter(lake):
    table = lake.table("silver", "things")
    table.append(lake.spark.range(40, numPartitions=4))
    with patch.object(Table, "commit", autospec=True) as mock_commit:
        compact(table, ["id"])
    assert "file_path" not in get_executed_plan(mock_commit.call_args.args[2])


def test_compaction_sorts_each_partition_in_separate_task(spark, lake):
    table = lake.table("silver", "things")
    month = nullif(col("id") % 12, lit(0))
    table.append(spark.range(48, numPartitions=2).withColumn("month", month), ["month"])
    with patch.object(Table, "commit", autospec=True) as mock_commit:
        compact(table, ["id"])
    partition_counts = (
        mock_commit.call_args.args[2].groupBy(spark_partition_id()).count()
    )
    assert values(partition_counts, "count") == [4] * 12


def test_small_key_set_filter_avoids_shuffle_and_skips_old_files(spark):
    df = materialize(spark.range(1000, numPartitions=10))
    matched_df = KeySet(spark.range(950, 960)).rows_in(df)
    assert count_scanned_rows(matched_df) == 100
    assert "Exchange hashpartitioning" not in get_executed_plan(matched_df)


def test_large_key_set_filter_shuffles_only_matching_blocks(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr("tillhouse.operators.keys.BLOCK_BITS", 8)
    target_ids = [-4_999, *range(4_900, 5_000, 2)]
    keys = KeySet(create_df("id bigint", [(key,) for key in (None, *target_ids)]))
    with patch("tillhouse.operators.keys.lookup", side_effect=lookup) as spy:
        assert values(keys.rows_in(spark.range(-5_000, 5_000))) == target_ids
    assert spy.call_args.args[0].count() < 200


@pytest.mark.parametrize("ids", [[-(2**63), -1, 0, 2**63 - 1], [None, None], [5, 5]])
def test_block_filter_handles_extreme_null_and_duplicate_keys(monkeypatch, ids):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 1)
    keys_df, df = (
        create_df("id bigint", [(key,) for key in keys]) for keys in (ids, [*ids, 1])
    )
    assert values(KeySet(keys_df).rows_in(df)) == [
        key for key in ids if key is not None
    ]


@pytest.mark.parametrize(("kind", "bits"), [("bigint", 63), ("int", 31)])
def test_dense_key_set_filters_exactly_without_shuffle(monkeypatch, kind, bits):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 100)
    target_ids = [-(2**bits), *range(-4_200, 4_200, 3), 2**bits - 1]
    other_ids = sorted(
        {1 - 2**bits, *range(-9_000, 9_000), 2**bits - 2} - set(target_ids)
    )
    keys = KeySet(create_df(f"id {kind}", [(key,) for key in (None, 0, *target_ids)]))
    df = create_df(
        "id bigint, note string",
        [(key, "a") for key in (None, *target_ids, *other_ids)],
    )
    assert values(keys.rows_in(df), "id") == target_ids
    assert values(keys.other_rows_in(df), "id") == [None, *other_ids]
    assert count_shuffles(keys.rows_in(df), "note") == 0


def test_dense_key_set_is_not_reshuffled_per_filter(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 100)
    keys = KeySet(spark.range(0, 400, 2))
    df = spark.range(400)
    results = keys.rows_in(df), keys.other_rows_in(df)
    assert [measure_shuffle_bytes(result) for result in results] == [0, 0]
    assert [values(result) for result in results] == [
        list(range(0, 400, 2)),
        list(range(1, 400, 2)),
    ]


def test_deleting_dense_keys_does_not_shuffle_remaining_rows(spark, lake, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 100)
    table = lake.table("gold", "things")
    even_ids = spark.range(0, 400, 2)
    table.replace(spark.range(400).withColumn("kept", col("id")))
    with shuffles_in_writes("kept") as shuffles:
        replace_keys(table, KeySet(even_ids), even_ids.limit(0))
    assert shuffles == [0]
    assert values(table.read()) == [(key, key) for key in range(1, 400, 2)]


@pytest.mark.parametrize("arranged", [False, True])
def test_large_merge_processes_inserts_separately_from_updates(
    spark, lake, monkeypatch, arranged
):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 100)
    table = lake.table("silver", "things")
    row_counts = []
    table.replace(spark.range(200).withColumn("load", lit(1)))

    def upsert_spy(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        row_counts.append((existing_df.count(), incoming_df.count()))
        return upsert(existing_df, incoming_df, "id")

    source_df = create_df(
        "id bigint, load int", [(key, 2) for key in (None, *range(190, 400))]
    )
    assert merge_into(table, source_df, "id", upsert_spy, arranged=arranged) == 211
    assert row_counts == [(0, 201), (10, 10)]
    assert values(table.read()) == [
        (None, 2),
        *((key, 1 + (key >= 190)) for key in range(400)),
    ]


def test_hot_key_is_deduplicated_before_range_partitioning(skewed):
    partitioned_df = range_partition_versions(skewed, "key", ["id"])
    assert values(partitioned_df.filter("key = 0"), "id") == [299_997]


@pytest.mark.parametrize("broadcast_keys", [100, 10_000])
def test_clustered_files_are_deduplicated_without_shuffling_full_rows(
    spark, in_place, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", broadcast_keys)
    key = "CASE WHEN id % 500 = 1 THEN NULL WHEN id % 7 = 0 THEN id DIV 14 ELSE id END AS key"
    version = "IF(id % 7 = 3 AND id % 500 != 1, NULL, id * 37 % 4001) AS version"
    df = materialize(
        spark.range(4000, numPartitions=6).selectExpr(key, version, "id AS note")
    )
    latest_df = latest_per_key_clustered(df.filter("note > 9"), "key", ["version"])
    assert count_shuffles(latest_df, "note") == 0
    assert values(latest_df) == values(
        latest_per_key(df.filter("note > 9"), ["key"], ["version"])
    )


@pytest.mark.parametrize(
    ("key", "version"),
    [("hash(id)", "1"), ("id", "explode(array(1, 2))")],
    ids=["scattered keys", "shared places"],
)
def test_in_place_deduplication_falls_back_to_range_partitioning(
    spark, in_place, key, version
):
    source_df = materialize(spark.range(4000, numPartitions=6))
    df = source_df.selectExpr(f"{key} AS key", f"{version} AS version", "id AS note")
    latest_df = latest_per_key_clustered(df, "key", ["version"])
    assert count_shuffles(latest_df, "note") == 1
    assert values(latest_df) == values(latest_per_key(df, ["key"], ["version"]))


def test_range_partitioned_join_shuffles_once_and_balances_partitions(spark):
    ids = when(col("id") == 0, -(2**62)).otherwise(col("id") * col("id"))
    right_df = spark.range(20_000).select(ids.alias("key"))
    left_df = right_df.select("key", explode(lit([1, 2, 3])).alias("copy"))
    joined_df = KeyRanges.of("key", left_df, right_df).join(left_df, right_df)
    assert count_shuffles(joined_df, "copy") == 1

    stats = joined_df.groupBy(spark_partition_id()).agg(
        F.min("key"), F.max("key"), F.count("*")
    )
    _, min_keys, max_keys, sizes = zip(*values(stats), strict=True)
    assert all(
        prev_max < next_min
        for prev_max, next_min in zip(max_keys, min_keys[1:], strict=False)
    )
    assert sum(sizes) == 60_000
    assert len(sizes) > 1 and max(sizes) < 1.5 * min(sizes)


def test_key_ranges_are_none_for_skewed_or_empty_input(skewed, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.joins.MAX_RANGE_ROWS", 20_000)
    assert KeyRanges.of("key", skewed) is None
    assert KeyRanges.of("key", skewed.limit(0)) is None


def test_fact_write_adds_no_shuffle_after_join(run, shop):
    with shuffles_in_writes("order_number") as shuffles:
        fact_df = build_table(run, shop, FACT)
    assert shuffles == [count_shuffles(shop.gold(FACT), "order_number")]
    assert values(fact_df) == values(shop.gold(FACT))


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_facts_from_stored_silver_shuffle_lines_and_orders_once(
    run, shop, monkeypatch, broadcast_keys
):
    run_silver(run, shop)
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", broadcast_keys)
    with shuffles_in_writes("order_number") as order_shuffles, shuffles_in_writes(
        "quantity"
    ) as line_shuffles:
        fact_df = build_table(run, LakeCatalog(run.lake), FACT)
    assert (order_shuffles, line_shuffles) == ([1], [1])
    assert values(fact_df) == values(shop.gold(FACT))


def test_range_partitioned_lookup_matches_plain_lookup_on_hot_missing_null_and_duplicate_keys():
    owners = [*[7] * 20, 1, 2, 3, None]
    df = create_df("id bigint, owner bigint", [*enumerate(owners * 2), (0, 7)])
    lookup_df = create_df(
        "owner bigint, name string", [(7, "a"), (1, "b"), (1, "c"), (None, "d")]
    )
    joined_df = KeyRanges("id", [10.0, 30.0]).spread_with(df, lookup_df, "owner")
    columns = "id", "owner", "name"
    assert values(joined_df, *columns) == values(
        lookup(df, lookup_df, "owner"), *columns
    )


def test_range_partitioned_lookup_shuffles_requested_keys_once(spark):
    df = spark.range(40).withColumn("owner", col("id") % 7)
    lookup_df = spark.range(5).select(
        (col("id") + 1).alias("owner"), col("id").alias("rank")
    )
    joined_df = KeyRanges("id", [10.0, 30.0]).spread_with(df, lookup_df, "owner")
    payload_shuffles = count_shuffles(joined_df, "id") + count_shuffles(
        joined_df, "rank"
    )
    assert count_shuffles(joined_df, "owner") - payload_shuffles == 1


def test_large_upsert_rewrites_only_files_with_updated_rows(spark, lake, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 100)
    table = lake.table("silver", "things")
    table.replace(spark.range(400, numPartitions=4).withColumn("version", lit(1)))
    original_files = set(table.read().inputFiles())
    versions = {5: 2, 150: 0, 250: None, 400: 1}
    records = [(key, versions.get(key, 1), "new") for key in range(401)]

    source_df = create_df("id bigint, version int, note string", records)
    assert upsert_into(table, source_df, "id", ["version"]) == 401
    assert len(original_files & set(table.read().inputFiles())) == 3
    assert values(table.read()) == [
        r if r[0] in (5, 400) else (r[0], 1, None) for r in records
    ]


@pytest.mark.parametrize("name", ["customers", "sales_orders", "order_lines"])
def test_initial_silver_load_shuffles_once_with_duplicate_input(run, shop, name):
    table = SILVER_TABLES[name]
    raw_df = shop.raw(table.source)
    with shuffles_in_writes("created_at") as shuffles:
        load_table(run, table, raw_df.union(raw_df))
    assert shuffles == [1]
    expected = shop.silver(name)
    assert values(run.lake.table("silver", name).read(), *expected.columns) == values(
        expected
    )


def test_large_silver_load_avoids_full_row_shuffle_and_is_idempotent(
    run, in_place, nightly_lines, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "tillhouse.session.shared_folder", lambda _: str(tmp_path / "shared")
    )
    table = SILVER_TABLES["order_lines"]
    target = run.lake.table("silver", "order_lines")
    with shuffles_in_writes("created_at") as shuffles:
        load_table(run, table, nightly_lines)
    assert shuffles == [0]
    initial_df = target.read()
    expected = table.build(nightly_lines, run.at)
    assert values(initial_df, *expected.columns) == values(expected)

    load_table(run, table, nightly_lines)
    assert values(target.read()) == values(initial_df)
    assert list((tmp_path / "shared").iterdir()) == []


def test_large_extract_duplicated_in_bronze_avoids_full_row_shuffle(
    run, in_place, nightly_lines
):
    table = SILVER_TABLES["order_lines"]
    for _ in range(2):
        append_extract(run, ORDER_LINES, nightly_lines, "shop")
    with shuffles_in_writes("created_at") as shuffles:
        load_from_bronze(run, table)
    assert shuffles == [0]
    silver_df = run.lake.table("silver", table.name).read()
    expected = table.build(nightly_lines, run.at)
    assert values(silver_df, *expected.columns) == values(expected)


def test_incremental_fact_write_adds_no_shuffle_after_join(run, shop):
    run = replace(run, settings=replace(run.settings, incremental_facts=True))
    catalog = LakeCatalog(run.lake)
    run_silver(run, shop)
    build_fact(run, catalog)
    updated_orders = raw("sales_orders", [order(key, "2025-06-30") for key in (1, 4)])
    load_table(run, SILVER_TABLES["sales_orders"], updated_orders)

    with shuffles_in_writes("order_number") as shuffles:
        build_fact(run, catalog)
    assert shuffles == [0]
    assert values(catalog.gold(FACT)) == values(GOLD_TABLES[FACT](catalog))


def test_kpis_from_stored_silver_do_not_shuffle_order_totals(run, shop):
    undated_df = raw("sales_orders", [order(5, "2025-06-30")])
    undated_df = undated_df.withColumn("order_date", lit(None).cast("timestamp_ntz"))
    catalog = LakeCatalog(run.lake)
    run_silver(run, shop)
    load_table(run, SILVER_TABLES["sales_orders"], undated_df)
    fact_df = build_table(run, catalog, FACT)
    kpis = GOLD_TABLES[KPIS](catalog)
    assert count_shuffles(kpis, "total_amount") == 0
    assert values(kpis, "order_month", "total_orders") == [
        (None, 1),
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert values(kpis) == values(monthly_kpis(catalog.silver("sales_orders"), fact_df))


def test_erasure_report_shuffles_customer_history_once(spark, shop):
    report = all_queries()["lake_erasure_run"](spark, shop.folder.path, quarters=1)
    assert (
        count_shuffles(report, "phone"),
        count_shuffles(report, "fact_customer_sk"),
    ) == (1, 0)
    assert values(report.filter("customer_sk = fact_customer_sk"), "fact_lines") == [12]


def test_streaming_fact_write_adds_no_shuffle_after_join(run, shop):
    archives = (
        Archive(shop.raw(table), table.schema) for table in (ORDER_LINES, ORDERS)
    )
    job = partial(maintain_fact, run, products=shop.silver("products"))
    with shuffles_in_writes("gross_profit") as shuffles:
        replay(job, *archives, deliveries=2)
    assert shuffles[1:] == [0]
    fact_df = run.lake.table("gold", LIVE_FACT_TABLE).read()
    assert values(fact_df) == values(shop.gold(FACT), *LIVE_FACT_COLUMNS)


def test_month_refresh_does_not_repartition_initial_facts_by_month(spark, shop):
    with shuffles_in_writes("gross_profit") as shuffles:
        report = all_queries()["fact_sales_month_refresh"](spark, shop.folder.path)
    assert shuffles[0] == 0
    assert values(report, "lines_before", "lines_after") == [(4, 4)] * 3


@pytest.mark.parametrize("product_count", [2, 101])
def test_large_month_refresh_does_not_shuffle_lines_by_product(
    spark, tmp_path, in_place, monkeypatch, product_count
):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", 100)
    products = list(map(product, range(product_count)))
    for table, rows in (
        (CUSTOMERS, [customer(1)]),
        (PRODUCTS, products),
        (ORDERS, [order(1)]),
    ):
        write_parquet(tmp_path / f"{table.name}.parquet", table.schema, rows)
    for first_id in range(0, 120, 20):
        file = tmp_path / "sales_order_lines.parquet" / f"{first_id}.parquet"
        write_parquet(
            file, ORDER_LINES.schema, map(line, range(first_id, first_id + 20))
        )
    with shuffles_in_writes("quantity") as shuffles:
        report = all_queries()["fact_sales_month_refresh"](spark, str(tmp_path))
    assert shuffles[0] == 1
    assert values(report, "lines_before", "lines_after") == [(120, 120)]


def test_customer_keys_are_packed_for_shuffle_and_packing_round_trips(shop):
    assert count_shuffles(shop.gold(FACT), "customer_sk") == 0
    texts = [None, "", "00ff" * 16, "ABCD", "abc", "hé"]
    df = create_df("text string", [(text,) for text in texts])
    packed_df = df.select(pack_digest("text").alias("packed"))
    assert values(packed_df.select(unpack_digest("packed").alias("text"))) == texts
    assert packed_df.agg(F.max(length("packed"))).first()[0] == 33


@pytest.mark.parametrize("column", ["line_total_calc", "line_amount", "gross_profit"])
def test_fact_joins_do_not_shuffle_derived_amounts(shop, column):
    assert count_shuffles(shop.gold(FACT), column) == 0


def test_partitioned_write_does_not_buffer_all_rows(spark, lake):
    table = lake.table("gold", "things")
    folder = Path(table.path)

    def yield_then_wait_for_output_file(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not any(folder.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("no file was begun before the last row")
            time.sleep(0.1)

    df = spark.range(100_000, numPartitions=1).withColumn("month", col("id") % 3)
    df = df.mapInArrow(yield_then_wait_for_output_file, df.schema)
    assert table.append(df, ["month"]) == 100_000
    assert len(table.read().inputFiles()) == 3


def test_backfill_uses_concurrent_file_writers_instead_of_sorting(run, shop):
    open_file_limits = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options) -> None:
        if options.get("partitionBy"):
            open_file_limits.append(int(writer._spark.conf.get(OPEN_FILES_SETTING)))
        original_parquet(writer, path, **options)

    archive = Archive(shop.raw(ORDER_LINES), ORDER_LINES.schema)
    archive.rows.sparkSession.conf.unset(OPEN_FILES_SETTING)
    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        replay(partial(ingest_files, run, ORDER_LINES), archive, deliveries=2)
    assert [limit > 2 for limit in open_file_limits] == [True] * 3
    assert values(run.lake.table("bronze", ORDER_LINES.name).read(), "line_id") == list(
        range(12)
    )


def test_bronze_ingest_avoids_sort_when_concurrent_writers_are_disabled(
    spark, run, tmp_path
):
    write_parquet(
        tmp_path / "lines/night.parquet", ORDER_LINES.schema, map(line, (2, 1, 2))
    )
    stream = read_file_stream(spark, str(tmp_path / "lines"), ORDER_LINES.schema)
    spark.conf.set(OPEN_FILES_SETTING, 0)
    try:
        query = ingest_files(run, ORDER_LINES, stream)
        query.awaitTermination()
    finally:
        spark.conf.unset(OPEN_FILES_SETTING)
    assert get_write_stage_memory(spark, query.runId) == [0]
    bronze_df = run.lake.table("bronze", ORDER_LINES.name).read()
    assert values(bronze_df, "line_id") == [1, 2, 2]
    (file,) = bronze_df.inputFiles()
    assert f"/_year={run.at.year}/_month={run.at.month}/" in file


def test_monotonic_ids_and_timestamps_encode_smaller_than_with_compression_alone(
    spark, lake
):
    time_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS time"
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "id DIV 4 AS order_id", time_expr
    )
    table = lake.table("silver", "things")
    table.replace(df)
    (baseline_bytes,) = (
        materialize(df, compression="zstd").select("_metadata.file_size").first()
    )
    assert (
        sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < baseline_bytes / 10
    )
    assert values(table.read()) == values(df)


@pytest.mark.parametrize("broadcast_keys", [100, 10_000])
def test_large_merge_does_not_materialize_full_rows(
    run, in_place, nightly_lines, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tillhouse.operators.keys.MAX_BROADCAST_KEYS", broadcast_keys)
    table = SILVER_TABLES["order_lines"]
    load_table(run, table, raw(ORDER_LINES.name, [line(1, "2024-12-01", quantity=9)]))
    with patch("tillhouse.storage.merge.materialize", wraps=materialize) as spy:
        load_table(run, table, nightly_lines)
    assert not any("quantity" in call.args[0].columns for call in spy.call_args_list)
    silver_df = run.lake.table("silver", table.name).read()
    expected = table.build(nightly_lines, run.at)
    assert values(silver_df, *expected.columns) == values(expected)


@pytest.mark.parametrize("file_bytes", [4000, 1_000_000])
def test_compaction_packs_digests_for_shuffle_and_preserves_values(
    spark, lake, file_bytes
):
    non_digest_expr = "element_at(array(NULL, '', 'ABCD', 'abc', 'hé'), int(id) + 1)"
    text_expr = f"IF(id < 5, {non_digest_expr}, sha2(string(id), 256)) AS text"
    df = spark.range(120, numPartitions=12).selectExpr("id", text_expr)
    table = replace(lake.table("gold", "things"), file_bytes=file_bytes)
    table.append(df)
    with patch.object(Table, "commit", autospec=True) as mock_commit:
        compact(table, ["id"])
        compact(table, ["id"], ["text"])
    baseline_bytes, packed_bytes = (
        measure_shuffle_bytes(call.args[2]) for call in mock_commit.call_args_list
    )
    assert packed_bytes < 0.7 * baseline_bytes
    assert compact(table, ["id"], ["text"]) == 120
    assert values(table.read()) == values(df)


@pytest.mark.parametrize("kind", ["smallint", "bigint", "string"])
def test_count_distinct_keys_is_exact(spark, kind):
    key = when(col("id") % 11 > 0, col("id") % 700 * 3 - 1000).cast(kind)
    df = spark.range(3000).select(key.alias("key"), expr("nullif(id % 11, 1) AS part"))
    expected = df.groupBy("part").agg(count_distinct("key"))
    assert values(count_distinct_keys(df, "key", "keys", ["part"])) == values(expected)
    assert values(count_distinct_keys(df, "key", "keys")) == [700]
    assert values(count_distinct_keys(df.limit(0), "key", "keys")) == [0]


def test_count_distinct_keys_reduces_shuffle_for_dense_ids(spark):
    df = materialize(spark.range(100_000, numPartitions=2))
    baseline_df = df.agg(count_distinct("id"))
    assert (
        measure_shuffle_bytes(count_distinct_keys(df, "id", "ids"))
        < measure_shuffle_bytes(baseline_df) / 20
    )


def test_parsed_messages_are_materialized_with_table_compression_codec(spark, samples):
    with patch("tillhouse.streaming.ingest.materialize", wraps=materialize) as spy:
        all_queries()["stream_change_feed_ingest"](spark, str(samples / "sf0.001"))
    assert [call.kwargs.get("compression") for call in spy.call_args_list] == [
        "zstd"
    ] * 3


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_uniqueness_check_on_stored_table_gives_same_counts_with_fewer_shuffles(
    spark, kind
):
    order_number = when(col("id") % 100 > 0, col("id") % 15_000).cast(kind)
    df = materialize(
        spark.range(20_000, numPartitions=2).withColumn("order_number", order_number)
    )
    rule_names = "orders_number_unique", "orders_min_rows"
    rules = [rule for rule in standard_rules() if rule.rule_name in rule_names]
    checks = [bind_rule(rule, df, date_literal(DEFAULT_AS_OF)) for rule in rules]
    optimized_df = compute_check_counts(df, checks, stored=True)
    baseline_df = compute_check_counts(df, checks)
    assert count_shuffles(optimized_df, "order_number") < count_shuffles(
        baseline_df, "order_number"
    )
    assert values(optimized_df, "passed_records") == [14_851, 20_000]
    assert values(optimized_df) == values(baseline_df)
    assert values(
        compute_check_counts(df.limit(0), checks, stored=True), "passed_records"
    ) == [0, 0]


def test_kpis_join_baskets_to_orders_only_when_facts_are_stale(run, shop):
    catalog = LakeCatalog(run.lake)
    orders = SILVER_TABLES["sales_orders"]
    run_silver(run, shop)
    undated = order(5, "2025-06-30", order_date=None)
    without_lines = order(6, "2025-05-15")
    load_table(run, orders, raw(orders.name, [undated, without_lines]))
    build_fact(run, catalog)
    kpis = GOLD_TABLES[KPIS](catalog)
    assert count_shuffles(kpis, "order_id") == 0
    assert values(kpis) == values(
        monthly_kpis(catalog.silver(orders.name), catalog.gold(FACT))
    )

    load_table(run, orders, raw(orders.name, [order(0, "2025-06-30")]))
    basket_sizes = values(GOLD_TABLES[KPIS](catalog), "order_month", "avg_basket_lines")
    assert basket_sizes == [(None, 2), (1, 2), (2, 2), (3, 2), (5, None), (6, 2)]


def test_duplicate_key_detection_shuffles_less_than_group_by(spark):
    df = spark.range(40_000, numPartitions=2).union(spark.range(0, 40_000, 1000, 1))
    candidates_df = find_candidate_duplicate_keys(df, "id")
    baseline_df = df.groupBy("id").count().filter("count > 1")
    assert measure_shuffle_bytes(candidates_df) < measure_shuffle_bytes(baseline_df) / 8
    assert values(candidates_df) == list(range(0, 40_000, 1000))


@pytest.mark.parametrize(
    ("kind", "end"), [("tinyint", 2**7), ("bigint", 2**63), ("string", 99)]
)
def test_duplicate_key_detection_has_no_false_negatives(kind, end):
    key_counts = {None: 2, -end: 2, -1: 7, 0: 1, 1: 3, 16: 8, 47: 300_000, end - 1: 2}
    keys_df = create_df("key bigint, copies int", key_counts.items())
    df = keys_df.select(col("key").cast(kind), explode(sequence(lit(1), "copies")))
    hot_key_candidates = [16, 47] if kind == "string" else range(16, 48)
    candidates_df = find_candidate_duplicate_keys(df, "key")
    assert candidates_df.dtypes == [("key", kind)]
    assert sorted(map(int, values(candidates_df))) == [
        -end,
        -1,
        1,
        *hot_key_candidates,
        end - 1,
    ]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)

    session.sparkContext.master = "local[2]"
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
