"""Load a lake from an extract folder, one layer at a time or end to end."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    struct,
    when,
)

from tillhouse.catalog import GOLD_TABLES, ExtractCatalog, LakeCatalog, open_catalog
from tillhouse.functions.dates import instant, recent_quarter_starts
from tillhouse.functions.numeric import MONEY_TYPE, money_sum
from tillhouse.functions.text import pack_digest, unpack_digest
from tillhouse.jobs.bronze import CHANGED_ON, run_bronze
from tillhouse.jobs.gold import FACT, KPIS, run_gold
from tillhouse.jobs.load import run_load
from tillhouse.jobs.quality import QUALITY_LOG, get_active_rules
from tillhouse.jobs.run import Run
from tillhouse.jobs.silver import run_silver
from tillhouse.jobs.watermarks import WATERMARKS, import_watermarks
from tillhouse.operators.frames import union_labelled
from tillhouse.operators.joins import lookup
from tillhouse.operators.scd2 import CURRENT, END, START, VERSION
from tillhouse.plans.cohorts import PERIOD
from tillhouse.plans.facts import MONTH
from tillhouse.plans.orders import is_booked
from tillhouse.plans.silver import SILVER_TABLES
from tillhouse.settings import (
    DEFAULT_AS_OF,
    DEFAULT_PREVIOUS_LOAD,
    Settings,
    WatermarkBasis,
)
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.sources.tables import ORDERS, SOURCES, SourceTable
from tillhouse.statuses import FAIL, FAILED
from tillhouse.storage.lake import BRONZE, GOLD, SILVER, Lake
from tillhouse.streaming.orders import merge_change_feed
from tillhouse.streaming.replay import get_change_feed_archive, replay

LAYER_TABLES = {BRONZE: SOURCES, SILVER: SILVER_TABLES, GOLD: GOLD_TABLES}

# The column summed as each gold table's control total, used to reconcile two builds.
CONTROL_COLUMNS = {
    "dim_date": "day_of_month",
    "dim_customer": "age",
    "dim_product": "unit_price",
    "fact_sales": "line_amount",
    "agg_monthly_kpis": "total_revenue",
    "cohort_analysis": "active_customers",
    "customer_segments": "monetary",
}


def lake_full_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Run a full load and return each table's row count and data quality results."""
    run = Run.into(spark, output, as_of)
    source = ExtractFolder(spark, path)
    _require_layers_built(
        run_load(run, source, get_active_rules(ExtractCatalog(source)))
    )
    failed_rule_id = when(col("status") == FAIL, col("rule_id"))
    quality_summary = (
        run.lake.control(QUALITY_LOG)
        .filter(col("run_id").contains(run.id))
        .withColumn("table_name", regexp_replace("target_table", "^(silver|gold)_", ""))
        .groupBy("layer", "table_name")
        .agg(
            count_distinct("rule_id").alias("rules_checked"),
            count_distinct(failed_rule_id).alias("rules_failed"),
        )
    )
    counts = _row_counts(run.lake, "row_count")
    return counts.join(quality_summary, ["layer", "table_name"], "left").fillna(0)


def lake_incremental_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Load as of ``previous``, then incrementally, and return row counts after each load."""
    first_run = Run.into(spark, output, previous)
    source = ExtractFolder(spark, path)
    _require_layers_built(
        run_load(first_run, source.as_it_was(previous), skip_quality=True)
    )
    first_counts = _row_counts(first_run.lake, "rows_first")
    _require_layers_built(
        run_load(Run(first_run.lake, as_of), source, skip_quality=True)
    )
    return first_counts.join(
        _row_counts(first_run.lake, "rows_second"), ["layer", "table_name"]
    )


def lake_incremental_facts(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Load the sales fact table incrementally and aggregate it by month and status."""
    settings = Settings(watermark=WatermarkBasis.ARRIVAL, incremental_facts=True)
    first_run = replace(Run.into(spark, output, previous), settings=settings)
    source = ExtractFolder(spark, path)
    _require_layers_built(
        run_load(first_run, source.as_it_was(previous), skip_quality=True)
    )
    _require_layers_built(
        run_load(Run(first_run.lake, as_of, settings), source, skip_quality=True)
    )
    read_gold = LakeCatalog(first_run.lake).gold
    join_key = pack_digest("customer_sk").alias("key")
    customer_keys = read_gold("dim_customer").select(
        join_key, lit(True).alias("is_known")
    )
    sales = lookup(read_gold(FACT).select("*", join_key), customer_keys, "key")

    def aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
        agg_df = df.groupBy(*MONTH, "status").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        return agg_df.select(struct(*MONTH, "status").alias("group"), *metrics)

    # Aggregate amounts separately to keep them out of the order count and customer lookup shuffles.
    amount_metrics = {
        "revenue": money_sum("line_amount"),
        "gross_profit": money_sum("gross_profit"),
    }
    return (
        aggregate_metrics(read_gold(FACT), line_count=count("*"), **amount_metrics)
        .join(
            aggregate_metrics(read_gold(FACT), order_count=count_distinct("order_id")),
            "group",
        )
        .join(aggregate_metrics(sales, lines_with_customer=count("is_known")), "group")
        .select(
            "group.*",
            "line_count",
            "order_count",
            *amount_metrics,
            "lines_with_customer",
        )
    )


def lake_erasure_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    quarters: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Run quarterly loads with erasure enabled and join the customer history to its gold data."""
    lake = Run.into(spark, output, as_of).lake
    source = ExtractFolder(spark, path)
    *earlier_times, last_time = recent_quarter_starts(as_of, quarters)
    for load_time, snapshot in (
        *((ts, source.as_it_was(ts)) for ts in earlier_times),
        (last_time, source),
    ):
        _require_layers_built(
            run_load(
                Run(lake, load_time, Settings(erasure=True)),
                snapshot,
                skip_quality=True,
            )
        )

    catalog = LakeCatalog(lake)
    join_key = "customer_id"
    attribute_columns = "customer_sk", "email", "phone", "country", "loyalty_tier"
    history = catalog.silver("customers").select(
        join_key, VERSION, *attribute_columns, START, END, CURRENT
    )
    dim_emails = catalog.gold("dim_customer").select(
        join_key, col("email").alias("dim_email")
    )
    agg_exprs = count("*").alias("fact_lines"), F.max(pack_digest("customer_sk")).alias(
        "packed"
    )
    totals = catalog.gold(FACT).groupBy(join_key).agg(*agg_exprs)
    sales = totals.select(
        join_key, "fact_lines", unpack_digest("packed").alias("fact_customer_sk")
    )
    # Each load adds at most one version per customer, so there is no key skew and both joins
    # can share one shuffle.
    return (
        history.join(dim_emails, join_key, "left")
        .join(sales, join_key, "left")
        .fillna({"fact_lines": 0})
    )


def lake_change_feed_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF + timedelta(days=30),
    previous: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Apply the order change feed between two batch loads and return monthly gold metrics."""
    first_run = Run.into(spark, output, previous)
    source = ExtractFolder(spark, path)
    _require_layers_built(run_load(first_run, source, skip_quality=True))
    replay(
        partial(merge_change_feed, first_run),
        get_change_feed_archive(ExtractCatalog(source)),
    )
    second_run = Run(first_run.lake, as_of, Settings(incremental_facts=True))
    _require_layers_built(run_load(second_run, source, skip_quality=True))

    read_gold = LakeCatalog(first_run.lake).gold
    order_kpis = read_gold(KPIS).select(
        *MONTH, "total_orders", "unique_customers", "total_revenue"
    )
    cohorts = read_gold("cohort_analysis").filter(col(PERIOD) == 0)
    cohort_sizes = cohorts.select("cohort_year", "cohort_month", "cohort_size")
    line_totals = (
        read_gold(FACT)
        .groupBy(*MONTH)
        .agg(
            count("*").alias("line_count"),
            money_sum(when(is_booked(), col("line_amount"))).alias("line_revenue"),
            money_sum(when(is_booked(), col("gross_profit"))).alias("gross_profit"),
        )
    )
    return (
        order_kpis.join(cohort_sizes.toDF(*MONTH, "new_customers"), list(MONTH), "left")
        .join(line_totals, list(MONTH), "full")
        .fillna(0, ["total_orders", "unique_customers", "new_customers", "line_count"])
    )


def bronze_initial_load(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load all five sources into bronze and return each table's load metrics and watermark."""
    run = Run.into(spark, output, as_of)
    run_bronze(run, ExtractFolder(spark, path))

    def build_metrics(table: SourceTable) -> list[Column]:
        return [
            count("*").alias("rows_written"),
            count_distinct(table.key).alias("key_count"),
            F.max(table.changed_at).alias("max_change_time"),
        ]

    return _bronze_summary(run.lake, build_metrics)


def bronze_arrival_load(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Load bronze twice by arrival time and count late rows a change-time watermark would miss."""
    settings = Settings(watermark=WatermarkBasis.ARRIVAL)
    first_run = replace(Run.into(spark, output, previous), settings=settings)
    source = ExtractFolder(spark, path)
    run_bronze(first_run, source.as_it_was(previous))
    run_bronze(Run(first_run.lake, as_of, settings), source)

    def build_metrics(table: SourceTable) -> list[Column]:
        is_second_load = col("_extracted_at") == instant(as_of)
        return [
            count_if(~is_second_load).alias("rows_first"),
            count_if(is_second_load).alias("rows_second"),
            count_if(
                is_second_load & (col(table.changed_at) <= instant(previous))
            ).alias("late_rows"),
        ]

    return _bronze_summary(first_run.lake, build_metrics)


def bronze_incremental_load(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Append rows changed since the extract folder's watermarks and return the new watermarks."""
    run = Run.into(spark, output, as_of)
    source = ExtractFolder(spark, path)
    import_watermarks(run.lake, source.read(WATERMARKS))
    run_bronze(run, source)
    return run.lake.control(WATERMARKS).drop("updated_at")


def bronze_orders_append(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    previous: datetime = DEFAULT_PREVIOUS_LOAD,
    output: str | None = None,
) -> DataFrame:
    """Append orders to bronze in two loads, with audit columns identifying each row's load."""
    first_run = Run.into(spark, output, previous)
    source = ExtractFolder(spark, path)
    run_bronze(first_run, source.as_it_was(previous), [ORDERS.name])
    run_bronze(Run(first_run.lake, as_of), source, [ORDERS.name])
    return first_run.lake.table(BRONZE, ORDERS.name).read().drop(CHANGED_ON)


def silver_layer_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Load silver twice from the same input and return row counts to verify idempotency."""
    run = Run.into(spark, output, as_of)
    catalog = open_catalog(spark, path, as_of)
    run_silver(run, catalog)
    first_snapshots = {
        name: run.lake.table(SILVER, name).read() for name in SILVER_TABLES
    }
    run_silver(run, catalog)
    summaries = {
        f"silver_{name}": run.lake.table(SILVER, name)
        .read()
        .agg(
            count("*").alias("rows_after_rerun"),
            F.max(table.source.changed_at).alias("max_change_time"),
        )
        .select(
            catalog.raw(table.source).groupBy().count().scalar().alias("rows_read"),
            first_snapshots[name].groupBy().count().scalar().alias("rows_written"),
            "*",
        )
        for name, table in SILVER_TABLES.items()
    }
    return union_labelled(summaries, "table_name")


def gold_layer_run(
    spark: SparkSession,
    path: str,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Rebuild all eight gold tables and return each table's row count and control total."""
    run = Run.into(spark, output, as_of)
    run_silver(run, open_catalog(spark, path, as_of))
    run_gold(run)
    summaries = {
        f"gold_{name}": run.lake.table(GOLD, name)
        .read()
        .agg(
            count("*").alias("row_count"),
            money_sum(CONTROL_COLUMNS.get(name, lit(None).cast(MONEY_TYPE))).alias(
                "control_total"
            ),
        )
        for name in GOLD_TABLES
    }
    return union_labelled(summaries, "table_name")


def _require_layers_built(statuses: dict[str, str]) -> None:
    """Raise if a layer failed to build. Quality failures are reported in the result instead."""
    for stage, status in statuses.items():
        if status == FAILED and stage in LAYER_TABLES:
            raise RuntimeError(
                f"the {stage} stage failed; the lake's error log tells why"
            )


def _bronze_summary(
    lake: Lake, build_metrics: Callable[[SourceTable], list[Column]]
) -> DataFrame:
    """Return one row per source with its bronze table metrics and watermark."""
    summaries = {
        name: lake.table(BRONZE, name)
        .read()
        .agg(*build_metrics(table), lit(table.watermark_name).alias("mark"))
        for name, table in SOURCES.items()
    }
    watermarks = lake.control(WATERMARKS).select(
        col("table_name").alias("mark"), "last_watermark", "status"
    )
    return union_labelled(summaries, "table_name").join(watermarks, "mark").drop("mark")


def _row_counts(lake: Lake, name: str) -> DataFrame:
    def count_layer_rows(layer: str) -> DataFrame:
        tables = {
            table: lake.table(layer, table).read() for table in LAYER_TABLES[layer]
        }
        counts = {table: df.agg(count("*").alias(name)) for table, df in tables.items()}
        return union_labelled(counts, "table_name")

    return union_labelled(
        {layer: count_layer_rows(layer) for layer in LAYER_TABLES}, "layer"
    )
