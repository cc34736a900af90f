"""Compaction of the small files produced by streaming writes, refreshes and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillhouse.jobs.gold import FACT
from tillhouse.jobs.run import Run
from tillhouse.operators.frames import union_labelled
from tillhouse.storage.compaction import compact, data_files

# Sort order for tables that are usually queried by columns other than their ID.
DEFAULT_SORT_COLUMNS = {FACT: ("order_date_key", "customer_id", "line_id")}
DIGEST_COLUMNS = ("customer_sk",)


def compact_table(
    run: Run, area: str, name: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Compact a table's small files and return ``files_before`` and ``files_after`` per partition.

    ``cluster_by`` defaults to the table's ``DEFAULT_SORT_COLUMNS`` entry, or else its first column.
    """
    table = run.lake.table(area, name)
    with run.job(f"{area}_{name}_compaction", area, target=f"{area}/{name}") as job:
        version_before = table.version()
        df = table.read(version_before)
        sort_columns = cluster_by or DEFAULT_SORT_COLUMNS.get(name, df.columns[:1])
        digest_columns = [
            column for column in DIGEST_COLUMNS if (column, "string") in df.dtypes
        ]
        job.rows_written = compact(table, sort_columns, digest_columns)
    listings = {
        "before": data_files(table, version_before),
        "after": data_files(table, table.version()),
    }
    file_counts = (
        count_if(col("moment") == phase).alias(f"files_{phase}") for phase in listings
    )
    return (
        union_labelled(listings, "moment")
        .groupBy(*version_before.partition_by)
        .agg(*file_counts)
    )
