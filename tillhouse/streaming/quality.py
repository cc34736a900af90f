"""Streaming job that runs data quality checks on each incoming extract to flag bad nightly loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.quality import bind_rules
from tillhouse.jobs.run import Run
from tillhouse.operators.keys import KeySet
from tillhouse.quality.evaluation import (
    OUTCOME_COLUMNS,
    compute_check_counts,
    with_check_outcome,
)
from tillhouse.quality.rules import Rule
from tillhouse.session import materialize
from tillhouse.sources.tables import LANDED_AT, SourceTable
from tillhouse.storage.lake import BRONZE, CONTROL, STREAMS, Lake
from tillhouse.storage.merge import replace_keys
from tillhouse.storage.table import Table
from tillhouse.streaming.micro_batch import MicroBatch, start

# The arrival timestamp identifies an extract. The date comes first to enable file skipping.
LANDED_ON = "landed_on"
EXTRACT_KEY = (LANDED_ON, LANDED_AT)


def get_extract_results_table(lake: Lake, table: SourceTable) -> Table:
    """Return the table that stores data quality results per extract and rule."""
    return lake.table(CONTROL, f"{table.name}_extract_quality")


def monitor_extracts(
    run: Run, table: SourceTable, stream: DataFrame, rules: Sequence[Rule]
) -> StreamingQuery:
    """Evaluate a source's rules per extract, measuring freshness against its arrival date.

    An extract can span batches, and uniqueness cannot be computed from partial results. The rows
    are therefore kept in a state table, and each batch rechecks the affected extracts in full.
    """
    name = f"{table.name}_quality"
    state_table = run.lake.table(STREAMS, f"{name}/rows")
    landed_on = to_date(LANDED_AT)
    with run.job(f"stream_{name}_rules", BRONZE) as job:
        checks = bind_rules(run, job, {table.name: stream}, rules, landed_on)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.rows.withColumn(LANDED_ON, landed_on)
        state_table.append(batch_df, step=batch.step)
        extract_keys = KeySet(materialize(batch_df.select(*EXTRACT_KEY).distinct()))
        affected_df = extract_keys.rows_in(state_table.read())
        results_df = with_check_outcome(
            compute_check_counts(
                affected_df, checks.get(table.name, []), by=EXTRACT_KEY
            )
        )
        batch.job.rows_written = replace_keys(
            get_extract_results_table(run.lake, table),
            extract_keys,
            results_df.select(*EXTRACT_KEY, "rule_id", *OUTCOME_COLUMNS),
            step=batch.step,
        )

    return start(run, name, BRONZE, stream, process_batch)
