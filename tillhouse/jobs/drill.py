"""Fault injection to verify that the data quality rules detect known bad rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.jobs.quality import check_tables
from tillhouse.jobs.run import Run
from tillhouse.quality.rules import Rule
from tillhouse.storage.lake import SILVER, Lake

FAULT_INJECTION_ENVIRONMENTS = ("dev", "test")


def run_fault_injection(
    run: Run, name: str, df: DataFrame, invalid_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return rule results for the silver table ``name`` before and after injecting ``invalid_df``.

    The checks run on a copy of ``df`` in a scratch lake, so the real table and quality log are
    unaffected. Columns missing from ``invalid_df`` are filled with nulls.
    """
    if run.settings.environment not in FAULT_INJECTION_ENVIRONMENTS:
        raise PermissionError(
            f"quality drills are not allowed in {run.settings.environment}"
        )
    scratch_run = replace(run, lake=Lake.scratch(run.spark))
    scratch_table = scratch_run.lake.table(SILVER, name)

    def run_checks(phase: str) -> DataFrame:
        return check_tables(
            scratch_run, SILVER, {f"silver_{name}": scratch_table.read()}, rules
        ).select(
            "rule_id",
            col("total_records").alias(f"total_{phase}"),
            col("failed_records").alias(f"failed_{phase}"),
            col("status").alias(f"status_{phase}"),
        )

    scratch_table.replace(df)
    baseline_df = run_checks("before")
    scratch_table.append(invalid_df)
    return baseline_df.join(run_checks("after"), "rule_id")
