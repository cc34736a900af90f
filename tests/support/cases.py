"""Run query test cases in a separate Spark session, in parallel with the other tests."""

from __future__ import annotations

import traceback
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa

from tillhouse.jobs.load import run_load
from tillhouse.jobs.run import Run
from tillhouse.queries import all_queries
from tillhouse.session import build_session, run_concurrently
from tillhouse.settings import DEFAULT_AS_OF
from tillhouse.sources.extracts import ExtractFolder
from tillhouse.storage.lake import Lake

# (dataset name, query name). The "lake" dataset is loaded into a scratch lake before it is queried.
Case = tuple[str, str]


def compute_cases(
    cases: Sequence[Case], folders: Mapping[str, Path], options: Mapping[str, str]
) -> dict[Case, pa.Table | str]:
    """Return each case's result as an Arrow table, or its traceback if the query fails."""
    with build_session("local[*]", options) as spark:
        spark.sparkContext.setLogLevel("OFF")
        paths = {dataset: str(folder) for dataset, folder in folders.items()}
        if any(dataset == "lake" for dataset, _ in cases):
            run = Run(Lake.scratch(spark), DEFAULT_AS_OF)
            run_load(run, ExtractFolder(spark, paths["lake"]), skip_quality=True)
            paths["lake"] = run.lake.root

        def run_case(case: Case) -> pa.Table | str:
            dataset, query_name = case
            try:
                return all_queries()[query_name](spark, paths[dataset]).toArrow()
            except Exception:
                return traceback.format_exc()

        return dict(
            zip(cases, run_concurrently(spark, run_case, cases, workers=4), strict=True)
        )
