from __future__ import annotations

import multiprocessing
import os
from collections.abc import Iterator
from datetime import timedelta
from multiprocessing.pool import AsyncResult
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_extracts
from tests.support.cases import compute_cases
from tillhouse.jobs.run import Run
from tillhouse.session import build_session
from tillhouse.settings import DEFAULT_AS_OF, Settings
from tillhouse.storage.lake import Lake

pytest.register_assert_rewrite("tests.support.sql")

TEST_OPTIONS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Results must not depend on the session time zone, so test with one that observes DST.
    "spark.sql.session.timeZone": "America/New_York",
    # The inputs are too small to benefit from the JVM's optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_OPTIONS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    edge_case_dir = write_edge_case_extracts(tmp_path_factory.mktemp("awkward"))
    return {
        "sample": samples / "sf0.01",
        "awkward": edge_case_dir,
        "lake": samples / "sf0.001",
    }


@pytest.fixture(scope="session", autouse=True)
def computed_ahead(request: pytest.FixtureRequest) -> Iterator[AsyncResult | None]:
    """Precompute the cases of tests marked ``computed_ahead`` in a background process.

    Tests run serially, which leaves most cores free for this work.
    """
    marked_tests = (
        item
        for item in request.session.items
        if item.get_closest_marker("computed_ahead")
    )
    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in marked_tests
    ]
    if not cases or not os.environ.get("TEST_DATA_DIR"):
        yield None
        return
    args = cases, request.getfixturevalue("folders"), TEST_OPTIONS
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield pool.apply_async(compute_cases, args)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def run(lake: Lake) -> Run:
    return Run(
        lake, DEFAULT_AS_OF, Settings(environment="test", retry_delay=timedelta(0))
    )
