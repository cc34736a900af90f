"""Boundary tests for the monitoring reports on logs and watermarks."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tests.support.frames import create_df, values
from tests.support.shop import order, raw
from tillhouse.plans import monitoring
from tillhouse.settings import DEFAULT_AS_OF, SLA_DURATION
from tillhouse.storage.lake import JOURNAL_SCHEMAS


def log(name: str, *rows: dict) -> DataFrame:
    return create_df(JOURNAL_SCHEMAS[name], rows)


@pytest.mark.parametrize("limit", [0, 201])
def test_latest_runs_rejects_out_of_range_limit(limit):
    with pytest.raises(ValueError, match="from 1 to 200"):
        monitoring.latest_runs(log("execution_log"), limit)


def test_window_start_is_inclusive_for_statuses_and_exclusive_for_durations():
    runs_df = log(
        "execution_log",
        {"job_name": "a", "status": "SUCCESS", "started_at": "2025-06-24"},
    )
    assert values(monitoring.status_counts(runs_df, datetime(2025, 6, 24))) == [
        ("SUCCESS", 1, 1)
    ]
    assert monitoring.duration_series(runs_df, datetime(2025, 6, 24)).isEmpty()


def test_any_overrun_counts_as_sla_breach():
    runs_df = log(
        "execution_log",
        {"log_id": 1, "run_id": "a", "started_at": "2025-06-30 18:00:00"},
        {"log_id": 2, "run_id": "a", "started_at": "2025-06-30 17:59:59.999999"},
        {
            "log_id": 3,
            "run_id": "b",
            "started_at": "2025-01-01",
            "completed_at": "2025-01-02",
        },
    )
    errors_df = log(
        "error_log",
        *({"run_id": "a", "is_resolved": v} for v in (None, False, True)),
        {},
    )
    breaches_df = monitoring.find_sla_breaches(
        runs_df, errors_df, DEFAULT_AS_OF, SLA_DURATION
    )
    assert values(breaches_df, "log_id", "is_open", "seconds_over", "open_errors") == [
        (2, True, 0, 2),
        (3, False, 18 * 3600, 0),
    ]
