"""Deployment-specific configuration."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from enum import StrEnum

# Default as-of time for the built-in queries. No query plan reads the system clock, so every
# result is reproducible from its inputs and this value.
DEFAULT_AS_OF = datetime(2025, 7, 1)
# Run time of the previous load, for queries that merge one load into another.
DEFAULT_PREVIOUS_LOAD = datetime(2025, 6, 1)
# Training data cutoff; early enough to leave a holdout period for evaluating forecasts.
DEFAULT_MODEL_CUTOFF = datetime(2025, 4, 1)

SLA_DURATION = timedelta(hours=6)
AUDIT_RETENTION_DAYS = 90


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, following the lake's convention."""
    return datetime.now(UTC).replace(tzinfo=None)


class WatermarkBasis(StrEnum):
    """How a source's watermark advances, which determines the rows the next load extracts.

    Attributes:
        RUN: The run time. The next load extracts rows that changed after it.
        CHANGE: The latest extracted change time, which the next load includes again. This is
            safer under clock skew between source and cluster; silver deduplicates the overlap.
        ARRIVAL: The latest extract's arrival time. The next load reads every later extract in
            full, so this is the only option that never misses late-arriving rows. Extracts must
            arrive atomically and in order. Does not apply to database sources.
    """

    RUN = "run"
    CHANGE = "change"
    ARRIVAL = "arrival"


@dataclass(frozen=True)
class Settings:
    """Configuration for the jobs in a run.

    Attributes:
        environment: ``dev``, ``test`` or ``prod``; quality drills run only in the first two.
        retries: Maximum number of retries for a failed stage.
        retry_delay: Delay before the first retry. Doubles with each subsequent retry.
        service_limit: SLA for load duration. Exceeding it raises an alert.
        parallel_tables: Number of independent tables in a layer to build concurrently. With
            1 they are built sequentially, and the first failure ends the attempt.
        strict_quality: Whether a failed critical rule halts the load rather than only alerting.
        watermark: Watermark strategy that bronze uses to identify new source rows.
        incremental_facts: Rebuild only the facts whose line, order, product cost or customer
            key changed. The result is identical to a full rebuild.
        masked_columns: Customer columns stored only as hashes in silver, and therefore gold.
            Persisted in the lake, so later runs do not need to specify them again.
        erasure: Expire the current version of deactivated customers instead of merging them, mask
            all contact details, and exclude names and birth dates from gold. Also persisted.
        stream_interval: Trigger interval for streaming jobs, such as ``5 minutes``. If unset,
            they process all available data and stop.
    """

    environment: str = field(
        default_factory=lambda: os.environ.get("TILLHOUSE_ENV", "dev")
    )
    retries: int = 3
    retry_delay: timedelta = timedelta(seconds=30)
    service_limit: timedelta = SLA_DURATION
    parallel_tables: int = 8
    strict_quality: bool = False
    watermark: WatermarkBasis = WatermarkBasis.RUN
    incremental_facts: bool = False
    masked_columns: tuple[str, ...] = ()
    erasure: bool = False
    stream_interval: str | None = None
