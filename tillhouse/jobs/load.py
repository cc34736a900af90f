"""Entry point for the end-to-end load: bronze ingestion, silver, quality checks and gold."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from tillhouse.catalog import LakeCatalog
from tillhouse.jobs.bronze import run_bronze
from tillhouse.jobs.gold import run_gold
from tillhouse.jobs.quality import (
    QualityGateError,
    check_layer,
    enforce_quality_gate,
    get_active_rules,
)
from tillhouse.jobs.run import Run, logger
from tillhouse.jobs.silver import run_silver
from tillhouse.quality.rules import Rule
from tillhouse.sources.extracts import Source
from tillhouse.statuses import FAILED, SKIPPED, SUCCESS
from tillhouse.storage.lake import BRONZE, GOLD, SILVER

ALL = "all"
QUALITY = "quality"
GOLD_QUALITY = "gold_quality"
LAYERS = (ALL, BRONZE, SILVER, GOLD, QUALITY)

# A callable that executes a stage. It returns False for a non-retryable failure.
StageFunction = Callable[[Run], bool | None]


def run_load(
    run: Run,
    source: Source | None = None,
    rules: Sequence[Rule] | None = None,
    *,
    layer: str = ALL,
    tables: Sequence[str] | None = None,
    fail_fast: bool = False,
    skip_quality: bool = False,
) -> dict[str, str]:
    """Run the stages in order, retrying on errors, and return the status of each stage.

    A bronze failure skips all downstream stages; a silver failure skips gold. A failed critical
    rule fails its quality stage but blocks gold only in strict quality mode.

    Args:
        source: Source to extract from. Required only for bronze.
        rules: Data quality rules. Defaults to the lake's active rules.
        layer: One of ``LAYERS``. Silver and gold are each followed by their checks, and
            ``quality`` checks both layers without reloading them.
        tables: Extract only these source tables.
        fail_fast: Skip all remaining stages after any stage fails.
        skip_quality: Skip the data quality checks.
    """
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {', '.join(LAYERS)}, not {layer}")
    if source is None and layer in (ALL, BRONZE):
        raise ValueError("loading bronze needs a source")
    statuses: dict[str, str] = {}
    catalog = LakeCatalog(run.lake, run.at)

    def run_stage(
        name: str, stage_fn: StageFunction, depends_on: Iterable[str] = ()
    ) -> None:
        if any(
            statuses.get(upstream) == FAILED
            for upstream in (statuses if fail_fast else depends_on)
        ):
            run.skip(name)
            statuses[name] = SKIPPED
        else:
            statuses[name] = _with_retries(run, name, stage_fn)
            _check_sla(run, name)

    def make_quality_stage(target_layer: str) -> StageFunction:
        def run_checks(attempt: Run) -> bool:
            active_rules = get_active_rules(catalog) if rules is None else rules
            return enforce_quality_gate(
                attempt,
                target_layer,
                check_layer(attempt, catalog, target_layer, active_rules),
            )

        return run_checks

    try:
        if layer in (ALL, BRONZE):
            run_stage(BRONZE, lambda attempt: run_bronze(attempt, source, tables))
        if layer in (ALL, SILVER):
            run_stage(SILVER, run_silver, depends_on=[BRONZE])
        if layer in (ALL, SILVER, QUALITY) and not skip_quality:
            run_stage(QUALITY, make_quality_stage(SILVER), depends_on=[BRONZE])
        if layer in (ALL, GOLD):
            run_stage(GOLD, run_gold, depends_on=[BRONZE, SILVER])
        if (layer == QUALITY or statuses.get(GOLD) == SUCCESS) and not skip_quality:
            run_stage(GOLD_QUALITY, make_quality_stage(GOLD))
    finally:
        run.log_duration("load")
    return statuses


def _with_retries(run: Run, stage: str, stage_fn: StageFunction) -> str:
    max_attempts = run.settings.retries + 1
    for attempt in range(1, max_attempts + 1):
        try:
            return (
                FAILED if stage_fn(replace(run, attempt=attempt)) is False else SUCCESS
            )
        except QualityGateError:
            raise
        except Exception as error:
            logger.warning(
                "attempt %d of %d at %s failed: %s", attempt, max_attempts, stage, error
            )
            if attempt == max_attempts:
                run.alert(
                    f"Stage {stage} failed",
                    f"Gave up after {max_attempts} attempts: {error}",
                )
            else:
                time.sleep(
                    run.settings.retry_delay.total_seconds() * 2 ** (attempt - 1)
                )
    return FAILED


def _check_sla(run: Run, stage: str) -> None:
    elapsed = run.elapsed()
    sla = run.settings.service_limit
    if elapsed > sla:
        run.alert(
            "Service limit exceeded",
            f"Stage {stage} ended {elapsed} into a load of {sla}",
        )
