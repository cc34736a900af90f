"""Versioned model storage in the lake. Each training run adds a version; none is overwritten."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable

from tillhouse.jobs.run import Job, Run
from tillhouse.storage import files
from tillhouse.storage.lake import MODELS, Lake

Model = TypeVar("Model", bound=MLReadable)


def save_model(run: Run, job: Job, name: str, model: MLWritable) -> None:
    model_dir = run.lake.path(MODELS, name)
    staging_path = f"{model_dir}/draft-{job.run_id}"
    model.save(staging_path)
    files.publish(
        run.spark,
        staging_path,
        f"{model_dir}/{_latest_version(run.lake, name) + 1:06d}",
    )


def load_model(lake: Lake, name: str, model_class: type[Model]) -> Model:
    """Load the latest saved version of the model."""
    version = _latest_version(lake, name)
    if not version:
        raise LookupError(f"no model {name} has been trained in {lake.root}")
    return model_class.load(lake.path(MODELS, f"{name}/{version:06d}"))


def _latest_version(lake: Lake, name: str) -> int:
    return int(
        files.find_last_glob_match(lake.spark, lake.path(MODELS, f"{name}/[0-9]*")) or 0
    )
