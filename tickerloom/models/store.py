"""Persistence for fitted Spark ML pipelines."""

from datetime import datetime, timezone

from pyspark.ml import PipelineModel


def save_and_reload(model: PipelineModel, folder: str) -> PipelineModel:
    """Save a model as a new timestamped version and return the reloaded copy.

    Scoring with the reloaded copy ensures that the stored model reproduces the published results.
    """
    path = f"{folder}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.save(path)
    return PipelineModel.load(path)
