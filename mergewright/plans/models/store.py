"""Persist a fitted model in the same release as its output tables."""

import logging
import uuid

from pyspark.ml import PipelineModel

from mergewright.sources.target import DraftRelease, Release

log = logging.getLogger(__name__)


def save_model(
    draft: DraftRelease, name: str, model: PipelineModel | None
) -> PipelineModel | None:
    """Save a model and return a reloaded copy. None means there was no training data.

    Use the returned model for scoring. A freshly fitted model references the SparkSession through its
    training summary, so it cannot always be serialized and sent to executors.
    """
    path = None
    if model is not None:
        path = f"models/{name}/{draft.number}-{uuid.uuid4().hex[:12]}"
        model.save(f"{draft.root}/{path}")
    draft.properties[name] = {"path": path}
    return load_model(draft, name)


def load_model(release: Release, name: str) -> PipelineModel | None:
    path = release.properties[name]["path"]
    return PipelineModel.load(f"{release.root}/{path}") if path else None


def publish_with_metrics(
    draft: DraftRelease, name: str, metrics: dict[str, float | None]
) -> None:
    """Record the model's holdout metrics in the release properties and publish the draft."""
    draft.properties[name].update(metrics)
    draft.publish()
    log.info("%s on newer rows: %s", name, metrics)
