"""Versioned model storage. A folder holds versions numbered from 1, one of which is marked as current."""

from dataclasses import fields

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from gridflow.model.forest import ConsumptionModel
from gridflow.sources.files import CommitLog
from gridflow.sources.outputs import OutputFolder


class ModelStore:
    """A model registry that replaces the current model atomically: readers see either the old or the new version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._versions = CommitLog(spark, f"{folder}/versions")
        self._current = CommitLog(spark, f"{folder}/current")

    def current_version(self) -> int | None:
        return self._current.latest().get("version")

    def save(self, model: ConsumptionModel, make_current: bool = True) -> int:
        """Save a model with its feature order, medians, training means and evaluation, and return its version."""
        version = max(self._versions.last_number(), 0) + 1
        # A save that failed before committing may have left a folder for this version.
        with OutputFolder(
            self._spark, self._path(version), "metadata", "stages"
        ).draft() as staging_dir:
            model.pipeline.save(staging_dir)
        metadata = {
            field.name: getattr(model, field.name)
            for field in fields(model)
            if field.name != "pipeline"
        }
        self._versions.add(metadata, version)
        if make_current:
            self.promote(version)
        return version

    def promote(self, version: int) -> None:
        """Mark a saved version as current. Other versions can still be loaded."""
        self._require(version)
        self._current.add({"version": version})

    def pipeline_path(self, version: int | None = None) -> str:
        """Return the path of a version (default: current), which `PipelineModel.load` can read without this library."""
        return self._path(self._require(version))

    def load(self, version: int | None = None) -> ConsumptionModel:
        """Load a saved version (default: current) entirely from storage."""
        version = self._require(version)
        metadata = self._versions.read(version)
        pipeline = PipelineModel.load(self._path(version))
        return ConsumptionModel(
            pipeline=pipeline, **{**metadata, "features": tuple(metadata["features"])}
        )

    def _require(self, version: int | None) -> int:
        version = self.current_version() if version is None else version
        if version not in self._versions.numbers():
            description = "current model" if version is None else f"version {version}"
            raise FileNotFoundError(f"{self._folder} has no {description}")
        return version

    def _path(self, version: int) -> str:
        return f"{self._folder}/versions/{version}"
