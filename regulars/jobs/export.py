"""Export models that a Spark session can load and apply without this library."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from regulars.learning.forest import ReturnModel
from regulars.learning.portable import to_pipeline_model
from regulars.sources.workspace import Workspace


def export_model(workspace: Workspace, model_name: str) -> str:
    """Export the live version of a saved model under the same name and return the export path."""
    model = ReturnModel.load(workspace.model(model_name))
    return export_pipeline(to_pipeline_model(model), workspace, model_name)


def export_pipeline(pipeline: PipelineModel, workspace: Workspace, name: str) -> str:
    """Export a fitted pipeline as ``name`` and return the path for ``PipelineModel.load``."""
    with workspace.export(name).new_version({"format": "PipelineModel"}) as version_dir:
        pipeline.save(f"{version_dir}/pipeline")
    return get_latest_export_path(workspace, name)


def get_latest_export_path(workspace: Workspace, name: str) -> str:
    """Return the latest complete export path for ``name``, or raise ``FileNotFoundError``."""
    return f"{workspace.export(name).latest().folder}/pipeline"
