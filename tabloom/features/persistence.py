"""Save a fitted pipeline, including its classifier, and load it without the training data.

The ``pipeline.json`` manifest lists every stage and its fitted parameters in human-readable form.
Weight arrays are stored alongside it as ``.npy`` files, and lookup tables as Spark-written Parquet.
MLlib models are saved in their native format.
Nothing is pickled, and the manifest is written last, so a partial save cannot be loaded.
"""

from __future__ import annotations

import dataclasses
import inspect
import itertools
import pkgutil
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from tabloom.errors import InputError
from tabloom.features.stages import chain
from tabloom.sources.storage import Location

MANIFEST = "pipeline.json"


def save_pipeline(pipeline: PipelineModel, folder: Location) -> None:
    """Save the pipeline to a folder that does not already contain one."""
    artifact_dirs = (folder / f"attachment-{i}" for i in itertools.count())
    (folder / MANIFEST).write_json(
        {"stages": _encode(chain(pipeline).stages, artifact_dirs)}
    )


def load_pipeline(
    folder: Location, trusted_packages: Sequence[str] = ()
) -> PipelineModel:
    """Load a saved pipeline. Stages may only come from this package and `trusted_packages`."""
    if not (folder / MANIFEST).exists():
        raise InputError(f"There is no saved pipeline at {folder.path}.")
    allowlist = {__name__.partition(".")[0], *trusted_packages}
    return PipelineModel(
        _decode((folder / MANIFEST).read_json()["stages"], folder, allowlist)
    )


def _encode(value: Any, artifact_dirs: Iterator[Location]) -> Any:
    """Encode a value for JSON. Anything other than a scalar or list becomes a type-tagged dict."""
    if isinstance(value, DataFrame):
        target = next(artifact_dirs)
        target.write_table(value)
        return {"table": target.name}
    if isinstance(value, np.ndarray):
        target = next(artifact_dirs)
        (target / "array.npy").write_array(value)
        return {"array": target.name}
    if isinstance(value, GBTClassificationModel):
        target = next(artifact_dirs)
        value.save(target.path)
        return {"trees": target.name}
    if inspect.isfunction(value):
        return {"function": _import_name(value)}
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"class": _import_name(type(value)), **_encode(fields, artifact_dirs)}
    if isinstance(value, Mapping):
        return {
            "entries": {
                key: _encode(entry, artifact_dirs) for key, entry in value.items()
            }
        }
    if isinstance(value, list | tuple):
        return [_encode(entry, artifact_dirs) for entry in value]
    if value is None or isinstance(value, str | int | float):
        return value
    raise TypeError(f"A pipeline with a {type(value).__name__} in it cannot be saved.")


def _decode(value: Any, folder: Location, allowlist: set[str]) -> Any:
    match value:
        case list():
            return [_decode(entry, folder, allowlist) for entry in value]
        case {"table": name} | {"array": name} | {"trees": name} if not (
            folder / name
        ).exists():
            raise InputError(
                f"The saved pipeline at {folder.path} lacks its part {name}."
            )
        case {"trees": name}:
            return GBTClassificationModel.load((folder / name).path)
        case {"table": name}:
            return folder.spark.read.parquet((folder / name).path)
        case {"array": name}:
            return (folder / name / "array.npy").read_array()
        case {"function": name}:
            return _resolve(name, allowlist)
        case {"class": name, "entries": entries}:
            cls = _resolve(name, allowlist)
            if not dataclasses.is_dataclass(cls):
                raise InputError(f"{name} is not a class that a pipeline can hold.")
            return cls(**_decode({"entries": entries}, folder, allowlist))
        case {"entries": entries}:
            return {
                key: _decode(entry, folder, allowlist) for key, entry in entries.items()
            }
    return value


def _import_name(obj: Any) -> str:
    if "<" in obj.__qualname__:
        raise TypeError(
            f"Only top-level functions can be saved, not {obj.__qualname__}."
        )
    return f"{obj.__module__}:{obj.__qualname__}"


def _resolve(name: str, allowlist: set[str]) -> Any:
    package = name.partition(":")[0].partition(".")[0]
    if package in allowlist and _import_name(obj := pkgutil.resolve_name(name)) == name:
        return obj
    raise InputError(
        f"The pipeline refers to {name}, which is not defined in a trusted package."
    )
