"""Loaders for externally trained models stored in two tables.

``saved_features`` lists each task's inputs and scaling parameters, and ``saved_weights`` has one
row per unit of each model. Both are loaded into the same stages that tabloom training produces.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col

from tabloom.errors import InputError
from tabloom.features.vectors import SavedInput, SavedInputs
from tabloom.models.linear import LinearModel
from tabloom.models.network.layers import HiddenLayerConfig, Network
from tabloom.models.network.model import NetworkModel
from tabloom.operators.sizing import collect_bounded
from tabloom.session import run_concurrently
from tabloom.sources.tables import Table

MAX_INPUTS = 100_000
MAX_UNITS = 20_000

_NORM_COLUMNS = ("norm_gain", "norm_shift", "norm_mean", "norm_var")
SAVED_FEATURES = Table(
    "saved_features",
    {
        "task": "string",
        "input_no": "int",
        "feature": "string",
        "kind": "string",
        "source_column": "string",
        "level_text": "string",
        "center": "double",
        "spread": "double",
    },
)
SAVED_WEIGHTS = Table(
    "saved_weights",
    {
        "model_name": "string",
        "layer_no": "int",
        "unit_no": "int",
        "weights": "array<double>",
        "bias": "double",
        **dict.fromkeys(_NORM_COLUMNS, "double"),
    },
)


def load_inputs(spark: SparkSession, folder: str, task: str) -> SavedInputs:
    """Load the feature order and scaling parameters for a task's models."""
    inputs_df = (
        SAVED_FEATURES.read(spark, folder).filter(col("task") == task).drop("task")
    )
    rows = collect_bounded(inputs_df, MAX_INPUTS, f"saved inputs for {task}")
    if not rows:
        raise InputError(f"{SAVED_FEATURES.name} has no inputs for the task {task}.")
    return SavedInputs([SavedInput(*fields) for _, *fields in sorted(rows)])


def load_models(
    spark: SparkSession, folder: str, task: str, model_names: list[str]
) -> tuple[SavedInputs, dict[str, LinearModel | NetworkModel]]:
    """Load a task's inputs and the requested models, keyed by name.

    A single-unit model is loaded as a linear model, which outputs probabilities if its name ends in
    'logistic'. In a network, every layer except the last is batch-normalised.
    """

    def read_units() -> list[Row]:
        weights_df = SAVED_WEIGHTS.read(spark, folder).filter(
            col("model_name").isin(model_names)
        )
        return sorted(collect_bounded(weights_df, MAX_UNITS, "saved units"))

    inputs, units = run_concurrently(
        spark, lambda: load_inputs(spark, folder, task), read_units
    )
    models = {}
    for name in model_names:
        model_units = [unit for unit in units if unit.model_name == name]
        if not model_units or len(model_units[0].weights) != len(inputs.inputs):
            raise InputError(
                f"{SAVED_WEIGHTS.name} has no model {name} for the inputs of {task}."
            )
        if len(model_units) == 1:
            models[name] = LinearModel(
                model_units[0].weights, model_units[0].bias, name.endswith("logistic")
            )
        else:
            models[name] = _build_network_model(model_units)
    return inputs, models


def _build_network_model(units: list[Row]) -> NetworkModel:
    saved_layers = [
        list(layer) for _, layer in groupby(units, lambda unit: unit.layer_no)
    ]
    hidden_layers = [
        HiddenLayerConfig(len(layer), normalized=True) for layer in saved_layers[:-1]
    ]
    network = Network(len(units[0].weights), hidden_layers, len(saved_layers[-1]))
    params = np.zeros(network.size)
    for layer_units, (weights, bias, *norm_params) in zip(
        saved_layers, network.layers(params), strict=True
    ):
        weights[:] = np.transpose([unit.weights for unit in layer_units])
        bias[:] = [unit.bias for unit in layer_units]
        for values, column in zip(norm_params, _NORM_COLUMNS, strict=True):
            values[:] = [unit[column] for unit in layer_units[: len(values)]]
    return NetworkModel(network, params)
