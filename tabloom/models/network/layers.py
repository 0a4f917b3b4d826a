"""The arithmetic of one mini-batch, as it runs inside a task."""

from __future__ import annotations

import math
from collections.abc import Hashable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import DTypeLike

from tabloom.models.losses import NetworkLoss
from tabloom.models.network.products import (
    THIN_DIM_THRESHOLD,
    aligned_zeros,
    prepare_matmul,
    supports_small_matmul,
)

NORM_EPSILON = 1e-5
NORM_MOMENTUM = 0.1
_SCORING_BATCH_SIZE = 512
# NumPy works through arrays in runs of this many entries.
_TILE_ENTRIES = 8192
_MIN_TILED_ENTRIES = 8 * _TILE_ENTRIES
_EINSUM_UNITS_THRESHOLD = 64


@dataclass(frozen=True)
class HiddenLayerConfig:
    """A hidden layer: linear, then batch normalisation if asked for, ReLU and dropout."""

    units: int
    dropout: float = 0.0
    normalized: bool = False


class LayerParams(NamedTuple):
    """Views on a layer's part of the weight vector. The last four are empty unless normalised."""

    weights: np.ndarray
    bias: np.ndarray
    gain: np.ndarray
    shift: np.ndarray
    mean: np.ndarray
    variance: np.ndarray


class Workspace:
    """Arrays that one mini-batch after another writes to.

    Large arrays go back to the operating system when they are freed, and getting them anew for
    every batch can take as long as the arithmetic on them.
    """

    def __init__(self) -> None:
        self._arrays: dict[tuple, np.ndarray] = {}
        self.last_pass: _ForwardBackwardPass | None = None

    def array(
        self, use: Hashable, shape: tuple[int, ...], dtype: DTypeLike
    ) -> np.ndarray:
        """The same array for the same arguments, with whatever it last held."""
        key = use, shape, dtype
        if key not in self._arrays:
            self._arrays[key] = aligned_zeros(shape, dtype)
        return self._arrays[key]

    def product(self, use: Hashable, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The matrix product, which holds until the next one of the same use."""
        shape = (len(left), right.shape[1])
        dtype = np.promote_types(left.dtype, right.dtype)
        return np.matmul(left, right, out=self.array(use, shape, dtype))

    def by_unit(
        self,
        operation: np.ufunc,
        values: np.ndarray,
        numbers: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Combine every row of `values` with `numbers`, one per unit, and write that to `out`.

        Plain broadcasting copies the numbers anew for every run; a large batch shares one tile.
        """
        rows, units = values.shape
        if (
            values.size >= _MIN_TILED_ENTRIES
            and rows % (tiled := -(-_TILE_ENTRIES // units)) == 0
        ):
            tile = self.array("tile", (tiled, units), numbers.dtype)
            tile[:] = numbers
            operation(
                values.reshape(-1, tiled, units),
                tile,
                out=out.reshape(-1, tiled, units),
            )
        else:
            operation(values, numbers, out=out)


@dataclass(frozen=True)
class Network:
    """The shape of a network. `leak` is the slope of the ReLU below zero.

    All its numbers lie in one flat vector, which is what tasks exchange and average: first the
    trained ones, then the running statistics of batch normalisation.
    """

    inputs: int
    hidden: list[HiddenLayerConfig]
    outputs: int
    leak: float = 0.0

    @property
    def trained_size(self) -> int:
        """How many numbers at the start of the vector the optimiser changes."""
        return sum(
            (fan_in + 1) * units + 2 * normed for fan_in, units, normed in self._sizes()
        )

    @property
    def size(self) -> int:
        """The length of the vector."""
        return self.trained_size + sum(2 * normed for _, _, normed in self._sizes())

    def layers(self, vector: np.ndarray) -> list[LayerParams]:
        """Cut a vector into layers without copying."""
        trained, running = np.split(vector, [self.trained_size])
        layers = []
        for fan_in, units, normed in self._sizes():
            ends = np.cumsum([fan_in * units, units, normed, normed])
            weights, bias, gain, shift, trained = np.split(trained, ends)
            mean, variance, running = np.split(running, [normed, 2 * normed])
            layers.append(
                LayerParams(
                    weights.reshape(fan_in, units), bias, gain, shift, mean, variance
                )
            )
        return layers

    def initial_vector(self, random: np.random.Generator) -> np.ndarray:
        """Weights and biases uniform within ±1/sqrt(inputs), and neutral normalisation."""
        vector = np.zeros(self.size, np.float32)
        for layer in self.layers(vector):
            bound = 1 / math.sqrt(len(layer.weights))
            layer.weights[:] = random.uniform(-bound, bound, layer.weights.shape)
            layer.bias[:] = random.uniform(-bound, bound, layer.bias.shape)
            layer.gain[:] = layer.variance[:] = 1
        return vector

    def logits(self, vector: np.ndarray, features: np.ndarray) -> np.ndarray:
        """The outputs with dropout off and normalisation frozen."""
        *hidden, last = self.layers(vector)
        logits = np.empty((len(features), self.outputs), vector.dtype)
        workspace = Workspace()
        for start in range(0, len(features), _SCORING_BATCH_SIZE):
            values = features[start : start + _SCORING_BATCH_SIZE]
            for position, layer in enumerate(hidden):
                values = workspace.product(position, values, layer.weights)
                workspace.by_unit(np.add, values, layer.bias, values)
                if layer.gain.size:
                    scale = layer.gain / np.sqrt(layer.variance + NORM_EPSILON)
                    workspace.by_unit(np.subtract, values, layer.mean, values)
                    workspace.by_unit(np.multiply, values, scale, values)
                    workspace.by_unit(np.add, values, layer.shift, values)
                floor = workspace.array("floor", values.shape, values.dtype)
                if self.leak:
                    np.multiply(values, self.leak, out=floor)
                else:
                    floor.fill(0)
                np.maximum(values, floor, out=values)
            logits[start : start + _SCORING_BATCH_SIZE] = (
                values @ last.weights + last.bias
            )
        return logits

    def backpropagate(
        self,
        layers: list[LayerParams],
        gradients: list[LayerParams],
        batch: tuple[np.ndarray, np.ndarray],
        loss: NetworkLoss,
        random: np.random.Generator,
        workspace: Workspace | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write the gradient of a batch's mean loss to `gradients`; return its logits and losses.

        Runs in training mode, and so also moves the running statistics in `layers`.
        """
        workspace = workspace or Workspace()
        prepared = workspace.last_pass
        if prepared is None or not prepared.serves(layers, gradients, batch[0]):
            prepared = workspace.last_pass = _ForwardBackwardPass(
                self, layers, gradients, batch[0], workspace
            )
        return prepared.run(*batch, loss, random, workspace)

    def _sizes(self) -> list[tuple[int, int, int]]:
        """Each layer's inputs, units and normalised units."""
        shapes = [*self.hidden, HiddenLayerConfig(self.outputs)]
        fan_ins = [self.inputs, *(shape.units for shape in self.hidden)]
        return [
            (fan_in, shape.units, shape.units if shape.normalized else 0)
            for fan_in, shape in zip(fan_ins, shapes, strict=True)
        ]


class _ForwardBackwardPass:
    """Forwards and backwards through a network, laid out once for all batches of one shape.

    With small batches, finding the arrays and cutting them into tiles at every step would cost
    what the tiles save.
    """

    def __init__(
        self,
        network: Network,
        layers: list[LayerParams],
        gradients: list[LayerParams],
        features: np.ndarray,
        workspace: Workspace,
    ) -> None:
        self._layers, self._gradients = layers, gradients
        self._features = values = workspace.array(
            "features", features.shape, features.dtype
        )
        self._hidden = []
        for position in range(len(network.hidden)):
            arrays = layers[position], gradients[position], values
            self._hidden.append(_HiddenLayerPass(network, position, *arrays, workspace))
            values = self._hidden[-1].outputs
        self._last_inputs = values

    def serves(
        self,
        layers: list[LayerParams],
        gradients: list[LayerParams],
        features: np.ndarray,
    ) -> bool:
        alike = (
            features.shape == self._features.shape
            and features.dtype == self._features.dtype
        )
        return alike and layers is self._layers and gradients is self._gradients

    def run(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        loss: NetworkLoss,
        random: np.random.Generator,
        workspace: Workspace,
    ) -> tuple[np.ndarray, np.ndarray]:
        self._features[:] = features
        for hidden in self._hidden:
            hidden.forward(random, workspace)
        values = self._last_inputs
        last = self._layers[-1]
        gradient = self._gradients[-1]
        logits = values @ last.weights + last.bias

        losses, slopes = loss(logits, labels)
        slopes = (slopes / len(labels)).astype(logits.dtype, copy=False)
        np.matmul(values.T, slopes, out=gradient.weights)
        _sum_columns(slopes, out=gradient.bias)
        if self._hidden:
            # For a single unit `matmul` falls back on a plain loop, where `dot` still calls BLAS.
            multiply = np.dot if slopes.shape[1] == 1 else np.matmul
            multiply(slopes, last.weights.T, out=values)
        for hidden in reversed(self._hidden):
            hidden.backward(workspace)
        return logits, losses


class _HiddenLayerPass:
    """A hidden layer's part of a `_Pass`. Values that have served are replaced by their slopes."""

    def __init__(
        self,
        network: Network,
        position: int,
        layer: LayerParams,
        gradient: LayerParams,
        inputs: np.ndarray,
        workspace: Workspace,
    ) -> None:
        self._shape = network.hidden[position]
        self._leak = network.leak
        self._layer, self._gradient = layer, gradient
        rows, units = size = len(inputs), self._shape.units
        dtype = np.promote_types(inputs.dtype, layer.weights.dtype)
        self.outputs = self._sums = workspace.array(("outputs", position), size, dtype)
        if self._shape.normalized:
            self._sums = workspace.array(("sums", position), size, dtype)
        self._gate = workspace.array(("gate", position), size, dtype)
        self._passes, self._kept = workspace.array("masks", (2, *size), bool)
        self._mean, self._variance, self._inverse_spread = np.empty((3, units), dtype)
        # NumPy would convert a Python number anew for every call.
        self._rows, self._unbias, self._momentum, self._epsilon, self._scale = (
            np.array(number, dtype)
            for number in (
                rows,
                rows / max(rows - 1, 1),
                NORM_MOMENTUM,
                NORM_EPSILON,
                1 / (1 - self._shape.dropout),
            )
        )
        # BLAS adds up a few rows quickest. It would take them out of order for one row of ones.
        is_thin = 1 < rows <= THIN_DIM_THRESHOLD and supports_small_matmul(self.outputs)
        self._ones = np.ones((2, rows), dtype) if is_thin else None

        self._find_sums = prepare_matmul(inputs, layer.weights, self._sums)
        self._backward_products = [
            prepare_matmul(inputs.T, self.outputs, gradient.weights)
        ]
        if position:
            self._backward_products.append(
                prepare_matmul(self.outputs, layer.weights.T, inputs)
            )

    def forward(self, random: np.random.Generator, workspace: Workspace) -> None:
        sums = self._sums
        outputs = self.outputs
        layer = self._layer
        self._find_sums()
        workspace.by_unit(np.add, sums, layer.bias, sums)
        if self._shape.normalized:
            self._standardize(workspace)
            workspace.by_unit(np.multiply, sums, layer.gain, outputs)
            workspace.by_unit(np.add, outputs, layer.shift, outputs)
        self._set_gate(random, workspace)
        outputs *= self._gate

    def backward(self, workspace: Workspace) -> None:
        slopes = self.outputs
        standardized = self._sums
        gradient = self._gradient
        slopes *= self._gate
        if self._shape.normalized:
            self._add_up_products(slopes, standardized, gradient.gain)
            self._add_up(slopes, gradient.shift)
            workspace.by_unit(np.subtract, slopes, gradient.shift / self._rows, slopes)
            workspace.by_unit(
                np.multiply, standardized, gradient.gain / self._rows, standardized
            )
            slopes -= standardized
            workspace.by_unit(
                np.multiply, slopes, self._layer.gain * self._inverse_spread, slopes
            )
        self._add_up(slopes, gradient.bias)
        for multiply in self._backward_products:
            multiply()

    def _standardize(self, workspace: Workspace) -> None:
        sums = self._sums
        mean = self._mean
        variance = self._variance
        self._add_up(sums, mean)
        mean /= self._rows
        workspace.by_unit(np.subtract, sums, mean, sums)
        self._add_up_products(sums, sums, variance)
        variance /= self._rows
        np.reciprocal(np.sqrt(variance + self._epsilon), out=self._inverse_spread)
        workspace.by_unit(np.multiply, sums, self._inverse_spread, sums)
        if len(sums) > 1:
            variance *= self._unbias
            for running, found in (self._layer.mean, mean), (
                self._layer.variance,
                variance,
            ):
                running += self._momentum * (found - running)

    def _set_gate(self, random: np.random.Generator, workspace: Workspace) -> None:
        """The factor that ReLU and dropout together apply to each entry, forwards and backwards."""
        gate = self._gate
        passes = self._passes
        kept = self._kept
        dropout = self._shape.dropout
        np.greater(self.outputs, 0, out=passes)
        if dropout:
            # Sixteen random bits per entry are plenty, and several times cheaper than a float.
            bits = random.bit_generator.random_raw(gate.size // 4 + 1).view(np.uint16)
            np.greater_equal(
                bits[: gate.size].reshape(gate.shape), int(dropout * 2**16), out=kept
            )
            passes &= kept
        gate[:] = passes.view(np.uint8)
        if dropout:
            gate *= self._scale
        if self._leak:
            floor = workspace.array("floor", gate.shape, gate.dtype)
            np.multiply(
                kept.view(np.uint8) if dropout else 1,
                self._leak * self._scale,
                out=floor,
            )
            np.maximum(gate, floor, out=gate)

    def _add_up(self, values: np.ndarray, out: np.ndarray) -> None:
        if self._ones is None:
            _sum_columns(values, out)
        else:
            out[:] = (self._ones @ values)[0]

    def _add_up_products(
        self, left: np.ndarray, right: np.ndarray, out: np.ndarray
    ) -> None:
        """May overwrite the gate, so it comes before that is set or after it has served."""
        if self._ones is None:
            np.einsum("ij,ij->j", left, right, out=out)
        else:
            self._add_up(np.multiply(left, right, out=self._gate), out)


def _sum_columns(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Column sums. Both ways add in the same order; `einsum` is quicker for many short rows."""
    rows, units = values.shape
    if 1 < units <= _EINSUM_UNITS_THRESHOLD < rows:
        return np.einsum("ij->j", values, out=out)
    return np.add.reduce(values, out=out)
