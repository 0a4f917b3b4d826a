"""Tests that large-batch optimisations are bitwise identical to plain NumPy."""

import numpy as np
import pytest

from tabloom.models.network import layers
from tabloom.models.network.epoch import OptimizerState, train_shard
from tabloom.models.shards import Shard


@pytest.mark.parametrize(
    ("shape", "operand"),
    [
        ((1024, 256), (32, 256)),
        ((1024, 64), (128, 64)),
        ((1025, 64), (64,)),
        ((64, 64), (64,)),
    ],
)
def test_large_batch_broadcasts_single_tiled_operand(shape, operand):
    rng, operand_shapes = np.random.default_rng(3), []
    batch = rng.random(shape)
    unit_values = rng.random(shape[1])
    out = np.empty(shape)

    def subtract(left, right, out):
        operand_shapes.append(right.shape)
        np.subtract(left, right, out=out)

    layers.Workspace().by_unit(subtract, batch, unit_values, out)
    assert operand_shapes == [operand]
    np.testing.assert_array_equal(out, batch - unit_values)
