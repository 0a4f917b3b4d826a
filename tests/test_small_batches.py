"""Tests that small-batch optimizations are bitwise identical to plain NumPy."""

from dataclasses import replace

import numpy as np
import pytest

from tabloom.models.network import epoch, layers, products
from tabloom.models.shards import Shard


def train_one_epoch(settings, num_features, num_rows):
    rng = np.random.default_rng(4)
    network = settings.network(num_features)
    shard = Shard(
        0,
        rng.random((num_rows, num_features), np.float32),
        rng.integers(3, size=num_rows),
    )
    moments = np.zeros((2, network.trained_size), np.float32)
    state = epoch.OptimizerState(network.initial_vector(rng), moments, 0.0)
    return epoch.train_shard(settings, state, 1, settings.learning_rate, shard)


@pytest.mark.parametrize("orders", ["CC", "FC", "CF"])
@pytest.mark.parametrize(
    "size", [(64, 512, 256), (512, 64, 256), (64, 256, 512), (301, 64, 128)]
)
def test_prepared_matmul_reflects_in_place_operand_updates(monkeypatch, size, orders):
    monkeypatch.setattr(products, "_has_small_products", lambda: True)
    left, right = (np.zeros(size[i : i + 2], np.float32, orders[i]) for i in (0, 1))
    rng = np.random.default_rng(5)
    out = np.empty(size[::2], np.float32)
    matmul = products.prepare_matmul(left, right, out)
    for _ in range(2):
        left[:], right[:] = (
            rng.integers(-9, 9, operand.shape) for operand in (left, right)
        )
        matmul()
        np.testing.assert_array_equal(out, left @ right)
