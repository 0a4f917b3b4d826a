"""Tests for the serialization format used to cache shards and send them to Python."""

import pickle

import numpy as np
import pytest

from tabloom.models.shards import Shard


def assert_exact_round_trip(features):
    shard = Shard(7, features, np.arange(len(features), dtype=np.int32))
    restored = pickle.loads(pickle.dumps(shard))
    assert isinstance(restored, Shard) and restored.number == 7
    assert (restored.features.shape, restored.features.dtype) == (
        features.shape,
        features.dtype,
    )
    assert restored.features.tobytes() == features.tobytes()
    np.testing.assert_array_equal(restored.labels, shard.labels)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_scaled_dummy_columns_are_bit_packed(dtype):
    rng, num_rows = np.random.default_rng(1), 5001
    off_values, on_values = rng.normal(size=(2, 37))
    dummies = np.where(rng.random((num_rows, 37)) < 0.2, on_values, off_values)
    columns = np.hstack([dummies, rng.normal(size=(num_rows, 3))]).astype(dtype)
    features = columns.take(rng.permutation(40), axis=1)
    serialized = pickle.dumps(Shard(0, features, np.zeros(num_rows, np.int32)))
    assert len(serialized) < num_rows * (3 * features.itemsize + 40 / 8 + 4) + 2000
    assert_exact_round_trip(features)


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_round_trip_preserves_special_floats_and_nearly_binary_columns(dtype):
    pairs = [[0.0, np.nan, -np.inf, 5.0, 0.0, 0.0], [-0.0, 1.0, np.inf, 5.0, 1.0, 1.0]]
    features = np.tile(np.array(pairs, dtype), (20_000, 1))
    features[-1, -2:] = 0.5, -0.0
    assert_exact_round_trip(features)


@pytest.mark.parametrize("shape", [(0, 3), (3, 0), (1, 1), (2, 5), (3, 70_000)])
def test_round_trip_preserves_shape(shape):
    assert_exact_round_trip(np.random.default_rng(2).normal(size=shape))
