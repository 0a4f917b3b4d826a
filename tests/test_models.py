"""Tests for sharding and training, checked against finite differences and reference results."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, lit, udf
from tabloom.features.indicators import one_hot
from tabloom.features.vectors import assemble_features
from tabloom.models import shards
from tabloom.models.examples import training_examples
from tabloom.models.losses import BinaryLoss, FocalLoss, SoftmaxLoss
from tabloom.models.network import epoch as stepping
from tabloom.models.network.epoch import NetworkSettings, OptimizerState, train_shard
from tabloom.models.network.layers import HiddenLayerConfig, Network, Workspace
from tabloom.operators.balance import add_class_weights
from tabloom.shipping import ship_package
from tests.comparison import values

FEATURE_COLUMNS = ["a", "b", "dummy", "never"]
SMALL_NETWORK = NetworkSettings(
    hidden=[HiddenLayerConfig(16, 0.1, normalized=True), HiddenLayerConfig(8)],
    loss=BinaryLoss(),
    learning_rate=0.02,
    batch_size=32,
    epochs=6,
)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(1500, 2)), columns=["a", "b"])
    pdf = pdf.assign(dummy=(rng.random(1500) < 0.2) * 1.0, never=0.0)
    signal = pdf.a + 2 * pdf.a * pdf.b + pdf.dummy - 1
    return pdf.assign(y=(signal + rng.logistic(0, 0.5, 1500) > 0) * 1, id=range(1500))


def make_feature_vectors(spark, pdf):
    df = spark.createDataFrame(pdf)
    return assemble_features(df, FEATURE_COLUMNS).transform(df)


@pytest.fixture(scope="module")
def examples(spark, rows):
    return make_feature_vectors(spark, rows)


def test_sum_blocks_tree_aggregates_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(shards, "FAN_IN", 3)
    ship_package(spark)
    blocks = spark.sparkContext.parallelize(range(8), 11)
    total, count = shards.sum_blocks(
        blocks, lambda n: (np.array([n, n * n]), np.array(1))
    )
    assert (total.tolist(), count) == ([28, 140], 8)


def test_duplicate_rows_do_not_skew_shards(spark, rows):
    skewed_df = make_feature_vectors(spark, pd.concat([rows, rows.iloc[[0] * 750]]))
    packed = training_examples(skewed_df, "y", 2).pack(shards=4)
    sizes = packed.map(lambda shard: len(shard.labels)).collect()
    assert sum(sizes) == 2250 and len(sizes) > 1 and max(sizes) < 1.2 * min(sizes)


@pytest.mark.parametrize(
    ("loss", "outputs"),
    [(BinaryLoss(7.6), 1), (FocalLoss(0.25, 2), 1), (SoftmaxLoss(0.02), 3)],
)
def test_backpropagation_matches_finite_differences(loss, outputs):
    network = Network(
        3,
        [HiddenLayerConfig(5, 0.3, normalized=True), HiddenLayerConfig(4, 0.2)],
        outputs,
        leak=0.1,
    )
    rng = np.random.default_rng(6)
    params = rng.normal(size=network.size)
    batch = rng.normal(size=(12, 3)), rng.integers(max(outputs, 2), size=12)

    def mean_loss(weights, gradient):
        layers = network.layers(weights.copy())
        gradients = network.layers(gradient)
        dropout_rng = np.random.default_rng(0)
        return network.backpropagate(layers, gradients, batch, loss, dropout_rng)[
            1
        ].mean()

    gradient, unused = np.zeros((2, network.size))
    mean_loss(params, gradient)
    steps = 1e-6 * np.eye(network.size)
    numerical_gradient = [
        (mean_loss(params + h, unused) - mean_loss(params - h, unused)) / 2e-6
        for h in steps
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_workspace_buffers_are_reused_across_batches():
    network = Network(
        3,
        [HiddenLayerConfig(256, 0.3, normalized=True), HiddenLayerConfig(256)],
        1,
        leak=0.1,
    )
    rng = np.random.default_rng(6)
    params = network.initial_vector(rng)
    features = rng.random((2, 1024, 3), np.float32)
    labels = rng.integers(2, size=1024)

    def profile_step(inputs, workspace):
        gradient = np.zeros_like(params)
        dropout_rng = np.random.default_rng(0)
        layers = network.layers(params.copy())
        gradients = network.layers(gradient)
        tracemalloc.start()
        network.backpropagate(
            layers, gradients, (inputs, labels), BinaryLoss(), dropout_rng, workspace
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return gradient, peak

    shared_workspace = Workspace()
    profile_step(features[0], shared_workspace)
    gradient, peak_bytes = profile_step(features[1], shared_workspace)
    assert peak_bytes < 1024 * 256 * params.itemsize
    np.testing.assert_array_equal(gradient, profile_step(features[1], Workspace())[0])


@pytest.mark.parametrize("decoupled", [False, True])
def test_weight_updates_match_reference_adam(rows, decoupled):
    settings = replace(
        SMALL_NETWORK,
        hidden=[],
        batch_size=len(rows),
        weight_decay=0.1,
        decoupled_decay=decoupled,
    )
    shard = shards.Shard(0, rows[FEATURE_COLUMNS].to_numpy(), rows.y.to_numpy())
    inputs = rows[FEATURE_COLUMNS].assign(one=1.0).to_numpy()
    state = OptimizerState(np.full(5, 0.5), np.zeros((2, 5)), 0.0)
    weights, moment1, moment2 = state.weights, 0, 0
    for step in range(1, 6):
        sums = train_shard(settings, state, step, 0.01, shard)
        state = OptimizerState(*(total / len(rows) for total in sums[:3]))

        gradient = (
            (1 / (1 + np.exp(-inputs @ weights)) - shard.labels) @ inputs / len(rows)
        )
        gradient = gradient if decoupled else gradient + 0.1 * weights
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights * (0.999 if decoupled else 1) - 0.01 * update
    np.testing.assert_allclose(state.weights, weights, rtol=1e-10)


def train_one_epoch(settings, rows):
    network = settings.network(len(FEATURE_COLUMNS))
    weights = network.initial_vector(np.random.default_rng(6))
    state = OptimizerState(
        weights, np.zeros((2, network.trained_size), np.float32), 0.0
    )
    shard = shards.Shard(
        0, rows[FEATURE_COLUMNS].to_numpy(np.float32), rows.y.to_numpy()
    )
    return train_shard(settings, state, 1, settings.learning_rate, shard)


@pytest.mark.parametrize("decoupled", [False, True])
def test_chunked_updates_match_unchunked_for_large_networks(
    rows, monkeypatch, decoupled
):
    hidden = [HiddenLayerConfig(512, 0.3, normalized=True), HiddenLayerConfig(256)]
    settings = replace(
        SMALL_NETWORK, hidden=hidden, weight_decay=0.1, decoupled_decay=decoupled
    )
    adam_step, chunks = stepping._adam_step, []

    def adam_step_spy(*args):
        chunks.extend(arg for arg in args if isinstance(arg, np.ndarray))
        adam_step(*args)

    monkeypatch.setattr(stepping, "_adam_step", adam_step_spy)
    chunked_result = train_one_epoch(settings, rows)
    assert max(chunk.nbytes for chunk in chunks) <= 2**17
    assert {chunk.ctypes.data % 64 for chunk in chunks} == {0}
    monkeypatch.setattr(stepping, "_UPDATE_STRETCH", 10**9)
    np.testing.assert_equal(chunked_result, train_one_epoch(settings, rows))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_pack_rounds_partitions_rows_evenly_in_one_pass(
    spark, configure, monkeypatch, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_udf(value):
        udf_calls.add(1)
        return float(value)

    def describe_blocks(width, dtype, max_bytes, partition_index, blocks):
        return [(partition_index, block.hand, len(block.keys) // 8) for block in blocks]

    monkeypatch.setattr(shards, "_to_shards", describe_blocks)
    df = spark.range(0, 600, 1, 1).select(array(counting_udf("id")), lit(0))
    rounds = shards.pack_rounds(
        df.toDF("features", "label"), 1, np.float32, rounds=3, shards=2
    )
    expected = [[(0, bucket, 100), (1, bucket + 1, 100)] for bucket in (0, 2, 4)]
    assert [rdd.collect() for rdd in rounds] == expected
    assert udf_calls.value == 600
