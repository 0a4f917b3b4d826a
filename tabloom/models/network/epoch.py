"""What a task does with its shard in one epoch: train on it or, if it is held out, score it."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from tabloom.models.losses import NetworkLoss
from tabloom.models.network.layers import HiddenLayerConfig, Network, Workspace
from tabloom.models.network.products import aligned_zeros
from tabloom.models.shards import Shard, Sums
from tabloom.operators.splits import DEFAULT_SEED
from tabloom.operators.stopping import StoppingRule

ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
_FLUSH_THRESHOLD = 1e-15
_STEPS_BETWEEN_FLUSHES = 128
# An update passes ten times over four vectors. Stretches this long stay in a core's own cache.
_UPDATE_STRETCH = 2**15


@dataclass(frozen=True)
class NetworkSettings:
    """A network and how to train it.

    With `decoupled_decay` the optimiser is AdamW, else Adam with an L2 penalty. `threshold` turns
    a single output's probability into a class. `stopping` watches one figure of the history;
    without it, all `epochs` run and the last weights are kept. Up to `copies` of the network
    train side by side on a table that one round can cover; see `plan_shards`.
    """

    hidden: list[HiddenLayerConfig]
    loss: NetworkLoss
    learning_rate: float
    batch_size: int
    epochs: int
    outputs: int = 1
    leak: float = 0.0
    weight_decay: float = 0.0
    decoupled_decay: bool = False
    threshold: float = 0.5
    stopping: StoppingRule | None = None
    seed: int = DEFAULT_SEED
    copies: int = 8

    @property
    def class_count(self) -> int:
        """The number of classes; a single output stands for two."""
        return max(self.outputs, 2)

    def network(self, inputs: int) -> Network:
        """The network for a given number of features."""
        return Network(inputs, self.hidden, self.outputs, self.leak)


class OptimizerState(NamedTuple):
    """The weight vector, Adam's decayed sums of gradients and of their squares, and its steps."""

    weights: np.ndarray
    moments: np.ndarray
    steps: float


def train_shard(
    settings: NetworkSettings,
    state: OptimizerState,
    round_no: int,
    rate: float,
    shard: Shard,
) -> Sums:
    """Go once through the shard in mini-batches.

    Returns the new state times the number of rows, ready to be averaged, and then the loss total
    and confusion counts met on the way. Random numbers follow from seed, round and shard alone, so
    a retried task gives the same result.
    """
    network = settings.network(shard.features.shape[1])
    random = np.random.default_rng([settings.seed, round_no, shard.number])
    order = random.permutation(len(shard.labels))
    weights, *moments = map(_aligned_copy, (state.weights, *state.moments))
    gradient, steps = aligned_zeros(weights.shape, weights.dtype), float(state.steps)
    layers = network.layers(weights)
    gradients = network.layers(gradient)
    trained = weights[: network.trained_size]
    trained_gradient = gradient[: network.trained_size]
    cuts = range(_UPDATE_STRETCH, len(trained), _UPDATE_STRETCH)
    vectors = trained, trained_gradient, *moments
    stretches = list(zip(*(np.split(vector, cuts) for vector in vectors), strict=True))

    logits = np.empty((len(order), network.outputs))
    loss_total = 0.0
    workspace = Workspace()
    for number, rows in enumerate(_split_batches(order, settings.batch_size)):
        if number % _STEPS_BETWEEN_FLUSHES == 0:
            _flush_to_zero(trained, moments)
        batch = shard.features.take(rows, axis=0), shard.labels[rows]
        logits[rows], losses = network.backpropagate(
            layers, gradients, batch, settings.loss, random, workspace
        )
        loss_total += float(losses.sum())
        steps += 1
        factors = _compute_adam_factors(steps, rate, settings, weights.dtype)
        for stretch in stretches:
            _adam_step(*stretch, factors)

    weighted_state = (
        np.multiply(part, len(order)) for part in (weights, moments, steps)
    )
    return (
        *weighted_state,
        np.array(loss_total),
        _confusion_matrix(settings, logits, shard.labels),
    )


def averaged_state(total: Sums) -> OptimizerState:
    """The mean state of the copies, from the total of what `train_shard` returned for them."""
    weights, moments, steps, _, confusion = total
    rows = int(confusion.sum())
    return OptimizerState(weights / rows, moments / rows, float(steps / rows))


def train_from_total(
    settings: NetworkSettings, round_no: int, rate: float, pair: tuple[Shard, Sums]
) -> Sums:
    """`train_shard` for a shard that is paired with the total of the round before."""
    shard, total = pair
    return train_shard(settings, averaged_state(total), round_no, rate, shard)


def validate_shard(
    settings: NetworkSettings, weights: np.ndarray, shard: Shard
) -> Sums:
    """The loss total and confusion counts of a shard under fixed weights."""
    network = settings.network(shard.features.shape[1])
    logits = network.logits(weights, shard.features).astype(float)
    losses, _ = settings.loss(logits, shard.labels)
    return np.array(losses.sum()), _confusion_matrix(settings, logits, shard.labels)


def _aligned_copy(vector: np.ndarray) -> np.ndarray:
    copy = aligned_zeros(vector.shape, vector.dtype)
    copy[:] = vector
    return copy


def _split_batches(order: np.ndarray, batch_size: int) -> list[np.ndarray]:
    """A last batch of one row, which has no variance to normalise by, joins the one before."""
    return np.split(order, range(batch_size, len(order) - 1, batch_size))


def _flush_to_zero(weights: np.ndarray, moments: list[np.ndarray]) -> None:
    """Dead units' numbers decay until they are subnormal, which slows a CPU down many times."""
    weights *= np.abs(weights) > _FLUSH_THRESHOLD
    moments[0] *= np.abs(moments[0]) > _FLUSH_THRESHOLD
    moments[1] *= moments[1] > _FLUSH_THRESHOLD**2


class _AdamFactors(NamedTuple):
    """The numbers of one step, converted once for all stretches. None where one has no effect."""

    sum_decay: np.ndarray
    square_decay: np.ndarray
    epsilon: np.ndarray
    rate: np.ndarray
    shrinkage: np.ndarray | None
    penalty: np.ndarray | None


def _compute_adam_factors(
    step: float, rate: float, settings: NetworkSettings, dtype: np.dtype
) -> _AdamFactors:
    sum_decay, square_decay = ADAM_DECAYS
    # These factors turn the decayed sums into bias-corrected means.
    to_mean = (1 - sum_decay) / (1 - sum_decay**step)
    to_root_mean = math.sqrt((1 - square_decay) / (1 - square_decay**step))
    number = partial(np.array, dtype=dtype)
    decay = settings.weight_decay
    shrinkage = number(1 - rate * decay)
    return _AdamFactors(
        number(sum_decay),
        number(square_decay),
        number(ADAM_EPSILON / to_root_mean),
        number(rate * to_mean / to_root_mean),
        shrinkage if settings.decoupled_decay and shrinkage.item() != 1 else None,
        number(decay) if decay and not settings.decoupled_decay else None,
    )


def _adam_step(
    weights: np.ndarray,
    gradient: np.ndarray,
    sums: np.ndarray,
    squares: np.ndarray,
    factors: _AdamFactors,
) -> None:
    """Update in place, using `gradient` as scratch space (Kingma and Ba 2015)."""
    if factors.penalty is not None:
        gradient += factors.penalty * weights
    sums *= factors.sum_decay
    sums += gradient
    squares *= factors.square_decay
    squares += np.multiply(gradient, gradient, out=gradient)

    change = np.sqrt(squares, out=gradient)
    change += factors.epsilon
    np.divide(sums, change, out=change)
    change *= factors.rate
    if factors.shrinkage is not None:
        weights *= factors.shrinkage
    weights -= change


def _confusion_matrix(
    settings: NetworkSettings, logits: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Counts by true class (rows) and predicted class (columns)."""
    classes = settings.class_count
    if settings.outputs == 1:
        predicted = logits[:, 0] > math.log(
            settings.threshold / (1 - settings.threshold)
        )
    else:
        predicted = logits.argmax(axis=1)
    return np.bincount(labels * classes + predicted, minlength=classes**2).reshape(
        classes, classes
    )
