"""Forward-backward for a linear-chain conditional random field with two tags, outside and inside.

Texts are concatenated into one chain, where each text starts as if preceded by an outside token.
Messages are computed with a parallel prefix scan, which takes a logarithmic number of array
operations, so one very long text costs no more per token than many short ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Clip emissions to keep products of potentials finite. A tag is effectively certain at this score.
_MAX_EMISSION = 60.0


class Marginals(NamedTuple):
    """Per-token inside probabilities, expected transition counts and the log partition function."""

    inside: np.ndarray
    transitions: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> Marginals:
    """Compute exact marginals from inside-tag emission scores and a 2 x 2 transition score matrix.

    `starts` holds the index of the first token of each non-empty text.
    """
    if not len(emissions):
        return Marginals(emissions, np.zeros((2, 2)), 0.0)
    potentials = np.repeat(np.exp(transitions)[:, :, None], len(emissions), axis=2)
    potentials[:, 1] *= np.exp(np.clip(emissions, -_MAX_EMISSION, _MAX_EMISSION))
    potentials[1, :, starts] = potentials[0, :, starts]

    forward = _prefix_products(potentials)
    forward[:, starts] = [[1.0], [0.0]]
    backward = _prefix_products(potentials.transpose(1, 0, 2)[:, :, ::-1])[:, ::-1]
    pairwise = forward[:, None] * potentials
    log_partition = np.log(pairwise.sum(axis=(0, 1))).sum()
    pairwise *= backward
    pairwise /= pairwise.sum(axis=(0, 1))
    return Marginals(
        pairwise[:, 1].sum(axis=0), pairwise.sum(axis=2), float(log_partition)
    )


def transition_counts(tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the transitions between each pair of tags in a tagged chain."""
    previous_tags = np.roll(tags, 1).astype(int)
    previous_tags[starts] = 0
    return np.bincount(2 * previous_tags + tags, minlength=4).reshape(2, 2)


def _prefix_products(potentials: np.ndarray) -> np.ndarray:
    """Return each step's incoming message: the normalised product of all preceding potentials."""
    n_steps = potentials.shape[2]
    if n_steps == 1:
        return np.full((2, 1), 0.5)
    even = potentials[:, :, : n_steps - 1 : 2]
    odd = potentials[:, :, 1::2]
    products = np.einsum("ijn,jkn->ikn", even, odd)
    products /= products.sum(axis=(0, 1))
    even_messages = _prefix_products(
        np.concatenate((products, potentials[:, :, n_steps - n_steps % 2 :]), axis=2)
    )
    odd_messages = np.einsum("in,ijn->jn", even_messages[:, : n_steps // 2], even)
    messages = np.empty((2, n_steps))
    messages[:, ::2], messages[:, 1::2] = (
        even_messages,
        odd_messages / odd_messages.sum(axis=0),
    )
    return messages
