"""HyperMinHash sketches (Yu and Weber 2017): MinHash in 16 bits per bucket.

The high byte of a hash selects its bucket. Each register stores the bucket's minimum hash in a
floating-point encoding: the leading-zero count and the ten bits after the first set bit.
"""

from __future__ import annotations

import numpy as np

from tabloom.llm.words import multipliers, mix64

BUCKETS = 256
MANTISSA_BITS = 10
_VALUE_BITS = 52

# Each bucket (column) has a fixed random permutation of all buckets (rows), with itself first.
# Entries pack the rank in the high byte and the row index in the low byte, so the minimum over a
# subset of rows identifies the lowest-ranked one.
_bucket_hashes = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
    BUCKETS, BUCKETS
)
np.fill_diagonal(_bucket_hashes, 0)
_DENSIFICATION_RANKS = (
    _bucket_hashes.argsort(0).argsort(0) * BUCKETS + np.arange(BUCKETS)[:, None]
).astype(np.uint16)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a set of 64-bit hashes. Empty buckets are 0."""
    min_values = np.full(BUCKETS, np.inf)
    values = (hashes & np.uint64(2**_VALUE_BITS - 1) | np.uint64(1)) / 2**_VALUE_BITS
    np.minimum.at(min_values, (hashes >> 56).astype(np.intp), values)
    is_occupied = min_values < 1
    fraction, exponent = np.frexp(min_values[is_occupied])
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(BUCKETS, np.uint16)
    registers[is_occupied] = (1 - exponent) << MANTISSA_BITS | mantissa
    return registers


def band_keys(sketches: np.ndarray, n_bands: int, band_size: int) -> np.ndarray:
    """Compute one LSH key per band for each non-empty sketch. A key's low byte is its band index.

    Sketches are densified first: each empty bucket copies the register of the first occupied bucket
    in its permutation. This gives short texts the same band collision probability as long texts of
    equal similarity.
    """
    source_buckets = (
        np.array([_DENSIFICATION_RANKS[registers > 0].min(0) for registers in sketches])
        % BUCKETS
    )
    dense = (
        np.take_along_axis(sketches, source_buckets, 1).astype(np.uint64) * BUCKETS
        + source_buckets
    )
    hashes = mix64(
        dense[:, : n_bands * band_size].reshape(-1, n_bands, band_size)
        @ multipliers(band_size)
    )
    return (hashes << 8 | np.arange(n_bands, dtype=np.uint64)).view(np.int64)


def estimate_jaccard(
    sketches: np.ndarray, sizes: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and occupied bucket count for each pair of sketches.

    Different hashes can produce the same register value. The expected number of collisions between
    disjoint sets of these `sizes` is subtracted, in proportion to the pair's dissimilarity.
    """
    left = sketches[left_idx]
    right = sketches[right_idx]
    n_occupied = np.count_nonzero(left | right, axis=1)
    n_matches = n_occupied - np.count_nonzero(left != right, axis=1)
    probs = _exponent_probabilities(sizes)
    expected_collisions = (
        (probs @ probs.T)[left_idx, right_idx] * BUCKETS / 2**MANTISSA_BITS
    )
    return (n_matches - expected_collisions) / (
        n_occupied - expected_collisions
    ), n_occupied


def may_reach_threshold(
    threshold: float,
    sketches: np.ndarray,
    sizes: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Flag pairs whose Jaccard estimate is above `threshold` or within five standard errors of it.

    The occupied buckets are a sample, without replacement, from the union of the two sets.
    """
    estimate, n_occupied = estimate_jaccard(sketches, sizes, left_idx, right_idx)
    union_size = (sizes[left_idx] + sizes[right_idx]) / (1 + threshold)
    variance = (
        threshold
        * (1 - threshold)
        / n_occupied
        * np.maximum(1 - n_occupied / union_size, 0)
    )
    return estimate >= threshold - 5 * np.sqrt(variance) - 1 / n_occupied


def _exponent_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the leading-zero count distribution of a bucket's minimum hash for each set size."""
    bounds = 0.5 ** np.arange(_VALUE_BITS + 1) / BUCKETS
    return np.diff(np.exp(sizes[:, None] * np.log1p(-bounds)), axis=1)
