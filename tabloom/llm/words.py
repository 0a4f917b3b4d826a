"""NumPy helpers for computing word hashes and offsets in UTF-8 text."""

from __future__ import annotations

from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = split_words(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each word n-gram. Non-empty input shorter than `n` produces a single hash."""
    if not len(hashes):
        return hashes
    return mix64(np.correlate(hashes, multipliers(min(n, len(hashes)))))


@cache
def multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 64-bit multipliers for hashing a sequence as a weighted sum."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``[start, end)`` row for each run of consecutive True values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)


def byte_spans(text: bytes, word_spans: np.ndarray) -> np.ndarray:
    """Convert ``[start, end)`` spans from word indices to byte offsets."""
    word_offsets = true_runs(~_IS_SPACE[np.frombuffer(text, np.uint8)])
    return np.column_stack(
        (word_offsets[word_spans[:, 0], 0], word_offsets[word_spans[:, 1] - 1, 1])
    )


def code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
