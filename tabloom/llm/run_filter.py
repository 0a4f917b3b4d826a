"""A Bloom filter of word n-grams, used to cheaply rule out texts that contain none of them."""

from __future__ import annotations

import numpy as np

from tabloom.llm.words import multipliers, ngram_hashes, word_hashes

# Capped because the filter is broadcast. The cap can add false positives, but no false negatives.
MAX_BYTES = 128 * 2**20
_BITS_PER_NGRAM = 4


class NgramFilter:
    """A Bloom filter of n-grams of `ngram_size` words. A shorter text is added as one n-gram."""

    def __init__(self, ngram_size: int, size_bytes: int) -> None:
        self._run_words = ngram_size
        self._lengths: set[int] = set()
        self._bytes = np.zeros(min(size_bytes, MAX_BYTES), np.uint8)

    def add(self, text: bytes) -> None:
        """Add every n-gram of `text` to the filter."""
        words = word_hashes(text)
        if length := min(self._run_words, len(words)):
            self._lengths.add(length)
            np.bitwise_or.at(self._bytes, *self._bits(words, length))

    def passes(self, text: bytes) -> bool:
        """Return whether `text` might contain an added n-gram. False positives are possible."""
        words = word_hashes(text)
        probes = (self._bits(words, length) for length in self._lengths)
        return any(
            (self._bytes[indices] & masks).all(axis=1).any()
            for indices, masks in probes
        )

    def _bits(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte indices and bitmasks for each n-gram."""
        hashes = (
            ngram_hashes(words, length)[:, None] * multipliers(_BITS_PER_NGRAM) >> 24
        )
        return (hashes >> 3) % len(self._bytes), (1 << (hashes & 7)).astype(np.uint8)
