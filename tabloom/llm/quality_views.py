"""The two disjoint feature views of a document used for co-training.

The content view captures word and character trigram frequencies and the amount of repetition. The
metadata view captures what a crawler would record about a page: its source, language and size, and
its layout and encoding statistics.
"""

from __future__ import annotations

import string
import zlib

import numpy as np

from tabloom.llm.words import ngram_hashes, word_hashes

_WORD_BUCKETS = _TRIPLE_BUCKETS = 256
_SOURCE_BUCKETS, _LANGUAGE_BUCKETS = 64, 16
_BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
    bytes(range(128, 256)),
)
_BYTE_KIND_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_KINDS], float
)

CONTENT_WIDTH = _WORD_BUCKETS + _TRIPLE_BUCKETS + 2
METADATA_WIDTH = _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + len(_BYTE_KINDS) + 3


def content_view(text: bytes) -> np.ndarray:
    """Return square roots of hashed word and trigram frequencies, plus repetition rates."""
    words = word_hashes(text)
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    byte_trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> 24
    word_trigrams = np.sort(ngram_hashes(words, 3))
    repeat_rates = [
        np.sum(hashes[1:] == hashes[:-1]) / max(len(hashes), 1)
        for hashes in (words, word_trigrams)
    ]
    frequencies = (
        _sqrt_frequencies(words % _WORD_BUCKETS, _WORD_BUCKETS),
        _sqrt_frequencies(byte_trigrams, _TRIPLE_BUCKETS),
    )
    return np.concatenate((*frequencies, repeat_rates)).astype(np.float16)


def metadata_view(text: bytes, source: bytes, language: bytes) -> np.ndarray:
    """Encode hashed source and language, byte class ratios, size, line count and compressibility."""
    categorical = np.zeros(_SOURCE_BUCKETS + _LANGUAGE_BUCKETS)
    categorical[zlib.crc32(source) % _SOURCE_BUCKETS] = 0.1
    categorical[_SOURCE_BUCKETS + zlib.crc32(language) % _LANGUAGE_BUCKETS] = 0.1
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(len(text), 1)
    layout = (
        np.log(size) / 10,
        np.log1p(counts[ord("\n")]) / 10,
        min(len(zlib.compress(text, 1)) / size, 1),
    )
    return np.concatenate(
        (categorical, np.sqrt(_BYTE_KIND_MASKS @ counts / size), layout)
    ).astype(np.float16)


def _sqrt_frequencies(buckets: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.sqrt(
        np.bincount(buckets.astype(np.intp), minlength=num_buckets)
        / max(len(buckets), 1)
    )
