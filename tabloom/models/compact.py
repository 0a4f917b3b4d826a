"""Lossless compression for feature matrices, which are typically dominated by one-hot columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Decompression makes three passes over each chunk. This many entries fit in the per-core CPU cache.
_RESTORED_ENTRIES = 2**16


class CompactMatrix(NamedTuple):
    """A matrix that bit-packs columns with at most two distinct values.

    The remaining (`varied`) columns are stored uncompressed. Values are compared by bit pattern, so
    NaN and negative zero round-trip exactly.
    """

    low: np.ndarray
    high: np.ndarray
    is_high: np.ndarray
    varied: np.ndarray
    varied_values: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> CompactMatrix:
        """Compress `matrix`, inferring from its rows which columns can be bit-packed."""
        bit_patterns = matrix.view(f"u{matrix.itemsize}")
        low = bit_patterns.min(axis=0, initial=np.iinfo(bit_patterns.dtype).max)
        high = bit_patterns.max(axis=0, initial=0)
        is_high = bit_patterns == high
        non_binary_columns = np.flatnonzero(
            ~(is_high | (bit_patterns == low)).all(axis=0)
        )
        return cls(
            low,
            high,
            np.packbits(is_high),
            non_binary_columns,
            matrix.take(non_binary_columns, axis=1),
        )

    def restored(self) -> np.ndarray:
        """Decompress and return the original matrix."""
        matrix = np.empty(
            (len(self.varied_values), len(self.low)), self.varied_values.dtype
        )
        is_high = np.unpackbits(self.is_high, count=matrix.size).reshape(matrix.shape)
        delta = self.high - self.low
        chunk_size = _RESTORED_ENTRIES // max(len(self.low), 1) + 1
        for start in range(0, len(matrix), chunk_size):
            rows = slice(start, start + chunk_size)
            bit_patterns = np.multiply(
                is_high[rows], delta, out=matrix[rows].view(delta.dtype)
            )
            bit_patterns += self.low
            matrix[rows, self.varied] = self.varied_values[rows]
        return matrix
