"""Matrix multiplication optimised for repeated calls on the same buffers.

BLAS repacks both operands before multiplying them. That cost is amortised over thousands of rows,
but with 64 rows it takes a third of the runtime. On processors with AVX-512, OpenBLAS multiplies
small matrices without repacking, so on those a thin product is submitted as a stack of small
tiles. Each output element sums the same terms in the same order with or without tiling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache, partial

import numpy as np
from numpy.typing import DTypeLike

# OpenBLAS repacks the operands when a product needs more scalar multiplications than this.
MAX_TILE_PRODUCTS = 10**6
THIN_DIM_THRESHOLD = 64
_MIN_TILE_ROWS = 32
_MIN_TILE_COLUMNS = 64
# OpenBLAS sums this many terms as one block, and twice as many as two blocks.
_INNER_BLOCK_SIZE = 256
_CACHE_LINE_BYTES = 64


def aligned_zeros(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that no SIMD access spans two lines."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + num_bytes].view(dtype).reshape(shape)


def prepare_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray
) -> Callable[[], object]:
    """Return a callable that writes ``left @ right`` to `out`, which must be contiguous.

    Each call reads the current contents of the operands.
    """
    (rows, inner_dim), columns = left.shape, right.shape[1]
    tile_shape = (
        _choose_tile_shape(rows, inner_dim, columns)
        if supports_small_matmul(out)
        else None
    )
    if tile_shape is None:
        # For an inner dimension of 1, `matmul` uses a plain loop while `dot` still calls BLAS.
        return partial(np.dot if inner_dim == 1 else np.matmul, left, right, out=out)

    tile_rows, tile_inner, tile_cols = tile_shape
    # A transposed right operand only avoids repacking if the left one is transposed as well.
    left_buffer = (
        left
        if right.flags.c_contiguous
        else aligned_zeros((inner_dim, rows), left.dtype).T
    )
    partial_sums = (
        out if tile_inner == inner_dim else aligned_zeros((2, rows, columns), out.dtype)
    )
    left_tiles = left_buffer.reshape(
        -1, tile_rows, inner_dim // tile_inner, 1, tile_inner
    ).transpose(2, 3, 0, 1, 4)
    right_tiles = right.reshape(
        -1, tile_inner, columns // tile_cols, 1, tile_cols
    ).transpose(0, 2, 3, 1, 4)
    out_tiles = partial_sums.reshape(
        -1, rows // tile_rows, tile_rows, columns // tile_cols, tile_cols
    )
    out_tiles = out_tiles.transpose(0, 3, 1, 2, 4)

    def multiply() -> None:
        if left_buffer is not left:
            left_buffer[:] = left
        np.matmul(left_tiles, right_tiles, out=out_tiles)
        if partial_sums is not out:
            np.add(partial_sums[0], partial_sums[1], out=out)

    return multiply


def supports_small_matmul(out: np.ndarray) -> bool:
    """Return whether BLAS can compute rows of `out` in full SIMD vectors without repacking."""
    is_vectorizable = out.dtype == np.float32 and out.shape[1] % _MIN_TILE_COLUMNS == 0
    return is_vectorizable and _has_small_products()


def _choose_tile_shape(
    rows: int, inner_dim: int, columns: int
) -> tuple[int, int, int] | None:
    """Return a tile's (rows, inner dimension, columns), or None if tiling should be skipped."""
    tile_inner = min(inner_dim, _INNER_BLOCK_SIZE)
    is_thin = 1 < min(rows, inner_dim) <= THIN_DIM_THRESHOLD and inner_dim in (
        tile_inner,
        2 * tile_inner,
    )
    if not is_thin or rows * inner_dim * columns <= MAX_TILE_PRODUCTS:
        return None
    while rows * tile_inner * columns > MAX_TILE_PRODUCTS:
        if columns % (2 * _MIN_TILE_COLUMNS) == 0:
            columns //= 2
        elif rows % (2 * _MIN_TILE_ROWS) == 0:
            rows //= 2
        else:
            return None
    return rows, tile_inner, columns


@cache
def _has_small_products() -> bool:
    build_config = np.show_config(mode="dicts")
    blas_name = (
        build_config.get("Build Dependencies", {}).get("blas", {}).get("name", "")
    )
    simd_extensions = build_config.get("SIMD Extensions", {}).get("found", [])
    return "openblas" in blas_name and not {"AVX512_SKX", "X86_V4"}.isdisjoint(
        simd_extensions
    )
