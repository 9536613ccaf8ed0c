"""Hilbert curve sort keys for any number of dimensions.

This is a vectorized implementation of the algorithm in Skilling, "Programming the Hilbert curve"
(2004).
"""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``cells`` as a row of bytes.

    Coordinates have ``bits`` bits (at most 8). Keys sort in curve order, so consecutive indexes
    belong to adjacent cells.
    """
    axes = np.array(cells.T, np.uint8, order="C")
    # From the highest bit down, each axis inverts the first axis's low bits or swaps them with its own.
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
