"""Hilbert curve indexing. See Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`. Coordinates must be below `2 ** bits`.

    Cells with consecutive indices share a face. The coordinates may use at most 63 bits in total.
    """
    axes = cells.T.astype(np.int64)
    bit_masks = [1 << bit for bit in reversed(range(bits))]

    # Undo the curve's rotations and reflections at each level, starting from the most significant bit.
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_bit_set = axis & mask > 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits

    # The interleaved bits are now the Gray code of the Hilbert index.
    keys = np.zeros(len(cells), np.int64)
    for mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | (keys & 1) ^ (axis & mask > 0)
    return keys
