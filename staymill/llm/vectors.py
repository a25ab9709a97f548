"""Sparse vectors of hashed features, with one row per document."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix with `n_rows` rows in coordinate (COO) format, sorted by row and then by feature."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def stack(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        row_offsets = np.cumsum([0, *(part.n_rows for part in parts)])
        reindexed = [
            (part.rows + offset, part.features, part.values)
            for part, offset in zip(parts, row_offsets)
        ]
        return cls(int(row_offsets[-1]), *map(np.concatenate, zip(*reindexed)))

    def dot(self, weights: Sequence[np.ndarray]) -> np.ndarray:
        """Return the dot product of each row with each dense vector in `weights`, one column per vector."""
        products = [
            np.bincount(self.rows, self.values * vector[self.features], self.n_rows)
            for vector in weights
        ]
        return np.reshape(products, (len(weights), self.n_rows)).T

    def only(self, row_mask: np.ndarray) -> "SparseRows":
        """Return the rows selected by `row_mask`, reindexed from zero."""
        entry_mask = row_mask[self.rows]
        row_map = np.cumsum(row_mask) - 1
        return SparseRows(
            int(row_mask.sum()),
            row_map[self.rows[entry_mask]],
            self.features[entry_mask],
            self.values[entry_mask],
        )


def unit_vectors(
    rows: np.ndarray, features: np.ndarray, n_rows: int, feature_bits: int
) -> SparseRows:
    """Build L2-normalised term frequency vectors with sublinear scaling (1 + log(count))."""
    key_type = np.min_scalar_type(max(n_rows << feature_bits, 1 << 16))
    keys, counts = np.unique(
        rows.astype(key_type) << feature_bits | features.astype(key_type),
        return_counts=True,
    )
    keys = keys.astype(np.int64)
    rows = keys >> feature_bits
    values = 1 + np.log(counts)
    norms = np.sqrt(np.bincount(rows, values * values, n_rows))
    return SparseRows(
        n_rows, rows, keys & ((1 << feature_bits) - 1), values / norms[rows]
    )
