"""Linear support vector machines on sparse vectors."""

import numpy as np

from staymill.llm.vectors import SparseRows

_MAX_EPOCHS = 30
_TOLERANCE = 0.1


def fit_svm(
    vectors: SparseRows, is_positive: np.ndarray, n_features: int, cost: float = 1.0
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and balanced class weights, and return its weight vector.

    See Hsieh et al., "A dual coordinate descent method for large-scale linear SVM" (2008).
    """
    row_offsets = np.searchsorted(vectors.rows, np.arange(1, vectors.n_rows))
    signed_values = np.where(is_positive[vectors.rows], vectors.values, -vectors.values)
    examples = list(
        zip(
            np.split(vectors.features, row_offsets),
            np.split(signed_values, row_offsets),
        )
    )
    class_frequency = np.where(is_positive, is_positive.mean(), 1 - is_positive.mean())
    regularisation = (class_frequency / cost).tolist()
    hessian_diag = (
        np.bincount(vectors.rows, vectors.values**2, vectors.n_rows) + regularisation
    ).tolist()

    weights = np.zeros(n_features)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            features, values = examples[row]
            gradient = (
                float(weights[features] @ values) - 1 + regularisation[row] * duals[row]
            )
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights[features] += step * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights.astype(np.float32)
