"""A linear support vector machine with squared hinge loss, trained on the examples of a single task.

See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

import logging
from collections.abc import Sequence

import numpy as np

log = logging.getLogger(__name__)

_MAX_EPOCHS = 50
_TOLERANCE = 0.05


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    width: int,
    cost: float = 1.0,
) -> np.ndarray:
    """Fit a linear SVM on sparse (indices, values) rows labeled 1 or -1 and return its weights.

    No intercept is fitted. Class weights are balanced, so both classes have equal weight in the loss.
    """
    class_counts = np.where(
        labels > 0, np.count_nonzero(labels > 0), np.count_nonzero(labels < 0)
    )
    ridge_terms = class_counts / (cost * len(rows))
    hessian_diag = ridge_terms + [values @ values for _, values in rows]
    weights = np.zeros(width)
    dual_coefs = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = (
                labels[i] * (weights.take(indices) @ values)
                - 1
                + ridge_terms[i] * dual_coefs[i]
            )
            if step := max(-gradient / hessian_diag[i], -dual_coefs[i]):
                dual_coefs[i] += step
                weights[indices] += step * labels[i] * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    else:
        log.warning(
            "An SVM stopped after %d passes with a slope of %.3g",
            _MAX_EPOCHS,
            max_gradient,
        )
    return weights
