"""Boosting objectives, defined on two arrays: the ``label`` and the current ``margin`` (raw prediction).

The module is pickled by value for executors and therefore imports nothing else from this package.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np

# Leaves with a near-zero Hessian (saturated probabilities) get no update, and steps are clipped in log-odds space.
_MIN_CURVATURE, _MAX_NEWTON_STEP = 1e-3, 4.0
# Log-scale residual buckets per factor of e, which approximates a leaf's median to within 3% relative error.
_RESIDUAL_CLASSES = 16

# For each tree, the leaf index of every row and the number of leaves.
LeafAssignments = Iterable[tuple[np.ndarray, int]]
# Named per-leaf sums, concatenated in tree order. They are additive across batches of rows.
LeafSums = Mapping[str | float, np.ndarray]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 1 / (1 + np.exp(-np.maximum(margin, -700)))


def _sum_per_leaf(routes: LeafAssignments, **weights: np.ndarray) -> LeafSums:
    sums = [
        [np.bincount(leaves, weight, n_leaves) for weight in weights.values()]
        for leaves, n_leaves in routes
    ]
    return dict(zip(weights, np.hstack(sums)))


def _residual_sums(
    label: np.ndarray, margin: np.ndarray, copies: np.ndarray, routes: LeafAssignments
) -> LeafSums:
    return _sum_per_leaf(routes, residual=copies * (label - margin), n_rows=copies)


def _mean_residual(sums: LeafSums) -> np.ndarray:
    return sums["residual"] / sums["n_rows"]


def _residual_counts(
    label: np.ndarray, margin: np.ndarray, copies: np.ndarray, routes: LeafAssignments
) -> LeafSums:
    with np.errstate(divide="ignore"):
        magnitude = np.exp(
            np.rint(np.log(np.abs(label - margin)) * _RESIDUAL_CLASSES)
            / _RESIDUAL_CLASSES
        )
    residuals, buckets = np.unique(
        np.sign(label - margin) * magnitude, return_inverse=True
    )
    counts = [
        np.bincount(buckets * n + leaves, copies, len(residuals) * n).reshape(-1, n)
        for leaves, n in routes
    ]
    return dict(zip(residuals.tolist(), np.hstack(counts)))


def _median_residual(counts: LeafSums) -> np.ndarray:
    residuals = np.array(sorted(counts))
    cum_counts = np.cumsum([counts[residual] for residual in residuals], axis=0)
    median_rank = (cum_counts[-1] - 1) / 2
    return sum(
        residuals[(cum_counts > rank).argmax(axis=0)] / 2
        for rank in (np.floor(median_rank), np.ceil(median_rank))
    )


def _gradient_hessian_sums(
    label: np.ndarray, margin: np.ndarray, copies: np.ndarray, routes: LeafAssignments
) -> LeafSums:
    prob = sigmoid(margin)
    return _sum_per_leaf(
        routes, slope=copies * (label - prob), curvature=copies * prob * (1 - prob)
    )


def _newton_step(sums: LeafSums) -> np.ndarray:
    neg_gradient = sums["slope"]
    hessian = sums["curvature"]
    damped_hessian = np.maximum(hessian, np.abs(neg_gradient) / _MAX_NEWTON_STEP)
    return np.divide(
        neg_gradient,
        damped_hessian,
        out=np.zeros_like(neg_gradient),
        where=hessian >= _MIN_CURVATURE,
    )


def _absolute_error(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    return np.abs(label - margin)


def _log_loss(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, margin * (1 - 2 * label))


def _is_correct(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
    return (margin >= 0) == (label == 1)


@dataclass(frozen=True)
class Objective:
    """A loss's negative gradient, per-row metrics, and the functions that compute its optimal leaf values.

    Trees are fitted to ``direction``, the negative gradient, which lies in [-1, 1] for a ``bounded`` objective.
    """

    direction: Callable[[np.ndarray, np.ndarray], np.ndarray]
    measures: Mapping[str, Callable[[np.ndarray, np.ndarray], np.ndarray]]
    leaf_sums: Callable[[np.ndarray, np.ndarray, np.ndarray, LeafAssignments], LeafSums]
    best_step: Callable[[LeafSums], np.ndarray]
    bounded: bool = True


# Both regression objectives are evaluated with mean absolute error, and the binary objective with log loss.
OBJECTIVES = {
    "squared": Objective(
        np.subtract,
        {"error": _absolute_error},
        _residual_sums,
        _mean_residual,
        bounded=False,
    ),
    "absolute": Objective(
        lambda label, margin: np.sign(label - margin),
        {"error": _absolute_error},
        _residual_counts,
        _median_residual,
    ),
    "binary": Objective(
        lambda label, margin: label - sigmoid(margin),
        {"error": _log_loss, "accuracy": _is_correct},
        _gradient_hessian_sums,
        _newton_step,
    ),
}
