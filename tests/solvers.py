"""Reference solvers for validating distributed fits on small datasets. Each returns the intercept first."""

import numpy as np
import pandas as pd


def add_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features.to_numpy(float)])


def logistic_optimum(features: pd.DataFrame, labels: pd.Series) -> np.ndarray:
    """Minimize the summed log loss plus half the sum of squared weights using Newton's method."""
    x = add_intercept(features)
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty,
            x.T @ (p - labels.to_numpy()) + penalty @ weights,
        )
    return weights


def lasso_optimum(
    features: pd.DataFrame, labels: pd.Series, penalty: float = 0.01
) -> np.ndarray:
    """Minimize half the mean squared error plus an L1 penalty using coordinate descent."""
    x = add_intercept(features)
    y = labels.to_numpy(float)
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        for j, column in enumerate(x.T):
            rho = np.mean(column * (y - x @ weights + column * weights[j]))
            weights[j] = (
                np.sign(rho)
                * max(abs(rho) - (penalty if j else 0), 0)
                / np.mean(column**2)
            )
    return weights
