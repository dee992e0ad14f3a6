"""Logistic regression on a bounded sample, with soft labels and a prior."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, supporting left and right vector products."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def margins(features: np.ndarray | SparseMatrix, model: np.ndarray) -> np.ndarray:
    """Return the log-odds per row. ``model`` holds one weight per feature, then the intercept."""
    return features @ model[:-1] + model[-1]


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    weights: np.ndarray | float = 1.0,
    penalty: float = 1.0,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the weighted log loss plus ``penalty / 2`` times the squared distance to the prior.

    Targets are probabilities. Uses Newton-CG with a backtracking line search. Returns the prior
    for empty input and raises ``ArithmeticError`` if the fit does not converge.
    """
    prior = np.zeros(features.shape[1] + 1) if prior is None else prior

    def compute_loss(model: np.ndarray) -> float:
        z = margins(features, model)
        return np.sum(
            weights * (np.logaddexp(0, z) - targets * z)
        ) + penalty / 2 * np.sum((model - prior) ** 2)

    def multiply_transpose(row_values: np.ndarray) -> np.ndarray:
        return np.append(row_values @ features, row_values.sum())

    model = prior.astype(float)
    for _ in range(MAX_ITERATIONS):
        p = sigmoid(margins(features, model))
        gradient = multiply_transpose(weights * (p - targets)) + penalty * (
            model - prior
        )
        curvature = weights * p * (1 - p)
        step = _solve_conjugate_gradient(
            lambda v: multiply_transpose(curvature * margins(features, v))
            + penalty * v,
            gradient,
        )
        current_loss = compute_loss(model)
        if gradient @ step <= TOLERANCE * (1 + current_loss):
            return model
        while compute_loss(model - step) > current_loss:
            step /= 2
        model = model - step
    raise ArithmeticError(
        f"the logistic fit did not converge in {MAX_ITERATIONS} steps"
    )


def _solve_conjugate_gradient(matvec, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = rhs.copy()
    while (squared_norm := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
