"""Newton's method for ridge-penalised models whose derivatives are sums over a table.

It needs about six passes over the data where a gradient method needs a hundred or more. Each step
is solved by conjugate gradients, which only require sparse Hessian-vector products.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_EVALUATIONS = 500
# Floating-point sums vary with summation order; that noise should not trigger step halving.
_LOSS_TOLERANCE = 1e-12
# The conjugate gradient solver stops once the squared residual has shrunk by this factor.
_SOLVER_TOLERANCE = 1e-20


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class Derivatives:
    """The value and derivatives of a convex loss at one point.

    Attributes:
        curvature: Computes the exact Hessian-vector product.
        scales: The approximate Hessian diagonal, used only as a preconditioner.
    """

    loss: float
    gradient: np.ndarray
    curvature: Callable[[np.ndarray], np.ndarray]
    scales: np.ndarray


def minimize(
    compute_derivatives: Callable[[np.ndarray], Derivatives | None],
    penalty: np.ndarray,
    tolerance: float = 5e-4,
) -> np.ndarray:
    """Return the weights that minimise the loss plus ``sum(penalty * weights ** 2)``.

    With a ridge penalty, the distance to the optimum is at most the gradient norm divided by twice
    the penalty. Iteration stops when that bound is within ``tolerance``. ``compute_derivatives``
    returns None if the loss overflows.
    """
    weights = step = np.zeros(len(penalty))
    best_loss = np.inf
    gradient_tol = 2 * tolerance * penalty.min(initial=1, where=penalty > 0)
    for _ in range(_MAX_EVALUATIONS):
        trial_weights = weights + step
        derivatives = compute_derivatives(trial_weights)
        loss = derivatives.loss + penalty @ trial_weights**2 if derivatives else np.nan
        if not loss <= best_loss + _LOSS_TOLERANCE:
            step = step / 2
            continue
        weights, best_loss = trial_weights, loss
        gradient = derivatives.gradient + 2 * penalty * weights
        if np.linalg.norm(gradient) <= gradient_tol:
            return weights
        step = _newton_step(derivatives, gradient, penalty)
    raise RuntimeError(f"The fit has not converged after {_MAX_EVALUATIONS} passes")


def _newton_step(
    derivatives: Derivatives, gradient: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    preconditioner = derivatives.scales + 2 * penalty
    step = np.zeros(len(gradient))
    residual = -gradient
    direction = residual / preconditioner
    error = initial_error = residual @ direction
    for _ in range(10 * len(gradient)):
        hessian_product = derivatives.curvature(direction) + 2 * penalty * direction
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / preconditioner), error
        if error <= _SOLVER_TOLERANCE * initial_error:
            break
        direction = residual / preconditioner + error / previous_error * direction
    return step
