"""L2-regularized logistic regression, solved to convergence.

Preconditioned L-BFGS is used for any number of features. Each pass computes the gradient and the
Hessian diagonal from the stored entries of each row. Early passes also compute the full Hessian
block for a fixed number of *leading* columns (those with the largest diagonal entries), whose
correlations would otherwise cost hundreds of passes. Solver state is therefore linear in the
number of features, and all models share the same passes.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np

from riskloom.functions.batches import SparseRows, expit
from riskloom.models.passes import SumsByModel, aggregate_sums
from riskloom.models.training_set import Block, TrainingSet
from riskloom.operators.labels import balanced_weights

# Stop when the predicted relative decrease in the objective falls below this value.
TOLERANCE = 1e-14
# Below this predicted relative decrease, the Hessian block barely changes and is not recomputed.
SETTLING_TOLERANCE = 1e-3
LBFGS_HISTORY_SIZE = 30
LEADING_COLUMNS = 256
# Columns with entries in at least this fraction of a block's rows use dense multiplication.
DENSE_SHARE = 1 / 8


@dataclass(frozen=True)
class Logistic:
    """Settings for minimizing `c` times the weighted log loss plus half the squared L2 norm.

    `class_weight` is 'balanced', 'none' or the positive class weight. `columns` restricts the model
    to a subset of matrix columns. The intercept is not penalized and features are not rescaled.
    A fit that does not converge in `max_iter` passes warns and sets `converged` to False.
    """

    c: float = 1.0
    class_weight: str | float = "none"
    max_iter: int = 500
    columns: Sequence[int] | None = field(default=None, repr=False)

    def row_weights(self, negatives: int, positives: int) -> tuple[float, float]:
        if self.class_weight == "balanced":
            return balanced_weights(negatives, positives)
        return 1.0, 1.0 if self.class_weight == "none" else float(self.class_weight)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted logistic regression model and its final training objective."""

    coefficients: np.ndarray
    intercept: float
    objective: float
    converged: bool = True

    def margin(self, x: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this sums identical rows in the same order at any row position.
        return (x * self.coefficients).sum(axis=1) + self.intercept

    def probability(self, x: np.ndarray) -> np.ndarray:
        return expit(self.margin(x))


class _DesignMatrix:
    """A block's features plus an intercept column, built once for all fits in a pass.

    The `leading` columns and high-density columns are stored densely; the rest stay sparse.
    """

    def __init__(
        self, rows: SparseRows, n_features: int, leading: Iterable[np.ndarray]
    ):
        row = rows.row_numbers()
        column = rows.indices.astype(np.intp)
        is_dense = np.bincount(column, minlength=n_features + 1) >= DENSE_SHARE * len(
            rows
        )
        for columns in ([n_features], *leading):
            is_dense[columns] = True
        self._is_dense = is_dense
        self._place = np.cumsum(is_dense) - 1
        # Entries of sparse columns are written to a trailing scratch row, which is discarded.
        dense_index = np.where(is_dense, self._place, is_dense.sum())
        matrix = np.zeros((is_dense.sum() + 1, len(rows)))
        matrix.ravel()[(dense_index * len(rows)).take(column) + row] = rows.values
        self._dense = matrix[:-1]
        self._dense[-1] = 1
        sparse = np.flatnonzero(~is_dense.take(column))
        self._row = row[sparse]
        self._column = column[sparse]
        self._values = rows.values[sparse]

    def margins(self, points: np.ndarray) -> np.ndarray:
        """Compute every row's log-odds for each parameter vector in `points`."""
        margins = points[:, self._is_dense] @ self._dense
        for margin, point in zip(margins, points):
            margin += np.bincount(
                self._row, self._values * point[self._column], len(margin)
            )
        return margins

    def column_sums(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Compute weighted column sums (or sums of squares) for each vector in `weights`."""
        dense, values = (x**2 if squared else x for x in (self._dense, self._values))
        sums = np.zeros((len(weights), len(self._place)))
        sums[:, self._is_dense] = weights @ dense.T
        for fit_sums, weight in zip(sums, weights):
            fit_sums += np.bincount(
                self._column, weight[self._row] * values, len(fit_sums)
            )
        return sums

    def products(self, weight: np.ndarray, leading: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix of the `leading` columns."""
        scaled = self._dense.take(self._place[leading], axis=0)
        scaled *= np.sqrt(weight)
        return scaled @ scaled.T


class _TrialPoint(NamedTuple):
    """Per-fit state sent to tasks. `point` holds the coefficients followed by the intercept."""

    point: np.ndarray
    class_weights: np.ndarray
    held_out: int | None
    leading: np.ndarray | None


def _dot(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("...i,i", vectors, vector)


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix using Gauss-Jordan elimination."""
    inverse = matrix.copy()
    for pivot in range(len(inverse)):
        column = inverse[:, pivot].copy()
        inverse[:, pivot], inverse[pivot, pivot] = 0, 1
        row = inverse[pivot] / column[pivot]
        inverse -= column[:, None] * row
        inverse[pivot] = row
    return inverse


class _Solver:
    """L-BFGS solver state for one fit.

    Its small products avoid BLAS, whose threads stall for seconds while tasks keep the cores busy.
    """

    def __init__(self, settings: Logistic, held_out: int | None, data: TrainingSet):
        self.settings = settings
        self.free = np.full(data.width + 1, settings.columns is None)
        self.free[[*(settings.columns or ()), -1]] = True
        self.best = np.zeros(data.width + 1)
        self.objective = np.inf
        self.gradient = None
        weights = settings.c * np.array(
            settings.row_weights(*data.class_counts(held_out))
        )
        self.trial = _TrialPoint(
            self.best, weights, held_out, self._most_curved(self.best)
        )
        self.leading = self.trial.leading
        self.leading_inverse = None
        self.history: deque = deque(maxlen=LBFGS_HISTORY_SIZE)
        self.passes = 0
        self.converged = not data.size(held_out)

    @property
    def done(self) -> bool:
        return self.converged or self.passes > self.settings.max_iter

    def advance(self, sums: np.ndarray) -> None:
        """Take a step from the trial point, or backtrack if the objective increased."""
        point = self.trial.point
        penalty_mask = np.append(np.ones(len(point) - 1), 0.0)
        objective = sums[0] + _dot(penalty_mask, point**2) / 2
        self.passes += 1
        if objective > self.objective * (1 + TOLERANCE):
            self.trial = self.trial._replace(point=self.best + (point - self.best) / 3)
            return

        gradient, diagonal, hessian_block = np.split(
            sums[1:], [len(point), 2 * len(point)]
        )
        gradient = (gradient + penalty_mask * point) * self.free
        ridge = penalty_mask + 1e-12
        if len(hessian_block):
            self.leading = self.trial.leading
            hessian = hessian_block.reshape(len(self.leading), -1) + np.diag(
                ridge[self.leading]
            )
            self.leading_inverse = _inverse(hessian)
            self.history.clear()
        else:
            point_delta = point - self.best
            gradient_delta = gradient - self.gradient
            if (curvature := _dot(point_delta, gradient_delta)) > 0:
                self.history.append((point_delta, gradient_delta, curvature))
        step = self._newton_step(gradient, diagonal + ridge)
        predicted_decrease = _dot(gradient, step) / 2 / max(objective, 1e-3)
        leading = (
            self._most_curved(diagonal)
            if predicted_decrease > SETTLING_TOLERANCE
            else None
        )
        self.best, self.objective, self.gradient = point, objective, gradient
        self.trial = self.trial._replace(point=point - step, leading=leading)
        self.converged = bool(predicted_decrease <= TOLERANCE)

    def model(self) -> LinearModel:
        if not self.converged:
            message = f"{self.settings} has not converged after {self.passes} passes"
            warnings.warn(message, RuntimeWarning, stacklevel=2)
        coefficients = self.best[:-1]
        intercept = float(self.best[-1])
        return LinearModel(
            coefficients, intercept, float(self.objective), self.converged
        )

    def _most_curved(self, diagonal: np.ndarray) -> np.ndarray:
        """Return the free columns with the largest Hessian diagonal, followed by the intercept."""
        free = np.flatnonzero(self.free[:-1])
        leading = free[np.argsort(-diagonal[free], kind="stable")[:LEADING_COLUMNS]]
        return np.append(leading, len(diagonal) - 1)

    def _newton_step(self, gradient: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Compute the quasi-Newton step using the L-BFGS two-loop recursion (Nocedal, 1980)."""
        step, alphas = gradient.copy(), []
        for point_delta, gradient_delta, curvature in reversed(self.history):
            alphas.append(_dot(point_delta, step) / curvature)
            step -= alphas[-1] * gradient_delta
        leading_step = _dot(self.leading_inverse, step[self.leading])
        step /= diagonal
        step[self.leading] = leading_step
        for point_delta, gradient_delta, curvature in self.history:
            step += (
                alphas.pop() - _dot(gradient_delta, step) / curvature
            ) * point_delta
        return step


def _compute_loss_and_derivatives(
    trials: Mapping[int, _TrialPoint], block: Block
) -> SumsByModel:
    """Yield each fit's loss, gradient, Hessian diagonal and optional leading Hessian on `block`."""
    active = {
        index: trial for index, trial in trials.items() if trial.held_out != block.fold
    }
    if not active:
        return
    points, class_weights, _, leading = zip(*active.values())
    matrix = _DesignMatrix(
        block.features, len(points[0]) - 1, [x for x in leading if x is not None]
    )
    label = block.label
    margin = matrix.margins(np.array(points))
    weight = np.array(class_weights)[:, label]
    predicted = expit(margin)
    losses = weight * np.logaddexp(0, np.where(label, -margin, margin))
    row_grad = weight * (predicted - label)
    row_hess = weight * predicted * (1 - predicted)
    gradient = matrix.column_sums(row_grad)
    diagonal = matrix.column_sums(row_hess, squared=True)
    for position, index in enumerate(active):
        sums = [[losses[position].sum()], gradient[position], diagonal[position]]
        if leading[position] is not None:
            sums.append(matrix.products(row_hess[position], leading[position]).ravel())
        yield index, np.concatenate(sums)


def fit_logistic(
    data: TrainingSet, fits: Sequence[tuple[Logistic, int | None]]
) -> list[LinearModel]:
    """Fit one model per (settings, held-out fold) pair. A fold of None trains on all rows."""
    solvers = [_Solver(*fit, data) for fit in fits]
    while trials := {
        index: solver.trial for index, solver in enumerate(solvers) if not solver.done
    }:
        for index, sums in aggregate_sums(
            data.blocks, partial(_compute_loss_and_derivatives, trials)
        ).items():
            solvers[index].advance(sums)
    return [solver.model() for solver in solvers]
