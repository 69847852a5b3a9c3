"""Sparse logistic regression for a bounded sample of examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabfit.llm.tokens import sizes_to_offsets, expand_ranges

MAX_STEPS = 200
ENTERING_PER_STEP = 24
RIDGE = 0.05


class CscMatrix(NamedTuple):
    """A compressed sparse column (CSC) matrix with `n_rows` rows. Column `j` holds entries `starts[j]:starts[j + 1]`."""

    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        shape: tuple[int, int],
    ) -> CscMatrix:
        order = np.argsort(columns.astype(np.min_scalar_type(shape[1])), kind="stable")
        return cls(
            sizes_to_offsets(np.bincount(columns, minlength=shape[1])),
            rows[order],
            values[order],
            shape[0],
        )

    @property
    def n_columns(self) -> int:
        return len(self.starts) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        columns, entries = self._entries(weights != 0)
        return np.bincount(
            self.rows[entries],
            self.values[entries] * weights[weights != 0][columns],
            self.n_rows,
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.rows]
        non_empty = np.diff(self.starts) > 0
        sums = np.zeros(self.n_columns)
        products *= self.values
        sums[non_empty] = np.add.reduceat(products, self.starts[:-1][non_empty])
        return sums

    def only_rows(self, mask: np.ndarray) -> CscMatrix:
        entries = np.flatnonzero(mask[self.rows])
        row_map = np.cumsum(mask, dtype=self.rows.dtype) - 1
        return CscMatrix(
            np.searchsorted(entries, self.starts),
            row_map[self.rows[entries]],
            self.values[entries],
            mask.sum(),
        )

    def dense_columns(self, mask: np.ndarray) -> np.ndarray:
        (columns, entries), dense = self._entries(mask), np.zeros(
            (self.n_rows, mask.sum())
        )
        dense[self.rows[entries], columns] = self.values[entries]
        return dense

    def _entries(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return expand_ranges(self.starts[:-1][mask], self.starts[1:][mask])


class LogisticModel(NamedTuple):
    """Weights for a few dense features and many sparse features."""

    dense: np.ndarray
    sparse: np.ndarray

    def margins(self, dense: np.ndarray, sparse: CscMatrix) -> np.ndarray:
        return dense @ self.dense + sparse.times(self.sparse)

    def predict(self, dense: np.ndarray, sparse: CscMatrix) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.margins(dense, sparse)))


def fit_logistic(
    dense: np.ndarray,
    sparse: CscMatrix,
    labels: np.ndarray,
    feature_mask: np.ndarray,
    penalty: float,
) -> LogisticModel:
    """Minimise the log loss with an L1 `penalty` on the sparse weights, using projected Newton steps.

    Sparse weights are non-negative, and 0 outside `feature_mask`. A small ridge term keeps all weights finite.
    """

    def compute_loss(model: LogisticModel) -> float:
        margins = model.margins(dense, sparse)
        squared_norm = model.dense @ model.dense + model.sparse @ model.sparse
        return (
            np.logaddexp(0, margins).sum()
            - labels @ margins
            + penalty * model.sparse.sum()
            + RIDGE * squared_norm / 2
        )

    model, n_dense = (
        LogisticModel(np.zeros(dense.shape[1]), np.zeros(sparse.n_columns)),
        dense.shape[1],
    )
    for _ in range(MAX_STEPS):
        probs = model.predict(dense, sparse)
        sparse_gradient = (
            sparse.column_sums(probs - labels) + penalty + RIDGE * model.sparse
        )
        active = model.sparse > 0
        gains = -sparse_gradient * (feature_mask & ~active)
        entering = np.argsort(-gains, kind="stable")[
            : ENTERING_PER_STEP + active.sum() // 2
        ]
        active[entering[gains[entering] > 0]] = True

        design = (
            np.hstack([dense, sparse.dense_columns(active)])
            * np.sqrt(probs * (1 - probs))[:, None]
        )
        gradient = np.concatenate(
            [dense.T @ (probs - labels) + RIDGE * model.dense, sparse_gradient[active]]
        )
        lower_bounds = np.concatenate(
            [np.full(n_dense, -np.inf), -model.sparse[active]]
        )
        step = _bounded_step(
            design.T @ design + RIDGE * np.eye(len(gradient)), gradient, lower_bounds
        )
        if -gradient @ step < 1e-6:
            return model

        current_loss = compute_loss(model)
        sparse_step = np.zeros(len(active))
        sparse_step[active] = step[n_dense:]
        for scale in 0.5 ** np.arange(40):
            candidate = LogisticModel(
                model.dense + scale * step[:n_dense],
                np.maximum(model.sparse + scale * sparse_step, 0),
            )
            if compute_loss(candidate) < current_loss:
                break
        model = candidate
    raise ArithmeticError(f"the logistic fit has not converged in {MAX_STEPS} steps")


def _bounded_step(
    hessian: np.ndarray, gradient: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Compute a bound-constrained Newton step, fixing each coordinate once it reaches its lower bound."""
    step = np.zeros(len(gradient))
    free = np.ones(len(gradient), bool)
    while True:
        direction = np.zeros(len(step))
        direction[free] = np.linalg.solve(
            hessian[np.ix_(free, free)], -(gradient + hessian @ step)[free]
        )
        max_scales = np.divide(
            lower_bounds - step,
            direction,
            out=np.full(len(step), np.inf),
            where=direction < 0,
        )
        if max_scales.min() >= 1:
            return step + direction
        step += max_scales.min() * direction
        step[max_scales.argmin()], free[max_scales.argmin()] = (
            lower_bounds[max_scales.argmin()],
            False,
        )
