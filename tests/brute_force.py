"""Naive reference implementations of the library's methods, using dense in-memory matrices."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tabfit.sources.trips import CATEGORIES, NUMERICS

Fitter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table, replacing non-finite values with NaN."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas(
        types_mapper={pa.int64(): pd.Int64Dtype()}.get
    )
    for column in table.select_dtypes(float):
        table[column] = table[column].where(np.isfinite(table[column]))
    return table


def sort_by_hash(
    rows: pd.DataFrame, seed: int = 42, column: str = "id"
) -> pd.DataFrame:
    return rows.iloc[argsort_by_hash(rows[column], seed)].reset_index(drop=True)


def argsort_by_hash(ids: pd.Series, seed: int) -> np.ndarray:
    return np.argsort(
        [hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest() for row_id in ids],
        kind="stable",
    )


def labelled(data_dir: str) -> pd.DataFrame:
    """Return the training trips with a non-null cost, sorted by ID hash."""
    return sort_by_hash(read(data_dir, "trips_train").dropna(subset="total_cost"))


def split_dev_holdout(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    trips = labelled(data_dir)
    return trips[: len(trips) * 4 // 5], trips[len(trips) * 4 // 5 :]


def kfold_indices(
    rows: np.ndarray | int, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the train and test indices for `k` contiguous folds."""
    rows = np.arange(rows) if isinstance(rows, int) else rows
    return [(rows[~np.isin(rows, fold)], fold) for fold in np.array_split(rows, k)]


def to_log(values):
    return np.log1p(np.maximum(values, 0))


def to_cost(fitted):
    return np.expm1(np.clip(fitted, 0, 25))


def z_scores(values: np.ndarray, train_values: np.ndarray) -> np.ndarray:
    is_constant = train_values.min(axis=0) == train_values.max(axis=0)
    centre = np.where(is_constant, train_values[0], train_values.mean(axis=0))
    return (values - centre) / np.where(is_constant, 1, train_values.std(axis=0))


def monomials(values: np.ndarray, degree: int) -> np.ndarray:
    columns = range(values.shape[1])
    terms = [
        term
        for power in range(1, degree + 1)
        for term in combinations_with_replacement(columns, power)
    ]
    return np.column_stack([values[:, list(term)].prod(axis=1) for term in terms])


def add_intercept(values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(values)), values])


@dataclass
class Terms:
    """Encodes rows as a dense design matrix using statistics and category levels from `train`."""

    train: pd.DataFrame
    log: bool = True
    scale: bool = True
    degree: int = 1
    numerics: tuple[str, ...] = NUMERICS
    categories: tuple[str, ...] = CATEGORIES

    def levels(self, column: str) -> list[str]:
        return sorted(set(self.train[column].fillna("Unknown")))

    @property
    def names(self) -> list[str]:
        indicators = [
            f"{column}_{level}"
            for column in self.categories
            for level in self.levels(column)[1:]
        ]
        return ["intercept", *self.numerics, *indicators]

    def matrix(self, rows: pd.DataFrame) -> np.ndarray:
        numerics = self._numerics(rows)
        numerics = (
            z_scores(numerics, self._numerics(self.train)) if self.scale else numerics
        )
        indicators = [
            pd.get_dummies(
                pd.Categorical(rows[column].fillna("Unknown"), self.levels(column)[1:])
            )
            for column in self.categories
        ]
        return add_intercept(
            np.column_stack([monomials(numerics, self.degree), *indicators])
        )

    def _numerics(self, rows: pd.DataFrame) -> np.ndarray:
        columns = list(self.numerics)
        medians = self.train[columns].astype(float).median().fillna(0)
        imputed = rows[columns].astype(float).fillna(medians).to_numpy()
        return to_log(imputed) if self.log else imputed


def build_cost_design(
    trips: pd.DataFrame, **options
) -> tuple[Terms, np.ndarray, np.ndarray]:
    """Return an encoder fitted on `trips`, along with their design matrix and costs."""
    encoder = Terms(trips, **options)
    return encoder, encoder.matrix(trips), trips["total_cost"].to_numpy()


def predict_ridge_costs(
    train: pd.DataFrame, rows: pd.DataFrame, **options
) -> np.ndarray:
    """Fit the default ridge model on `train` and predict costs for `rows`."""
    encoder, x, cost = build_cost_design(train, **options)
    return to_cost(encoder.matrix(rows) @ ridge(x, to_log(cost), 10))


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(x, axis=0)
    norms[norms == 0] = 1
    return np.linalg.lstsq(x / norms, y, rcond=1e-9)[0] / norms


def can_fit(x: np.ndarray) -> bool:
    norms = np.linalg.norm(x, axis=0)
    return (
        len(x) > x.shape[1]
        and norms.all()
        and np.linalg.matrix_rank(x / norms, 1e-7) == x.shape[1]
    )


def ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return OLS coefficients, with 0 for all-zero columns, or all NaN if the other columns are linearly dependent."""
    return (
        least_squares(x, y) * x.any(axis=0)
        if can_fit(x[:, x.any(axis=0)])
        else np.full(x.shape[1], np.nan)
    )


def significant_terms(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nonzero = x.any(axis=0)
    p_values = np.ones(x.shape[1])
    p_values[nonzero] = coefficient_tests(x[:, nonzero], y)["p_value"]
    selected = p_values < 0.05
    selected[[0, 1 + np.argmin(p_values[1:])]] = True
    return p_values, selected


def selected_ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    full_fit = ols(x, y)
    return (
        full_fit if np.isnan(full_fit).any() else ols(x * significant_terms(x, y)[1], y)
    )


def ridge(x: np.ndarray, y: np.ndarray, penalty: float, free: int = 1) -> np.ndarray:
    """Solve ridge regression as least squares, augmented with one row per penalised column."""
    penalty_rows = math.sqrt(penalty) * np.eye(x.shape[1])[free:]
    return least_squares(
        np.vstack([x, penalty_rows]), np.append(y, np.zeros(len(penalty_rows)))
    )


def elastic_nets(
    x: np.ndarray, y: np.ndarray, grid: list[tuple[float, float]]
) -> np.ndarray:
    """Return one column of coefficients per (alpha, l1_ratio), fitted by accelerated proximal gradient descent."""
    unpenalised, penalised = x[:, :1], x[:, 1:]
    projection = np.linalg.pinv(unpenalised)
    x_resid = penalised - unpenalised @ (projection @ penalised)
    y_resid = y - unpenalised @ (projection @ y)
    alpha, l1_ratio = np.array(grid).T
    gram = x_resid.T @ x_resid / len(x)
    xty = (x_resid.T @ y_resid / len(x))[:, None]
    diagonal = np.diag(gram) + 1e-300
    max_eigenvalue = np.linalg.eigvalsh(
        gram / np.outer(diagonal**0.5, diagonal**0.5)
    ).max(initial=1)
    step = 1 / (max_eigenvalue * diagonal[:, None] + alpha * (1 - l1_ratio))
    beta = lookahead = np.zeros((len(gram), len(grid)))
    momentum_steps = np.zeros(len(grid))
    for _ in range(200_000):
        prox_input = lookahead - step * (
            gram @ lookahead - xty + alpha * (1 - l1_ratio) * lookahead
        )
        next_beta = np.sign(prox_input) * np.maximum(
            np.abs(prox_input) - step * alpha * l1_ratio, 0
        )
        if (np.abs(next_beta - lookahead) * diagonal[:, None] ** 0.5).max(
            initial=0
        ) <= 1e-14 * np.abs(y).max():
            break
        momentum_steps = np.where(
            ((lookahead - next_beta) * (next_beta - beta) / step).sum(axis=0) > 0,
            0,
            momentum_steps + 1,
        )
        beta, lookahead = next_beta, next_beta + momentum_steps / (
            momentum_steps + 3
        ) * (next_beta - beta)
    return np.vstack([projection @ (y[:, None] - penalised @ next_beta), next_beta])


def predict_kernel_ridge(
    support: np.ndarray, y: np.ndarray, rows: np.ndarray, alpha: float, gamma: float
):
    def rbf_kernel(points: np.ndarray) -> np.ndarray:
        return np.exp(
            -gamma
            * (
                (points**2).sum(1)[:, None]
                + (support**2).sum(1)
                - 2 * points @ support.T
            )
        )

    return rbf_kernel(rows) @ np.linalg.solve(
        rbf_kernel(support) + alpha * np.eye(len(support)), y
    )


def scores(actual: np.ndarray, predicted: np.ndarray) -> dict[str, float]:
    actual = np.asarray(actual, float)
    errors = np.asarray(predicted) - actual
    if not len(errors):
        return dict.fromkeys(("mae", "rmse", "r2"), np.nan)
    mse = np.mean(errors**2)
    r2 = 1 - mse / actual.var() if np.ptp(actual) else 0 * mse
    return {"mae": np.abs(errors).mean(), "rmse": np.sqrt(mse), "r2": r2}


def cv_cost_scores(
    x: np.ndarray, cost: np.ndarray, folds: list, fit: Fitter
) -> pd.DataFrame:
    """Return held-out scores on the original cost scale, per fold and candidate (one column of `fit`'s output)."""
    rows = []
    for fold, (train, test) in enumerate(folds):
        coefficients = fit(x[train], to_log(cost[train])).reshape(x.shape[1], -1)
        for candidate, predicted in enumerate(to_cost(x[test] @ coefficients).T):
            rows.append(
                {
                    "fold": fold,
                    "candidate": candidate,
                    "n_rows": len(test),
                    **scores(cost[test], predicted),
                }
            )
    return pd.DataFrame(rows)


def nested_cv_scores(
    x: np.ndarray, cost: np.ndarray, ids: pd.Series, fit: Fitter
) -> pd.DataFrame:
    """Return the candidate selected by inner 3-fold cross-validation and its scores for each outer fold."""
    outer_folds = kfold_indices(len(x), 5)
    best_candidates = []
    for fold, (train, _) in enumerate(outer_folds):
        inner_folds = kfold_indices(train[argsort_by_hash(ids.iloc[train], 43)], 3)
        rmse = (
            cv_cost_scores(x, cost, inner_folds, fit)
            .groupby("candidate")["rmse"]
            .mean()
        )
        best_candidates.append(
            {"fold": fold, "candidate": rmse.idxmin(), "inner_rmse": rmse.min()}
        )
    return pd.DataFrame(best_candidates).merge(
        cv_cost_scores(x, cost, outer_folds, fit)
    )


def summary(fold_scores: pd.DataFrame) -> dict[str, float]:
    return {
        f"{metric}_{name}": statistic(fold_scores[metric].to_numpy())
        for metric in ("mae", "rmse", "r2")
        for name, statistic in (("mean", np.mean), ("std", np.std))
    }


def summarise_by_candidate(fold_scores: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        [summary(group) for _, group in fold_scores.groupby("candidate")]
    )


def argmin_mask(values) -> np.ndarray:
    return np.arange(len(values)) == np.nanargmin(values)


def f_tail(f_stat: float, dof_num: int, dof_den: int) -> float:
    """Compute the upper-tail F probability by integrating the beta density, substituting x = cos(angle)^2."""
    nodes, weights = _quadrature()
    start = math.atan(math.sqrt(dof_num * f_stat / dof_den))
    half_width = (
        min(math.pi / 2 - start, (10 + math.sqrt(dof_num)) / math.sqrt(dof_den)) / 2
    )
    angle = start + half_width * (nodes + 1)
    log_beta = (
        math.lgamma(dof_num / 2)
        + math.lgamma(dof_den / 2)
        - math.lgamma((dof_num + dof_den) / 2)
    )
    log_density = (
        (dof_num - 1) * np.log(np.sin(angle))
        + (dof_den - 1) * np.log(np.cos(angle))
        - log_beta
    )
    return float(2 * half_width * weights @ np.exp(log_density))


@cache
def t_critical(dof: int) -> float:
    low, high = 0.0, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if f_tail(middle**2, 1, dof) > 0.05 else (low, middle)
        )
    return low


def zero_small_p_value(p_value: float) -> float:
    return 0.0 if p_value < 1e-12 else p_value


def unscaled_variances(x: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(x, axis=0)
    return (np.linalg.pinv(x / norms) ** 2).sum(axis=1) / norms**2


def coefficient_tests(x: np.ndarray, y: np.ndarray) -> pd.DataFrame:
    beta = least_squares(x, y)
    dof = len(x) - x.shape[1]
    std_error = np.sqrt(np.sum((y - x @ beta) ** 2) / dof * unscaled_variances(x))
    return pd.DataFrame(
        {
            "coefficient": beta,
            "std_error": std_error,
            "t_stat": beta / std_error,
            "p_value": [
                zero_small_p_value(f_tail(t * t, 1, dof)) for t in beta / std_error
            ],
            "ci_lower": beta - t_critical(dof) * std_error,
            "ci_upper": beta + t_critical(dof) * std_error,
        }
    )


def r2_on_others(x: np.ndarray, column: int) -> float:
    other_columns = np.delete(x, column, axis=1)
    return scores(
        x[:, column], other_columns @ least_squares(other_columns, x[:, column])
    )["r2"]


@cache
def _quadrature() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(200)
