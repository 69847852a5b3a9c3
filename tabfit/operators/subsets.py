"""Best-subset selection: fit every subset of the predictors in one pass, then score them in a second.

A row's leave-one-out error is residual / (1 - leverage), so no refitting is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.least_squares import LeastSquares
from tabfit.algebra.moments import Moments
from tabfit.functions.sql import ident
from tabfit.operators.regression import EXACT_FIT_TOLERANCE, Formula
from tabfit.operators.summaries import summarise

SUBSETS_PER_PASS = 4096
# Above this leverage, a row's leave-one-out prediction is not determined by the remaining rows.
MAX_LEVERAGE = 1 - 1e-6
CRITERIA = {"aic": "aic", "bic": "bic", "loo": "loo_rmse"}


@dataclass(frozen=True)
class _SubsetErrors:
    """Per-subset `sums` of squared residuals and of absolute and squared leave-one-out errors, and max `leverage`."""

    sums: np.ndarray
    leverage: np.ndarray

    def __add__(self, other: _SubsetErrors) -> _SubsetErrors:
        return _SubsetErrors(
            self.sums + other.sums, np.maximum(self.leverage, other.leverage)
        )


def compare_subsets(
    formula: Formula, rows: DataFrame, max_predictors: int | None = None
) -> pd.DataFrame:
    """Score every subset of up to `max_predictors` (default: all). The subset count doubles with each predictor.

    Returns one row per subset with the sorted, comma-separated `predictors`, `terms`, `coefficients`, `k`, `n`, `rss`,
    `aic`, `bic`, `loo_mae` and `loo_rmse`. All scores are NaN for a failed fit. AIC and BIC are also NaN for an exact
    fit, as are the leave-one-out errors if a single row determines a term. `best_aic`, `best_bic` and `best_loo` flag
    the lowest score, with ties broken by smaller subset and then by name.
    """
    moments = formula.moments(rows)
    terms = np.array(formula.terms)
    sizes = range(len(terms) if max_predictors is None else max_predictors + 1)
    subsets = [
        [0, *indices]
        for size in sizes
        for indices in combinations(range(1, len(terms)), size)
    ]
    batches = (
        subsets[start : start + SUBSETS_PER_PASS]
        for start in range(0, len(subsets), SUBSETS_PER_PASS)
    )
    values = formula.usable(rows).select(*map(ident, formula.columns))
    result = pd.concat(
        [_score_subsets(values, moments, batch) for batch in batches], ignore_index=True
    ).assign(
        predictors=[",".join(sorted(terms[subset[1:]])) for subset in subsets],
        terms=[terms[subset].tolist() for subset in subsets],
        k=list(map(len, subsets)),
        n=moments.n,
    )
    deviance = moments.n * np.log(result["rss"].where(result["rss"] > 0) / moments.n)
    result = result.assign(
        aic=deviance + 2 * result["k"],
        bic=deviance + np.log(max(moments.n, 1)) * result["k"],
    )
    result = result.sort_values(["k", "predictors"], ignore_index=True)
    return result.assign(
        **{
            f"best_{name}": result[score].rank(method="first") == 1
            for name, score in CRITERIA.items()
        }
    )


def _score_subsets(
    values: DataFrame, moments: Moments, subsets: Sequence[list[int]]
) -> pd.DataFrame:
    fits = [moments.select(subset).least_squares() for subset in subsets]
    means = moments.mean
    n = max(moments.n, 1)

    def compute_errors(
        centred: np.ndarray, subset: list[int], fit: LeastSquares
    ) -> list[float]:
        predictors = centred[np.array(subset[1:], int) - 1]
        residuals = centred[-1] - fit.coefficients[1:] @ predictors
        leverages = 1 / n + np.square(fit.inverse_factor[1:, 1:].T @ predictors).sum(
            axis=0
        )
        loo_errors = residuals / (1 - np.minimum(leverages, MAX_LEVERAGE))
        return [
            residuals @ residuals,
            np.abs(loo_errors).sum(),
            loo_errors @ loo_errors,
            leverages.max(),
        ]

    def summarise_chunk(chunk: pa.RecordBatch) -> Iterator[tuple[tuple, _SubsetErrors]]:
        centred = np.stack(chunk.columns) - means[:, None]
        stats = np.array(
            [compute_errors(centred, subset, fit) for subset, fit in zip(subsets, fits)]
        ).T
        yield (0,), _SubsetErrors(stats[:-1], stats[-1])

    errors = summarise(values, summarise_chunk, _SubsetErrors).get(
        (0,), _SubsetErrors(np.zeros((3, 1)), np.zeros(1))
    )
    rss, absolute, squared = np.where(
        [fit.success for fit in fits], errors.sums, np.nan
    )
    is_inexact = rss > EXACT_FIT_TOLERANCE * moments.tss
    scale = np.where(errors.leverage > MAX_LEVERAGE, np.nan, is_inexact / n)
    scores = {
        "rss": rss * is_inexact,
        "loo_mae": absolute * scale,
        "loo_rmse": np.sqrt(squared * scale),
    }
    return pd.DataFrame(scores | {"coefficients": [fit.coefficients for fit in fits]})
