"""Missing-value imputation. Each imputer is fitted on training rows and can be applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame

from tabfit.frames import aggregate, project
from tabfit.functions.sql import array, ident, number
from tabfit.functions.values import finite, level
from tabfit.operators.numerics import filled, compute_medians
from tabfit.operators.regression import Formula
from tabfit.roles import require_columns
from tabfit.session import run_concurrently

# With fewer values than this, cross-mean imputation falls back to the column's own mean.
MIN_VALUES_FOR_CROSS_MEAN = 10


@dataclass(frozen=True)
class Imputer:
    """A fill expression for each numeric column, plus the categorical columns to fill with 'Unknown'."""

    fills: dict[str, str]
    categories: tuple[str, ...] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values in `df` and add `n_filled`, the number of imputed values per row."""
        require_columns(df, [*self.fills, *self.categories])
        columns = {name: ident(name) for name in df.columns}
        imputed_flags = []
        for name, fill_expr in self.fills.items():
            columns[name] = f"coalesce({finite(name)}, {fill_expr})"
            imputed_flags.append(
                f"int({finite(name)} IS NULL AND {fill_expr} IS NOT NULL)"
            )
        for name in self.categories:
            columns[name] = level(name)
            imputed_flags.append(f"int({ident(name)} IS NULL)")
        return project(df, **columns, n_filled=" + ".join(imputed_flags) or "0")


def fit_median_imputer(
    train_df: DataFrame, numerics: Sequence[str], categories: Sequence[str] = ()
) -> Imputer:
    """Fit an imputer that uses the exact training median for numeric columns and 'Unknown' for categorical ones."""
    medians = compute_medians(train_df, [finite(name) for name in numerics])
    return Imputer(dict(zip(numerics, map(number, medians))), tuple(categories))


def fit_cross_mean_imputer(train_df: DataFrame, numerics: Sequence[str]) -> Imputer:
    """Fit an imputer that fills each numeric column with the mean of the other columns' means.

    Only columns that are partly missing in the training data are imputed. Columns are processed in
    order, and the means of earlier columns include their imputed values.
    """
    n_rows, counts, means = aggregate(
        train_df,
        n="count(*)",
        counts=array(f"count({finite(name)})" for name in numerics),
        means=array(f"avg({finite(name)})" for name in numerics),
    ).first()
    fill_exprs = {}
    for col_idx, (name, count) in enumerate(zip(numerics, counts)):
        fill_value = None
        if 0 < count < n_rows:
            other_means = [
                mean
                for i, mean in enumerate(means)
                if i != col_idx and mean is not None
            ]
            fill_value = (
                fmean(other_means)
                if other_means and count >= MIN_VALUES_FOR_CROSS_MEAN
                else means[col_idx]
            )
            means[col_idx] = (
                count * means[col_idx] + (n_rows - count) * fill_value
            ) / n_rows
        fill_exprs[name] = number(fill_value)
    return Imputer(fill_exprs)


def fit_regression_imputer(train_df: DataFrame, numerics: Sequence[str]) -> Imputer:
    """Fit an imputer that regresses each numeric column on the others, using complete training rows.

    Missing predictors are replaced by their medians. If a regression is rank-deficient, the column's
    median is used instead.
    """
    medians, moments = run_concurrently(
        train_df.sparkSession,
        lambda: compute_medians(train_df, [finite(name) for name in numerics]),
        lambda: Formula(numerics[-1], tuple(numerics[:-1])).moments(train_df),
    )
    term_exprs = ["1D", *map(filled, numerics, medians)]
    fill_exprs = {}
    for target_idx, (name, median) in enumerate(zip(numerics, medians), start=1):
        predictor_indices = [i for i in range(len(term_exprs)) if i != target_idx]
        solution = moments.select(predictor_indices, target_idx).least_squares()
        products = (
            f"{number(coefficient)} * {term_exprs[i]}"
            for coefficient, i in zip(solution.coefficients, predictor_indices)
        )
        fill_exprs[name] = (
            f"({' + '.join(products)})" if solution.full_rank else number(median)
        )
    return Imputer(fill_exprs)
