"""Least-squares regression and fit statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.algebra.estimators import Lasso, Ridge
from tabfit.algebra.least_squares import LeastSquares, safe_divide
from tabfit.algebra.moments import Moments
from tabfit.frames import aggregate, extend, create_dataframe, project
from tabfit.functions import aggregates
from tabfit.functions.distributions import f_pvalue, zero_small_pvalues
from tabfit.functions.sql import all_of, array, ident, number
from tabfit.functions.values import finite, is_finite
from tabfit.operators.cross_products import design_moments
from tabfit.operators.design import INTERCEPT, Design
from tabfit.operators.packed import Target, pack
from tabfit.operators.validation import mark_lowest

VIF_LIMIT = 10.0
MODERATE_VIF = 5.0

# Above this many columns, compiling one aggregate per pair is slower than computing the moments in NumPy.
_MAX_SQL_COLUMNS = 12
# Running means lose one digit of precision per factor of ten in a column's ratio of mean to standard deviation.
_LARGE_OFFSET_RATIO = 100
# Below this fraction of the total sum of squares, an RSS computed from the moments loses too much precision.
_NEAR_EXACT_FIT_TOLERANCE = 1e-7
EXACT_FIT_TOLERANCE = 1e-24

COEFFICIENT_TESTS_SCHEMA = "coefficient double, std_error double, t_stat double, p_value double, ci_lower double, ci_upper double"


@dataclass(frozen=True)
class Formula:
    """A linear model specification: a response regressed on an intercept and predictors."""

    response: str
    predictors: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.predictors, self.response)

    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.predictors)

    @property
    def sums(self) -> str:
        """The SQL aggregate over usable rows that `Moments.from_centred` reads. Also supports streaming.

        Spark computes covariances around running means, which avoids cancellation for values far from 0.
        """
        cols = [ident(name) for name in self.columns]
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
        covariances = (
            aggregates.variance(a) if a == b else f"covar_pop({a}, {b})"
            for a, b in pairs
        )
        return array(["double(count(*))", *map(aggregates.mean, cols), *covariances])

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows where all formula columns are finite, and cast those columns to double."""
        cast_exprs = {name: f"double({ident(name)})" for name in self.columns}
        return extend(df.where(all_of(map(is_finite, self.columns))), **cast_exprs)

    def linear(self, coefficients: Sequence[str]) -> str:
        """Build the fitted-value expression from SQL `coefficients`, given with the intercept first."""
        slope_terms = (
            f"{b} * {ident(x)}" for b, x in zip(coefficients[1:], self.predictors)
        )
        return f"({' + '.join([coefficients[0], *slope_terms])})"

    def moments(self, df: DataFrame) -> Moments:
        """Compute centred moments of the usable rows in one pass, or two for narrow inputs with large offsets."""
        valid_df = self.usable(df)
        if len(self.columns) <= _MAX_SQL_COLUMNS:
            moments = Moments.from_centred(
                aggregate(valid_df, sums=self.sums).first()["sums"]
            )
            std_devs = np.sqrt(moments.centred_squares / max(moments.n, 1))
            if (
                safe_divide(np.abs(moments.mean), std_devs, 0.0) <= _LARGE_OFFSET_RATIO
            ).all():
                return moments
        design = Design(
            self.predictors, {name: ident(name) for name in self.predictors}
        )
        return design_moments(pack(design, valid_df, Target(self.response)))


@dataclass(frozen=True)
class Regression:
    """A least-squares fit and its training rows. A failed fit produces empty result tables."""

    formula: Formula
    rows: DataFrame
    moments: Moments
    solved: LeastSquares

    @classmethod
    def fit(cls, formula: Formula, df: DataFrame) -> Regression:
        moments = formula.moments(df)
        solution = moments.least_squares()
        regression = cls(
            formula, formula.usable(df).where(str(solution.success)), moments, solution
        )
        if solution.success and solution.rss < _NEAR_EXACT_FIT_TOLERANCE * solution.tss:
            rss = aggregate(
                regression.residuals(), rss="sum(residual * residual)"
            ).first()["rss"]
            rss = np.float64(rss if rss > EXACT_FIT_TOLERANCE * solution.tss else 0.0)
            return replace(regression, solved=replace(solution, rss=rss))
        return regression

    def residuals(self) -> DataFrame:
        """Return the training rows with `fitted`, `residual`, `standardized` and `scale_location`.

        Residuals are standardised by their sample standard deviation, without any leverage correction.
        """
        residual_std = (
            np.sqrt(safe_divide(self.solved.rss, self.solved.n - 1, 0.0)) or 1.0
        )
        scored_df = extend(
            self.rows,
            fitted=self.formula.linear([number(b) for b in self.solved.coefficients]),
        )
        scored_df = extend(
            scored_df, residual=f"{ident(self.formula.response)} - fitted"
        )
        standardized_expr = f"residual / {number(residual_std)}"
        return extend(
            scored_df,
            standardized=standardized_expr,
            scale_location=f"sqrt(abs({standardized_expr}))",
        )

    def leverage(self) -> str:
        """Return a SQL expression for a training row's leverage, without materialising the hat matrix."""
        return self._squared_length(self.solved.inverse_factor)

    def hat_matrix_checks(self) -> DataFrame:
        """Return one row of hat matrix projection checks and leverage statistics.

        `trace` must equal `rank`, and the sum of squares of each hat matrix row must equal that row's
        leverage; `idempotency_error` is the maximum absolute difference. `n_high_leverage` counts the
        rows with more than twice the mean leverage.
        """
        whitening = self.solved.inverse_factor
        rank = int(self.solved.n_terms)
        row_squares = self._squared_length(
            whitening @ (self.moments.factor()[:-1, :-1] @ whitening).T
        )
        return aggregate(
            project(self.rows, leverage=self.leverage(), row_squares=row_squares),
            n="count(*)",
            rank=str(rank),
            trace="sum(leverage)",
            idempotency_error="max(abs(row_squares - leverage))",
            max_leverage="max(leverage)",
            n_high_leverage=f"count_if(leverage * {self.moments.n} > {2 * rank})",
        ).where("n > 0")

    def coefficient_table(self, alpha: float = 0.05) -> DataFrame:
        """Return each term's estimate, t-test, confidence interval and variance inflation factor."""
        vif = np.append(
            np.nan, np.diag(self.moments.scatter)[:-1] * self.solved.unit_variance[1:]
        )
        term_stats = {
            "term": self.formula.terms,
            **self.solved.coefficient_tests(alpha),
            "vif": vif,
        }
        schema = f"term string, {COEFFICIENT_TESTS_SCHEMA}, vif double"
        coefficients_df = create_dataframe(
            self.rows.sparkSession, term_stats if self.solved.success else [], schema
        )
        return extend(coefficients_df, collinear=f"vif > {number(VIF_LIMIT)}")

    def statistics(self) -> DataFrame:
        """Return the `goodness_of_fit` statistics for this fit."""
        return goodness_of_fit(
            self.residuals(),
            self.formula.response,
            "fitted",
            len(self.formula.predictors),
        )

    def _squared_length(self, weights: np.ndarray) -> str:
        """Return a SQL expression for the squared norm of `x @ weights`, where x is a design matrix row."""
        products = (
            self.formula.linear(list(map(number, column))) for column in weights.T
        )
        return f"({' + '.join(f'pow({product}, 2)' for product in products)})"


def goodness_of_fit(
    df: DataFrame,
    label_col: str,
    pred_col: str,
    n_predictors: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute sums of squares, R2, error metrics and the overall F-test from any model's fitted values.

    Assumes an intercept and `n_predictors` slopes. Returns one row per non-empty `by` group.
    """
    labelled_df = df.where(is_finite(label_col))
    sums_df = aggregate(
        project(
            labelled_df,
            *by,
            _actual=finite(label_col),
            _error=f"{finite(label_col)} - {ident(pred_col)}",
        ),
        by,
        n="count(*)",
        dof=f"count(*) - {n_predictors + 1}",
        rss="sum(_error * _error)",
        tss=f"{aggregates.variance('_actual')} * count(*)",
        mae="avg(abs(_error))",
    ).where("n > 0")
    sums_df = extend(
        sums_df, rss=f"if(rss > {number(EXACT_FIT_TOLERANCE)} * tss, rss, 0D)"
    )
    stats_df = project(
        extend(sums_df, sigma2="if(dof > 0, rss / dof, NULL)"),
        *by,
        "n",
        "dof",
        "rss",
        "tss",
        ess="tss - rss",
        r2="if(tss > 0, 1 - rss / tss, 0D)",
        adj_r2="if(tss > 0, 1 - sigma2 * (n - 1) / tss, 0D)",
        sigma2="sigma2",
        residual_se="sqrt(sigma2)",
        rmse="sqrt(rss / n)",
        mae="mae",
        f_stat=f"try_divide(greatest(tss - rss, 0D), {n_predictors} * sigma2)",
    )
    p_value = f_pvalue(
        "f_stat", F.lit(max(n_predictors, 1)), F.expr("greatest(dof, 1)")
    )
    return extend(
        stats_df.withColumn("f_pvalue", p_value),
        f_pvalue=zero_small_pvalues("f_pvalue"),
    )


def compute_collinearity(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Regress each column on the others over complete rows, and return its R2, VIF and severity band."""
    moments = Formula(columns[-1], tuple(columns[:-1])).moments(df)
    centred = replace(moments, origin=moments.origin - moments.mean)
    indices = range(len(columns) + 1)
    fits = [
        centred.select(
            [i for i in indices if i != target_index], target_index
        ).least_squares()
        for target_index in indices[1:]
    ]
    r2 = [float(fit.r2) if fit.tss > 0 else np.nan for fit in fits]
    r2_df = create_dataframe(
        df.sparkSession,
        {"feature": columns, "n": moments.n, "r2": r2},
        "feature string, n bigint, r2 double",
    )
    band_expr = (
        f"CASE WHEN r2 IS NULL THEN NULL WHEN vif <= {number(MODERATE_VIF)} THEN 'OK'"
        f" WHEN vif <= {number(VIF_LIMIT)} THEN 'MODERATE' ELSE 'HIGH' END"
    )
    return extend(
        extend(r2_df, vif="if(r2 < 1 - 1e-12, 1 / (1 - r2), NULL)"), band=band_expr
    )


def ridge_trace(moments: Moments, penalties: Sequence[float]) -> pd.DataFrame:
    """Compute ridge coefficients, loss, effective degrees of freedom and the GCV score for each penalty."""
    steps = []
    for step, penalty in enumerate(penalties):
        coefficients = Ridge(penalty).fit(moments).coefficients
        rss = moments.rss(coefficients)
        effective_dof = Ridge(penalty).effective_df(moments)
        steps.append(
            {
                "step": step,
                "penalty": penalty,
                "coefficients": coefficients,
                "rss": rss,
                "total_loss": rss + penalty * np.square(coefficients[1:]).sum(),
                "effective_df": effective_dof,
                "gcv": float(
                    safe_divide(
                        rss / moments.n, (1 - effective_dof / moments.n) ** 2, np.inf
                    )
                ),
            }
        )
    trace = pd.DataFrame(steps)
    return trace.assign(best=mark_lowest(trace["gcv"]))


def lasso_trace(moments: Moments, penalties: Sequence[float]) -> pd.DataFrame:
    """Compute the lasso path in descending penalty order, warm-starting each fit from the previous one."""
    steps, fit = [], None
    for step, penalty in enumerate(sorted(penalties, reverse=True)):
        fit = Lasso(penalty).fit(moments, fit)
        rss = moments.rss(fit.coefficients)
        steps.append(
            {
                "step": step,
                "penalty": penalty,
                "coefficients": fit.coefficients,
                "rss": rss,
                "total_loss": rss + penalty * np.abs(fit.coefficients[1:]).sum(),
                "nonzero": fit.nonzero,
                "iterations": fit.iterations,
                "converged": fit.converged,
            }
        )
    return pd.DataFrame(steps)
