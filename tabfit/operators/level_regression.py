"""Least squares with coefficient tests and exact per-row leverage, for a category of any cardinality.

Given the other coefficients, a level's coefficient is the mean residual of its rows. Its variance and its rows'
leverages are likewise computed from the level means and one small inverse factor. With a single wide category,
all of these results therefore stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.least_squares import LeastSquares, safe_divide
from tabfit.algebra.moments import SufficientStats
from tabfit.algebra.tails import f_tail, zero_small_pvalues
from tabfit.frames import create_dataframe
from tabfit.operators import residuals
from tabfit.operators.cross_products import (
    SINGLE_FOLD_SCHEME,
    with_single_fold,
    design_moments,
)
from tabfit.operators.crossed_ridge import select_wide_categories
from tabfit.operators.design import Design
from tabfit.operators.level_sums import LevelSums
from tabfit.operators.packed import (
    JOINED_COLUMN,
    Block,
    Layout,
    PackedRows,
    from_binary,
)
from tabfit.operators.regression import COEFFICIENT_TESTS_SCHEMA

_ALL_ROWS = (SINGLE_FOLD_SCHEME, None)
_TESTS_SCHEMA = f"position int, {COEFFICIENT_TESTS_SCHEMA}"


@dataclass(frozen=True)
class CollectedRegression:
    """A least-squares fit solved on the driver from the collected `moments` of all terms."""

    design: Design
    moments: SufficientStats
    solved: LeastSquares

    def coefficient_tests(self, spark: SparkSession, alpha: float = 0.05) -> DataFrame:
        """Return the coefficient, t-test and confidence interval per `term`; all are null if the fit failed."""
        tests_df = self.design.per_term(
            spark, self.solved.coefficient_tests(alpha), COEFFICIENT_TESTS_SCHEMA
        )
        return tests_df.drop("position", "kind")

    def influence(self, packed: PackedRows, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns, `leverage` and `cooks_distance` for each training row."""
        return residuals.influence(packed, self.solved, keep)

    def summary(self) -> dict[str, object]:
        """Return row and term counts, goodness of fit, and a joint F-test of the widest category's levels."""
        solved, (n_levels, pooled) = self.solved, self._without_levels()
        mean_square = safe_divide(
            np.maximum(pooled.least_squares().rss - solved.rss, 0), n_levels
        )
        f_stat = solved.if_successful(safe_divide(mean_square, solved.sigma2))
        p_value = zero_small_pvalues(
            f_tail(f_stat, n_levels or np.nan, solved.if_successful(solved.dof))
        )
        metrics = {
            "sigma2": solved.sigma2,
            "r2": solved.r2,
            "levels_f_stat": f_stat,
            "levels_p_value": p_value,
        }
        metadata = {
            "n": self.moments.n,
            "n_terms": self.design.n_terms,
            "message": str(solved.message),
        }
        return metadata | {
            name: float(solved.if_successful(value)) for name, value in metrics.items()
        }

    def _without_levels(self) -> tuple[int, SufficientStats]:
        """Return the widest category's term count and the moments of the remaining terms."""
        layout = Layout.of(self.design)
        span = layout.indicators[layout.widest] if layout.indicators else slice(0, 0)
        return span.stop - span.start, self.moments.select(
            np.delete(np.arange(layout.n_terms), span)
        )


@dataclass(frozen=True)
class LevelRegression(CollectedRegression):
    """A fit whose widest category stays distributed in `levels`. Other terms are solved relative to its origin."""

    levels: LevelSums

    def coefficient_tests(self, spark: SparkSession, alpha: float = 0.05) -> DataFrame:
        solved = self.solved
        start = self.levels.span.start
        n_terms = self.moments.n_terms
        weights = np.append(solved.coefficients, -1)

        def compute_level_tests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                inv_counts, means = _inverse_counts_and_means(
                    from_binary(batch[JOINED_COLUMN])
                )
                factor = means[:, :-1] @ solved.inverse_factor
                level_fit = replace(
                    solved,
                    coefficients=-means @ weights,
                    inverse_factor=factor,
                    inverse_diagonal=inv_counts,
                )
                tests = {
                    name: pa.array(v, from_pandas=True)
                    for name, v in level_fit.coefficient_tests(alpha).items()
                }
                yield pa.record_batch(
                    {
                        "position": np.int32(batch["_slot"].to_numpy() + start - 1),
                        **tests,
                    }
                )

        origin = np.broadcast_to(self.levels.origin, n_terms)
        unshift = np.eye(n_terms, n_terms + 1)
        unshift[0, 1:] = -origin
        unshifted_fit = replace(
            solved,
            coefficients=unshift @ weights,
            inverse_factor=unshift[:, :-1] @ solved.inverse_factor,
        )
        other_tests = {
            "position": self.levels.positions(np.arange(n_terms)),
            **unshifted_fit.coefficient_tests(alpha),
        }
        tests_df = create_dataframe(spark, other_tests, _TESTS_SCHEMA).union(
            self.levels.table.frame.mapInArrow(compute_level_tests, _TESTS_SCHEMA)
        )
        return (
            self.design.term_table(spark)
            .join(tests_df, "position")
            .drop("position", "kind")
        )

    def influence(self, packed: PackedRows, keep: Sequence[str]) -> DataFrame:
        solved = self.solved
        category = self.levels.table.category
        n_terms = self.moments.n_terms
        origin = np.append(0, np.broadcast_to(self.levels.origin, n_terms))

        def predict_with_leverage(block: Block) -> np.ndarray:
            inv_counts, means = _inverse_counts_and_means(
                block.joined
                if block.joined.size
                else np.zeros((len(block), n_terms + 1))
            )
            demeaned = (
                block.without(category).times(np.eye(n_terms))
                - origin[:-1]
                - means[:, :-1]
            )
            fitted = demeaned @ solved.coefficients + means[:, -1] + origin[-1]
            return np.column_stack(
                [
                    fitted,
                    inv_counts
                    + np.square(demeaned @ solved.inverse_factor).sum(axis=1),
                ]
            )

        with_levels = self.levels.table.attach(packed)
        cooks_denominator = self.design.n_terms * solved.sigma2
        return residuals.compute_influence(
            with_levels, predict_with_leverage, cooks_denominator, keep
        )


def fit_least_squares(design: Design, packed: PackedRows) -> CollectedRegression:
    """Fit least squares on packed rows, all of which must be labelled.

    The fit fails if terms are linearly dependent or there are no more rows than terms. A single wide category
    stays distributed. With several, the sums are collected to the driver; see `two_way` for that case.
    """
    if len(select_wide_categories(packed.layout)) != 1:
        moments = design_moments(packed)
        return CollectedRegression(design, moments, moments.least_squares())
    with with_single_fold(packed).cached() as single_fold:
        levels = LevelSums.of(single_fold, packed.layout.widest, [SINGLE_FOLD_SCHEME])
    problem = levels.problem(_ALL_ROWS)
    (totals,) = levels.totals([(_ALL_ROWS, problem.rule(0.0))])
    solved = problem.solved(totals)
    # A level with no rows is an all-zero column, which fails the fit like any other dependent term.
    dependent = solved.dependent | solved.set_aside | (totals.used < problem.n_levels)
    strict_fit = replace(
        solved, dependent=dependent, set_aside=np.zeros_like(dependent)
    )
    return LevelRegression(design, problem.moments, strict_fit, levels)


def _inverse_counts_and_means(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's inverse row count and means. Both are 0 for the baseline level, which has no sums."""
    inv_counts = safe_divide(1.0, sums[:, 0], 0.0)
    return inv_counts, sums * inv_counts[:, None]
