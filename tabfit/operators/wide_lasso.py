"""Lasso by block coordinate descent, for designs with a category whose cardinality grows with the row count."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tabfit.algebra.estimators import NEGLIGIBLE, CoordinateDescent, Lasso
from tabfit.frames import aggregate, extend, collect_to_pandas, project
from tabfit.functions.sql import number
from tabfit.operators.cross_products import SINGLE_FOLD_SCHEME
from tabfit.operators.design import Design
from tabfit.operators.level_sums import LevelSums
from tabfit.operators.packed import Target, pack
from tabfit.operators.refits import Refits
from tabfit.operators.validation import mark_lowest

_ALL_ROWS = (SINGLE_FOLD_SCHEME, None)


def fit_wide_lasso(
    design: Design,
    df: DataFrame,
    target: Target,
    solver: CoordinateDescent,
    warm_start: DataFrame | None = None,
) -> DataFrame:
    """Fit a lasso and return each `term` with its `coefficient` (exactly 0 if dropped) and `selected` flag.

    Every row also has the fit's `total_loss`, `n_iter` and `converged`. If the iteration limit is reached, the
    best coefficients so far are returned. Rows without a target are skipped; if none remain, the numbers are null.

    `warm_start` has `term` and `coefficient` columns, such as an earlier result; missing terms start at 0.
    The highest-cardinality category's block is solved first, in closed form from the others, so its initial
    values are ignored. Each iteration scans only that category's level sums, not the input rows.
    """
    spark = df.sparkSession
    sums = LevelSums.of_widest(pack(design, df, target))
    problem = sums.problem(_ALL_ROWS)
    lasso = solver.model.on_rows(problem.moments.n)
    positions = sums.positions(problem.terms)
    initial_coefs = (
        None
        if warm_start is None
        else _initial_coefficients(warm_start, design, sums.span, positions)
    )
    ((fit, rule),) = sums.run(
        [
            (
                _ALL_ROWS,
                problem.descend(lasso, solver.max_iter, solver.tol, initial_coefs),
            )
        ]
    )
    (totals,) = sums.totals([(_ALL_ROWS, rule)])
    loss = (
        rule.weights @ problem.moments.gram @ rule.weights
        - totals.gain
        + lasso.penalty(fit.coefficients)
    )

    refits = Refits(
        {"lasso": fit},
        {"lasso": positions},
        sums.predictor([rule]),
        sums.effects([rule], _ALL_ROWS),
    )
    return extend(
        refits.coefficients(spark, design).drop("model"),
        selected=f"abs(coefficient) > {NEGLIGIBLE}",
        total_loss=number(loss),
        n_iter=str(fit.iterations),
        converged=str(fit.converged),
    )


def wide_lasso_path(
    design: Design,
    df: DataFrame,
    target: Target,
    penalties: Sequence[float],
    max_iter: int = 1000,
    tol: float = 1e-6,
) -> tuple[pd.DataFrame, DataFrame]:
    """Compute the lasso regularisation path in decreasing penalty order, sharing passes over the level sums.

    Returns a summary with one row per `step`, and a DataFrame of each step's selected terms and coefficients.
    `nonzero` counts the selected terms excluding the intercept, and `n_levels` those of the highest-cardinality
    category. The step with the lowest `bic` is flagged `chosen`, using one degree of freedom per selected term
    (Zou, Hastie and Tibshirani, 2007). Raises ValueError if `penalties` is empty or no row has a target.
    """
    solvers = [
        CoordinateDescent(Lasso(float(penalty)), max_iter, tol)
        for penalty in sorted(penalties, reverse=True)
    ]
    spark = df.sparkSession
    sums = LevelSums.of_widest(pack(design, df, target))
    problem = sums.problem(_ALL_ROWS)
    names = [str(step) for step in range(len(solvers))]
    n, gram = problem.moments.n, problem.moments.gram
    if not (n and solvers):
        raise ValueError("a path needs a penalty and a row with a target")
    fits, rules = zip(
        *sums.run(
            [(_ALL_ROWS, problem.descend(s.model, s.max_iter, s.tol)) for s in solvers]
        )
    )
    positions = dict.fromkeys(names, sums.positions(problem.terms))
    refits = Refits(
        dict(zip(names, fits)),
        positions,
        sums.predictor(rules),
        sums.effects(rules, _ALL_ROWS),
    )

    effects_df = refits.levels.frame.selectExpr("posexplode(effects) AS (step, effect)")
    agg_df = aggregate(
        effects_df,
        ["step"],
        n_levels=f"count_if(abs(effect) > {NEGLIGIBLE})",
        size="sum(abs(effect))",
    )
    level_stats = (
        collect_to_pandas(agg_df)
        .set_index("step")
        .reindex(range(len(fits)), fill_value=0)
    )
    steps = []
    for step, totals in enumerate(sums.totals([(_ALL_ROWS, rule) for rule in rules])):
        lasso = solvers[step].model
        fit = fits[step]
        weights = rules[step].weights
        rss_with_level_penalty = weights @ gram @ weights - totals.gain
        steps.append(
            {
                "step": step,
                "penalty": lasso.l1,
                "nonzero": fit.nonzero + level_stats["n_levels"][step],
                "n_levels": level_stats["n_levels"][step],
                "rss": max(
                    rss_with_level_penalty - lasso.l1 * level_stats["size"][step], 0.0
                ),
                "total_loss": rss_with_level_penalty + lasso.penalty(fit.coefficients),
                "n_iter": fit.iterations,
                "converged": fit.converged,
            }
        )
    path = pd.DataFrame(steps)
    bic = n * np.log((path["rss"] / n).clip(np.finfo(float).tiny)) + np.log(n) * (
        path["nonzero"] + 1
    )
    selected_df = refits.coefficients(spark, design).where(
        f"abs(coefficient) > {NEGLIGIBLE}"
    )
    coefficients_df = project(
        selected_df, step="int(model)", term="term", coefficient="coefficient"
    )
    return path.assign(bic=bic, chosen=mark_lowest(bic)), coefficients_df


def _initial_coefficients(
    warm_start: DataFrame, design: Design, span: slice, positions: np.ndarray
) -> np.ndarray:
    terms_df = design.term_table(warm_start.sparkSession).where(
        f"position < {span.start} OR position >= {span.stop}"
    )
    joined_df = terms_df.join(warm_start.select("term", "coefficient"), "term")
    coefs = collect_to_pandas(
        aggregate(joined_df, ["position"], value="avg(coefficient)")
    ).set_index("position")["value"]
    return coefs.reindex(positions).fillna(0.0).to_numpy(float)
