"""Cross-validation of a formula over any number of folds, up to leave-one-out, in roughly linear time.

Per-fold moments stay in a DataFrame. They are tree-aggregated in groups of bounded size, and each fold's training
moments are then computed top-down. Moments are never subtracted, so a fold with extreme values does not reduce
the precision of the others.

Absolute errors can also be derived from the moments, provided every residual has the same sign as in the fit on
all rows. By Cauchy-Schwarz, a fold can only flip the sign for a row whose margin is below the distance between
the two fits, so only those (fold, row) pairs are scored: a handful per fold for leave-one-out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.estimators import Estimator
from tabfit.algebra.least_squares import COLLINEARITY_TOLERANCE
from tabfit.algebra.moment_stacks import MomentStack
from tabfit.algebra.moments import ROUNDOFF_TOLERANCE, Moments
from tabfit.frames import (
    aggregate,
    extend,
    collect_to_pandas,
    project,
    lists_to_matrix,
    matrix_to_lists,
)
from tabfit.functions.sql import array, ident, number
from tabfit.operators.regression import Formula
from tabfit.operators.tiles import meet_in_tiles
from tabfit.operators.validation import mark_lowest
from tabfit.sources.scratch import Store, scratch_tables, stored

FOLDS_PER_GROUP = 1024
FOLDS_PER_TILE, ROWS_PER_TILE = 1 << 12, 1 << 16
_ERRORS_PER_SLICE = 1 << 18
_SPLITS = ("train", "test")

# Maps the training and test moments of a batch of folds to output chunks, each with one row per fold.
DescribeFn = Callable[[MomentStack, MomentStack], Iterable[dict[str, np.ndarray]]]


def fold_scores(
    formula: Formula, rows: DataFrame, fold: str, estimator: Estimator
) -> DataFrame:
    """Compute exact cross-validation scores for each metric and each value of the `fold` column.

    `train_score` covers the training folds and `test_score` the held-out fold; both are null if the fit fails.
    """
    total_moments = formula.moments(rows)
    n_terms = len(formula.terms)
    full_fit = estimator.fit(total_moments)
    baseline_coefficients = (
        full_fit.coefficients
        if full_fit.success
        else total_moments.least_squares().coefficients
    )
    residual_expr = f"{ident(formula.response)} - {formula.linear(list(map(number, baseline_coefficients)))}"
    signed_df = extend(
        formula.usable(rows),
        _residual=residual_expr,
        _sign=f"if({residual_expr} < 0, -1D, 1D)",
    )
    metric = _build_metric_matrix(total_moments)

    def compute_fold_stats(
        train: MomentStack, test: MomentStack
    ) -> Iterator[dict[str, np.ndarray]]:
        deltas = train.leading(n_terms).fit(estimator) - baseline_coefficients
        stats = {"change": deltas, "reach": np.linalg.norm(deltas @ metric.T, axis=1)}
        error_weights = np.hstack(
            [-deltas[:, 1:], np.tile([0, 1, 0], (len(deltas), 1))]
        )
        for split, moments in zip(_SPLITS, (train, test)):
            mean_error = np.vecdot(error_weights, moments.mean) - deltas[:, 0]
            products = np.einsum("fij,fj->fi", moments.scatter, error_weights)
            stats[f"n_{split}"], stats[f"{split}_tss"] = (
                moments.n,
                moments.scatter[:, n_terms - 1, n_terms - 1],
            )
            stats[f"{split}_squared"] = (
                np.maximum(np.vecdot(error_weights, products), 0)
                + moments.n * mean_error**2
            )
            stats[f"{split}_signed"] = (
                products[:, -1] + moments.n * mean_error * moments.mean[:, -1]
            )
        yield stats

    sums_schema = ", ".join(
        map(
            "n_{0} bigint, {0}_tss double, {0}_squared double, {0}_signed double".format,
            _SPLITS,
        )
    )
    extended_formula = Formula("_sign", (*formula.columns, "_residual"))
    fits = describe_folds(
        extended_formula,
        signed_df,
        fold,
        compute_fold_stats,
        f"change array<double>, reach double, {sums_schema}",
    )
    with scratch_tables(rows.sparkSession) as store:
        # Fits that differ only by rounding error can only flip residuals that are themselves rounding error.
        changed_fits = fits.where(
            f"reach > {number(ROUNDOFF_TOLERANCE * np.sqrt(total_moments.tss))}"
        )
        terms = array(["1D", *map(ident, formula.predictors)])
        residuals_df = project(
            signed_df, fold=ident(fold), residual="_residual", terms=terms
        )
        stats_df = fits.join(
            stored(_sum_sign_flip_errors(changed_fits, residuals_df, metric, store)),
            "fold",
            "left",
        )

    metric_templates = {
        "mse": "{0}_squared / n_{0}",
        "rmse": "sqrt({0}_squared / n_{0})",
        "mae": "abs({0}_signed + 2 * nvl({0}_flipped, 0)) / n_{0}",
        "r2": "if({0}_tss > 0, 1 - {0}_squared / {0}_tss, 0 * {0}_squared)",
    }
    stack_args = ", ".join(
        f"'{name}', {template.format('train')}, {template.format('test')}"
        for name, template in metric_templates.items()
    )
    scores_df = stats_df.selectExpr(
        "*",
        f"stack({len(metric_templates)}, {stack_args}) AS (metric, train_score, test_score)",
    )
    return scores_df.select(
        "fold", "metric", "n_train", "n_test", "train_score", "test_score"
    )


def select_model(
    formula: Formula, rows: DataFrame, fold: str, models: Mapping[str, Estimator]
) -> pd.DataFrame:
    """Compare `models` by held-out RMSE over their successful folds, reusing the same moments for all of them."""

    def score_models(
        train: MomentStack, test: MomentStack
    ) -> Iterator[dict[str, np.ndarray]]:
        for model_name, estimator in models.items():
            rss = np.array(list(map(Moments.rss, test, train.fit(estimator))))
            yield {
                "model": np.full(len(test), model_name),
                "rmse": np.sqrt(rss / test.n),
            }

    fits = describe_folds(
        formula, rows, fold, score_models, "model string, rmse double"
    )
    scores_df = aggregate(
        fits,
        ["model"],
        n_folds="count(rmse)",
        rmse_mean="avg(rmse)",
        rmse_std="stddev_samp(rmse)",
    )
    summary = (
        collect_to_pandas(scores_df).set_index("model").loc[list(models)].reset_index()
    )
    return summary.assign(best=mark_lowest(summary["rmse_mean"]))


def describe_folds(
    formula: Formula, rows: DataFrame, fold: str, describe_fn: DescribeFn, schema: str
) -> DataFrame:
    """Apply `describe_fn` to each fold's moments and return `fold` plus the columns in `schema`.

    Takes two passes: one to count the folds and one to aggregate them.
    """
    valid_df = formula.usable(rows)
    fold_col = ident(fold)
    n_rows, n_non_null, n_folds = aggregate(
        valid_df,
        n="count(*)",
        named=f"count({fold_col})",
        found=f"count(DISTINCT {fold_col})",
    ).first()
    if n_non_null < n_rows:
        raise ValueError(f"every row needs a fold, but {fold} is null in some")
    if n_folds < 2:
        raise ValueError(f"{fold} must name at least 2 folds")
    with scratch_tables(rows.sparkSession) as store:
        if n_folds == n_rows:
            # Leave-one-out: each fold's mean is its only row, and there are no covariances to aggregate.
            folds = project(
                valid_df, fold, _sums=array(["1D", *map(ident, formula.columns)])
            )
        else:
            folds = aggregate(valid_df, [fold], _sums=formula.sums)
        return stored(
            _describe_folds_recursively(
                store(folds.toDF("fold", "sums")),
                n_folds,
                len(formula.terms),
                describe_fn,
                schema,
            )
        )


def _describe_folds_recursively(
    folds: DataFrame, n_folds: int, n_terms: int, describe_fn: DescribeFn, schema: str
) -> DataFrame:
    """Apply `describe_fn` per group of folds, recursing with groups as folds to get the out-of-group moments."""

    def read_moments(group: pa.Table) -> MomentStack:
        return MomentStack.from_centred(
            lists_to_matrix(group["sums"], len(group["sums"][0])), n_terms
        )

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "fold": group["group"][:1],
                "sums": matrix_to_lists(read_moments(group).total().centred()),
            }
        )

    def describe_group(group: pa.Table, complement: pa.Table) -> pa.Table:
        test_moments = read_moments(group)
        chunks = describe_fn(
            test_moments.all_but_each(read_moments(complement)), test_moments
        )
        return pa.concat_tables(
            pa.table(
                [group["fold"], *map(_to_arrow_array, chunk.values())], ["fold", *chunk]
            )
            for chunk in chunks
        )

    n_groups = -(-n_folds // FOLDS_PER_GROUP)
    schema = f"fold {dict(folds.dtypes)['fold']}, {schema}"
    grouped = extend(folds, group=f"pmod(xxhash64(fold), {n_groups})").groupBy("group")
    if n_groups == 1:
        empty_sums = pa.table({"sums": [[0.0] * (n_terms + 1)]})
        return grouped.applyInArrow(
            lambda group: describe_group(group, empty_sums), schema
        )
    merged_df = grouped.applyInArrow(merge_group, "fold bigint, sums array<double>")
    complement_df = _describe_folds_recursively(
        merged_df,
        n_groups,
        n_terms,
        lambda train, _: [{"sums": train.centred()}],
        "sums array<double>",
    )
    return grouped.cogroup(complement_df.groupBy("fold")).applyInArrow(
        describe_group, schema
    )


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix to one Arrow list per row, or a vector to an Arrow array with NaN as null."""
    return (
        matrix_to_lists(values)
        if values.ndim > 1
        else pa.array(values, from_pandas=True)
    )


def _build_metric_matrix(moments: Moments) -> np.ndarray:
    """Build an invertible matrix that measures a coefficient change by its effect on the fitted values."""
    metric = np.zeros((moments.n_terms,) * 2)
    squares = moments.centred_squares[:-1]
    metric[0] = np.sqrt(max(moments.n, 1)) * np.append(1, moments.mean[:-1])
    metric[1:, 1:] = np.linalg.cholesky(
        moments.curvature.matrix
        + np.diag(COLLINEARITY_TOLERANCE * squares + (squares == 0))
    ).T
    return metric


def _sum_sign_flip_errors(
    fits: DataFrame, values: DataFrame, metric: np.ndarray, store: Store
) -> DataFrame:
    """Sum the absolute train and test errors per fold, over rows whose residual changes sign under that fold's fit.

    Folds are bucketed by `reach` (the distance from the full fit), rounded up to a power of two. Each row is
    joined only to the buckets whose upper bound exceeds its margin.
    """
    bucketed_fits = project(fits, "fold", "change", grade="int(ceil(log2(reach)))")
    buckets = [
        bucket for (bucket,) in bucketed_fits.select("grade").distinct().collect()
    ]
    inverse_metric = np.linalg.inv(metric)
    max_distance = max((2.0**bucket for bucket in buckets), default=0)

    def filter_by_margin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            norms = np.linalg.norm(
                lists_to_matrix(batch["terms"], len(metric)) @ inverse_metric, axis=1
            )
            margins = np.abs(batch["residual"]) / norms
            yield batch.append_column("margin", pa.array(margins)).filter(
                margins < max_distance
            )

    def sum_tile_errors(folds: pa.Table, rows: pa.Table) -> pa.Table:
        residuals = rows["residual"].to_numpy()
        counts = rows["copies"].to_numpy()
        terms = (
            lists_to_matrix(rows["terms"], len(metric))
            * np.where(residuals < 0, -1, 1)[:, None]
        )
        deltas = lists_to_matrix(folds["change"], len(metric))
        test_fold_idx = pd.Index(folds["fold"]).get_indexer(rows["fold"])
        sums = np.zeros((2, len(folds)))
        slice_size = _ERRORS_PER_SLICE // max(len(folds), 1) + 1
        for start in range(0, len(rows), slice_size):
            flip_errors = terms[start : start + slice_size] @ deltas.T - np.abs(
                residuals[start : start + slice_size, None]
            )
            row_idx, fold_idx = np.nonzero(flip_errors > 0)
            np.add.at(
                sums,
                (1 * (test_fold_idx[start + row_idx] == fold_idx), fold_idx),
                counts[start + row_idx] * flip_errors[row_idx, fold_idx],
            )
        return pa.table({"fold": folds["fold"], "train": sums[0], "test": sums[1]})

    candidates_df = values.where(str(bool(buckets))).mapInArrow(
        filter_by_margin, extend(values, margin="double(NULL)").schema
    )
    candidates_df = store(
        aggregate(
            candidates_df, values.columns, margin="min(margin)", copies="count(*)"
        )
    )
    bucketed_rows = extend(
        candidates_df,
        grade=f"explode(filter({array(buckets, 'INT')}, grade -> margin < pow(2, grade)))",
    )
    schema = f"fold {dict(fits.dtypes)['fold']}, train double, test double"
    tile_sums = meet_in_tiles(
        (bucketed_fits, bucketed_rows),
        (FOLDS_PER_TILE, ROWS_PER_TILE),
        "grade",
        sum_tile_errors,
        schema,
        store,
    )
    return aggregate(
        tile_sums, ["fold"], train_flipped="sum(train)", test_flipped="sum(test)"
    )
