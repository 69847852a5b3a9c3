"""Jobs that regress the readings' response on their predictors.

All jobs exclude readings with missing or non-finite values. Jobs that report on the overall
OLS fit return no rows if that fit fails.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import NEGLIGIBLE, Ridge
from tabfit.frames import aggregate, create_dataframe, project, split_array
from tabfit.operators import residuals, series
from tabfit.operators.given_folds import fold_scores, select_model
from tabfit.operators.regression import Formula, Regression, lasso_trace, ridge_trace
from tabfit.operators.sandwich import Sandwich
from tabfit.operators.splits import with_folds
from tabfit.operators.subsets import CRITERIA, compare_subsets
from tabfit.session import run_concurrently
from tabfit.sources.observations import (
    COEFFICIENTS,
    PREDICTORS,
    RESPONSE,
    read_observations,
)
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import releasing_tables

FORMULA = Formula(RESPONSE, PREDICTORS)
LEAST_SQUARES = Ridge(penalty=0.0)
CANDIDATE_MODELS = {
    "ols": LEAST_SQUARES,
    "ridge_0.1": Ridge(0.1),
    "ridge_1": Ridge(1.0),
}
RIDGE_PENALTIES = 10 ** np.array([-2, -1, 0, 0.5, 1, 1.5, 2, 2.5, 3])
# RSS grows with the row count, so lasso penalties are specified per row to keep regularisation strength constant.
LASSO_PENALTIES_PER_ROW = np.logspace(2.5, -1, 20) / 80
HISTOGRAM_BINS = 20


def regression_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS and return each coefficient's significance test, confidence interval and variance inflation factor.

    Writes `fit_status` (used and excluded row counts, and any failure reason), `fit_statistics`, each row's
    fitted value, residual and leverage as `residuals`, and their `normal_quantiles`. Fails if the
    leverages do not sum to the number of terms.
    """
    outputs = OutputFolder(spark, output_dir, "regression_report")
    readings = read_observations(spark, data_dir)
    fit, n_readings = run_concurrently(
        spark, lambda: Regression.fit(FORMULA, readings), readings.count
    )
    status = {
        "n_used": fit.moments.n,
        "n_left_out": n_readings - fit.moments.n,
        "success": bool(fit.solved.success),
        "message": str(fit.solved.message),
    }

    def write_residuals() -> None:
        diagnostics = project(
            fit.residuals(), "obs_id", "fitted", "residual", leverage=fit.leverage()
        )
        total_leverage = aggregate(
            outputs.table("residuals", diagnostics), total="sum(leverage)"
        ).first()["total"]
        residuals.check_leverages(total_leverage, fit.solved)

    status_schema = "n_used bigint, n_left_out bigint, success boolean, message string"
    run_concurrently(
        spark,
        write_residuals,
        lambda: outputs.table(
            "normal_quantiles",
            residuals.normal_quantiles(fit.residuals(), "standardized"),
        ),
        lambda: outputs.report("fit_statistics", fit.statistics()),
        lambda: outputs.note("fit_status", [status], status_schema),
    )
    return fit.coefficient_table()


def robust_coefficient_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: Sequence[str] = ("series_id",),
    period_minutes: int = 60,
    lags: int = 24,
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether each coefficient remains significant under robust standard errors.

    The `errors` are `classical`, `hc3` for heteroskedasticity, `clustered` for correlation within `clusters`, and
    `serial` for autocorrelation up to `lags` periods. Writes the corresponding `joint_tests` of all slopes.
    """
    outputs = OutputFolder(spark, output_dir, "robust_coefficient_tests")
    sandwich = Sandwich.of(_fit(spark, data_dir))
    period = f"floor(unix_seconds(timestamp(observed_at)) / {60 * period_minutes})"
    estimators = {
        "classical": sandwich.even,
        "hc3": sandwich.uneven,
        "clustered": lambda: sandwich.clustered(clusters),
        "serial": lambda: sandwich.serial(period, lags),
    }
    covariances = dict(zip(estimators, run_concurrently(spark, *estimators.values())))
    outputs.report("joint_tests", sandwich.joint_tests(covariances))
    return sandwich.coefficient_table(covariances, alpha)


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fit in one row: sums of squares, R2, error metrics and the overall F test."""
    return _fit(spark, data_dir).statistics()


def hat_matrix_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fit's hat matrix is a projection, and count the readings with high leverage."""
    return _fit(spark, data_dir).hat_matrix_checks()


def residual_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's fitted value and residuals, for residual and scale-location plots."""
    scored = _fit(spark, data_dir).residuals()
    return scored.select(
        "obs_id", "fitted", "residual", "standardized", "scale_location"
    )


def qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the sorted standardised residuals with their normal quantiles for an exact Q-Q plot."""
    return residuals.normal_quantiles(_fit(spark, data_dir).residuals(), "standardized")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a density histogram of the standardised residuals, with the normal density for comparison."""
    return residuals.density_histogram(
        _fit(spark, data_dir).residuals(), "standardized", HISTOGRAM_BINS
    )


def binned_residual_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the residuals by fitted-value bin to detect nonlinearity that the model misses."""
    return residuals.binned_means(_fit(spark, data_dir).residuals(), "obs_id")


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the residuals for normality and, in time order, for autocorrelation."""
    return residuals.serial_diagnostics(
        _fit(spark, data_dir).residuals(), "observed_at", "obs_id"
    )


def series_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regression per series, with goodness-of-fit metrics and an F test."""
    fits = series.fit_each_series(
        FORMULA, read_observations(spark, data_dir), "series_id"
    )
    return split_array(fits, "coefficients", COEFFICIENTS)


def series_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the coefficients of each per-series regression, using that series' degrees of freedom."""
    return series.infer_each_series(
        FORMULA, read_observations(spark, data_dir), "series_id"
    )


def estimator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-series coefficients with the pooled fit, and their empirical with their theoretical variability."""
    return series.compare_with_pooled(
        FORMULA, read_observations(spark, data_dir), "series_id"
    )


def ridge_trace_gcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge trace over increasing penalties, and select a penalty by generalised cross-validation."""
    moments = FORMULA.moments(read_observations(spark, data_dir))
    trace = create_dataframe(
        spark,
        ridge_trace(moments, RIDGE_PENALTIES) if moments.n > moments.n_terms else [],
        "step int, penalty double, coefficients array<double>, rss double, total_loss double,"
        " effective_df double, gcv double, best boolean",
    )
    return split_array(trace, "coefficients", COEFFICIENTS)


def lasso_path(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the lasso path over decreasing penalties to show the order in which predictors enter the model.

    Reports each step's `convergence`, and the largest penalty at which each predictor is selected as `entry_penalties`.
    """
    outputs = OutputFolder(spark, output_dir, "lasso_path")
    moments = FORMULA.moments(read_observations(spark, data_dir))
    path = lasso_trace(
        moments, moments.n * LASSO_PENALTIES_PER_ROW if moments.n else []
    )
    entry_penalties = [
        max(
            (
                step.penalty
                for step in path.itertuples()
                if abs(step.coefficients[index]) > NEGLIGIBLE
            ),
            default=None,
        )
        for index in range(1, len(FORMULA.terms))
    ]
    outputs.reports(
        convergence=create_dataframe(
            spark, path, "step int, penalty double, iterations int, converged boolean"
        ),
        entry_penalties=create_dataframe(
            spark,
            {"predictor": PREDICTORS, "penalty": entry_penalties},
            "predictor string, penalty double",
        ),
    )
    schema = "step int, penalty double, coefficients array<double>, rss double, total_loss double, nonzero int"
    return split_array(
        create_dataframe(spark, path, schema), "coefficients", COEFFICIENTS
    )


def cv_given_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate OLS on the predefined folds in `given_fold`, and return training and test scores.

    Writes the `scores` and a `summary` of each metric's mean and sample standard deviation over the successful folds.
    """
    return _cross_validate(
        OutputFolder(spark, output_dir, "cv_given_folds"), data_dir, "given_fold"
    )


def cv_leave_one_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `cv_given_folds` as leave-one-out cross-validation, with reading ids as fold ids, in roughly linear time."""
    return _cross_validate(
        OutputFolder(spark, output_dir, "cv_leave_one_out"), data_dir, "obs_id"
    )


def cv_model_selection(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Select among OLS and two ridge models by cross-validated RMSE on the same folds."""
    readings_with_folds = with_folds(
        FORMULA.usable(read_observations(spark, data_dir)), "obs_id", folds
    )
    summary = select_model(FORMULA, readings_with_folds, "fold", CANDIDATE_MODELS)
    schema = (
        "model string, n_folds int, rmse_mean double, rmse_std double, best boolean"
    )
    return create_dataframe(spark, summary, schema)


def select_best_subset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit every subset of the predictors, and select the best by AIC, BIC and exact leave-one-out error.

    Reports the `chosen_coefficients` of the best model under each criterion.
    """
    outputs = OutputFolder(spark, output_dir, "select_best_subset")
    subsets = compare_subsets(FORMULA, read_observations(spark, data_dir))
    rows = [
        {
            "criterion": criterion,
            "predictors": best.predictors,
            "term": term,
            "coefficient": coefficient,
        }
        for criterion in CRITERIA
        for best in subsets[subsets[f"best_{criterion}"]].itertuples()
        for term, coefficient in zip(best.terms, best.coefficients)
    ]
    outputs.note(
        "chosen_coefficients",
        rows,
        "criterion string, predictors string, term string, coefficient double",
    )
    return create_dataframe(
        spark,
        subsets,
        "predictors string, k int, n bigint, rss double, aic double, bic double, loo_mae double, loo_rmse double,"
        " best_aic boolean, best_bic boolean, best_loo boolean",
    )


def _cross_validate(outputs: OutputFolder, data_dir: str, fold: str) -> DataFrame:
    readings = read_observations(outputs.spark, data_dir)
    with releasing_tables(outputs.spark):
        scores = outputs.table(
            "scores", fold_scores(FORMULA, readings, fold, LEAST_SQUARES)
        )
    summary = aggregate(
        scores,
        ["metric"],
        n_folds="count(test_score)",
        train_mean="avg(train_score)",
        train_std="stddev_samp(train_score)",
        test_mean="avg(test_score)",
        test_std="stddev_samp(test_score)",
    )
    outputs.report("summary", summary)
    return scores


def _fit(spark: SparkSession, data_dir: str) -> Regression:
    return Regression.fit(FORMULA, read_observations(spark, data_dir))
