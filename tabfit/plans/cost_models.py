"""Jobs that fit a trip cost model with fixed hyperparameters for diagnostics or prediction.

Models are trained on the labelled training trips, using the default preparation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Estimator, Ols
from tabfit.algebra.moments import SufficientStats
from tabfit.frames import aggregate, extend, create_dataframe, materialise, project
from tabfit.functions.aggregates import error_metrics
from tabfit.functions.sql import number
from tabfit.functions.values import level, soft_threshold
from tabfit.operators import kernel, residuals
from tabfit.operators.cross_products import cross_products, design_moments
from tabfit.operators.design import Design
from tabfit.operators.level_regression import CollectedRegression, fit_least_squares
from tabfit.operators.models import LinearModel, fit_model
from tabfit.operators.packed import Block, Target, pack
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.operators.scoring import predict_columns
from tabfit.operators.splits import (
    SplitSpec,
    assign_splits,
    fractional_split,
    sample_rows,
)
from tabfit.operators.validation import fit_each
from tabfit.plans import settings
from tabfit.plans.settings import COST_KERNEL, COST_LASSO, COST_RIDGE, LOG_COST
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.tables import read_table
from tabfit.sources.trips import COST, CSV_ID, ID, ROLES, read_labelled, read_test


@dataclass(frozen=True)
class TrainingData:
    """Labelled trips with the design, target and sufficient statistics needed to fit a linear model."""

    trips: DataFrame
    design: Design
    target: Target
    moments: SufficientStats

    @classmethod
    def on(cls, trips: DataFrame, target: Target = LOG_COST) -> TrainingData:
        design = Preparation(ROLES).fit(trips).design
        return cls(trips, design, target, design_moments(pack(design, trips, target)))

    def model(self, estimator: Estimator) -> LinearModel:
        return LinearModel(self.design, self.target, estimator.fit(self.moments))

    def per_term(self, columns: Mapping[str, object], schema: str) -> DataFrame:
        """Return one row per `term`, with its value for each of `columns`."""
        return self.design.per_term(self.trips.sparkSession, columns, schema).drop(
            "position", "kind"
        )


def fit_ridge_cost_model(trips: DataFrame) -> LinearModel:
    """Fit the default preparation and prediction model (ridge regression on log cost) on `trips`."""
    return fit_model(Preparation(ROLES).fit(trips).design, trips, LOG_COST, COST_RIDGE)


def trip_cross_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero cross-product sums of the unscaled terms and log cost, one row per pair."""
    trips = read_labelled(spark, data_dir)
    design = Preparation(ROLES, PreparationConfig(scale=False)).fit(trips).design
    target = create_dataframe(
        spark,
        [{"position": design.n_terms, "term": "target"}],
        "position int, term string",
    )
    term_names = design.term_table(spark).drop("kind").unionByName(target)
    sums = cross_products(pack(design, trips, LOG_COST))
    for index_col in ("i", "j"):
        sums = join_lookup(
            sums, term_names.toDF(index_col, f"term_{index_col}"), index_col
        )
    return sums.select("i", "j", "term_i", "term_j", "total")


def trip_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OLS coefficients and significance tests for log cost. All statistics are null if the fit fails."""
    return _least_squares(read_labelled(spark, data_dir)).coefficient_tests(spark)


def select_by_pvalue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the significant terms of the log cost model and refit on them. Writes the R2 to `refit`."""
    outputs = OutputFolder(spark, output_dir, "select_by_pvalue")
    training = TrainingData.on(read_labelled(spark, data_dir))
    selection = settings.OLS_SELECTED.candidates[0].select(training.moments)
    schema = "p_value double, kept boolean, coefficient double"
    terms = create_dataframe(spark, [], f"term string, {schema}")
    fit_metrics = []
    if selection is not None:
        p_values, selected = selection
        refit = training.moments.select(np.flatnonzero(selected)).least_squares(
            skip_zero_terms=True
        )
        coefficients = np.zeros(len(selected))
        coefficients[selected] = refit.coefficients
        terms = training.per_term(
            {"p_value": p_values, "kept": selected, "coefficient": coefficients}, schema
        )
        fit_metrics = [
            {
                "n_kept": selected.sum(),
                "r2": float(refit.r2),
                "adj_r2": float(refit.adjusted_r2),
            }
        ]
    outputs.note("refit", fit_metrics, "n_kept int, r2 double, adj_r2 double")
    return terms


def lasso_trip_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a lasso model on log cost, shrinking the coefficients of uninformative levels to zero.

    Writes `convergence`, where `largest_step` is the largest remaining soft-thresholding update to a coefficient.
    """
    outputs = OutputFolder(spark, output_dir, "lasso_trip_model")
    training = TrainingData.on(read_labelled(spark, data_dir))
    fit = training.model(COST_LASSO).fit
    moments = training.moments
    slopes = fit.coefficients[1:]
    sum_squares = moments.curvature.diagonal()
    columns = {
        "coefficient": fit.coefficients,
        "selected": fit.selected,
        "objective": COST_LASSO.objective(
            fit.coefficients, moments.rss(fit.coefficients), moments.n
        ),
        "pull": np.append(
            0, moments.pull - moments.curvature.times(slopes) + sum_squares * slopes
        ),
        "squares": np.append(0, sum_squares),
    }
    schema = "coefficient double, selected boolean, objective double, pull double, squares double"
    terms = training.per_term(columns, schema)
    coordinate_optimum = f"try_divide({soft_threshold('pull', number(moments.n * COST_LASSO.l1))}, squares)"
    step_stats = (
        aggregate(terms, largest_step=f"max(abs({coordinate_optimum} - coefficient))")
        .first()
        .asDict()
    )
    convergence_schema = (
        "iterations int, converged boolean, message string, largest_step double"
    )
    outputs.note("convergence", [vars(fit) | step_stats], convergence_schema)
    return terms.drop("pull", "squares")


def top_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the 40 largest coefficients of the OLS and ridge models. Writes `feature_importance`."""
    outputs = OutputFolder(spark, output_dir, "top_coefficients")
    trips = read_labelled(spark, data_dir)
    design = Preparation(ROLES).fit(trips).design
    fits = fit_each(pack(design, trips, LOG_COST), {"ols": Ols(), "ridge": COST_RIDGE})
    importance = fits.importance(spark, design, settings.TOP_COEFFICIENTS)
    outputs.report("feature_importance", importance)
    return importance


def ridge_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test trips with the ridge model and reconcile their IDs with the submission template.

    Writes `submission` for all test trips, the returned `checked` table, and `unmatched_ids`
    for IDs found only in the test table or only in the template.
    """
    outputs = OutputFolder(spark, output_dir, "ridge_submission")
    test = read_test(spark, data_dir)
    template_ids = project(
        read_table(spark, data_dir, "submission_template"), id=ID, listed="true"
    )
    model = fit_ridge_cost_model(read_labelled(spark, data_dir))
    predictions = project(model.predict(test, COST), ID, COST, has_trip="true")
    status = "CASE WHEN has_trip IS NULL THEN 'no_trip' WHEN listed THEN 'ok' ELSE 'not_listed' END"
    reconciled = outputs.table(
        "checked",
        project(predictions.join(template_ids, ID, "full"), ID, COST, status=status),
    )
    submission = reconciled.filter("status != 'no_trip'").select(ID, COST)
    run_concurrently(
        spark,
        lambda: outputs.submission("submission", submission, (CSV_ID, COST)),
        lambda: outputs.csv(
            "unmatched_ids", reconciled.filter("status != 'ok'").select(ID, "status")
        ),
    )
    return reconciled


def holdout_errors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge model on the dev set and compute holdout error metrics, overall and by home country."""
    dev, holdout = split_dev_holdout(read_labelled(spark, data_dir))
    predictions = fit_ridge_cost_model(dev).predict(holdout)
    stacked = project(
        predictions, "prediction", actual=LOG_COST.actual, own=level("country")
    ).selectExpr(
        "prediction",
        "actual",
        "stack(2, 'country', own, 'all', '') AS (scope, country)",
    )
    return aggregate(
        stacked,
        ["scope", "country"],
        n_rows="count(*)",
        **error_metrics("actual", "prediction"),
    )


def kernel_ridge_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test trips with an exact kernel ridge model fitted on 1200 support rows."""
    test = read_test(spark, data_dir)
    design, support = _build_design_and_support(read_labelled(spark, data_dir))
    model = kernel.fit_exact(support, LOG_COST, [COST_KERNEL])
    packed = pack(design, test, keep=[ID]).spread()
    predictions = predict_columns(packed, model.fitted, ["log_prediction"], keep=[ID])
    return extend(predictions, predicted_cost=LOG_COST.prediction("log_prediction"))


def kernel_ridge_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit kernel ridge on the full dev set using the Nystroem approximation and score the holdout trips."""
    dev, holdout = split_dev_holdout(read_labelled(spark, data_dir))
    design, support = _build_design_and_support(dev)
    landmarks = kernel.first_different(support, settings.KERNEL_LANDMARKS)
    model = kernel.fit_nystroem(
        pack(design, dev, LOG_COST).spread(), landmarks, COST_KERNEL
    )
    packed = pack(
        design, extend(holdout, log_cost=LOG_COST.response), keep=[ID, "log_cost"]
    )
    return predict_columns(
        packed.distinct(), model.fitted, ["log_prediction"], keep=[ID, "log_cost"]
    )


def leverage_and_influence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute leverage and Cook's distance for each distinct trip in the OLS log cost model.

    Writes the result to `influence`, and fails if the leverages do not sum to the number of terms.
    """
    outputs = OutputFolder(spark, output_dir, "leverage_and_influence")
    trips = read_labelled(spark, data_dir)
    fit = _least_squares(trips)
    packed = pack(
        fit.design, trips.filter(str(fit.solved.success)), LOG_COST, keep=[ID]
    )
    influence = outputs.table(
        "influence", fit.influence(packed.distinct(), [ID, "copies"])
    )
    total_leverage = aggregate(influence, total="sum(copies * leverage)").first()[
        "total"
    ]
    residuals.check_leverages(total_leverage, fit.solved, fit.design.n_terms)
    return influence


def approx_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 99 Q-Q plot points for the ridge model's residuals, for tables too large to plot every row."""
    return residuals.normal_percentiles(_ridge_residuals(spark, data_dir))


def residual_plot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend line and normal probability line for the ridge model's residual plots."""
    return residuals.fit_plot_lines(_ridge_residuals(spark, data_dir))


def split_dev_holdout(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    split_df = assign_splits(
        trips, ID, {"side": SplitSpec(fractional_split(settings.DEV_FRACTION))}
    )
    return split_df.filter("side = 0"), split_df.filter("side = 1")


def _least_squares(trips: DataFrame) -> CollectedRegression:
    design = Preparation(ROLES).fit(trips).design
    return fit_least_squares(design, pack(design, trips, LOG_COST))


def _build_design_and_support(trips: DataFrame) -> tuple[Design, Block]:
    preparation, sample = run_concurrently(
        trips.sparkSession,
        lambda: Preparation(ROLES).fit(trips),
        lambda: materialise(sample_rows(trips, ID, settings.KERNEL_SUPPORT)),
    )
    return preparation.design, kernel.support_of(preparation.design, sample, LOG_COST)


def _ridge_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_labelled(spark, data_dir)
    return fit_ridge_cost_model(trips).residuals(trips)
