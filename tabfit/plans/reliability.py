"""Reliability jobs for the ridge cost model: outlier sensitivity, prediction intervals and feature importance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import aggregate, extend, create_dataframe, project
from tabfit.functions.sql import number
from tabfit.operators.cross_products import design_moments
from tabfit.operators.packed import pack
from tabfit.operators.permutation import compute_permutation_importance
from tabfit.operators.preparation import Preparation
from tabfit.operators.residuals import make_leverage_predictor
from tabfit.operators.robust import fit_huber, estimate_huber_threshold
from tabfit.operators.scoring import (
    LinearPredictor,
    measure_errors,
    predict_columns,
    with_residuals,
)
from tabfit.operators.splits import SEED
from tabfit.operators.validation import SCORES_SCHEMA
from tabfit.plans.cost_models import split_dev_holdout, fit_ridge_cost_model
from tabfit.plans.settings import COST_RIDGE, LOG_COST
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import FEATURES, ID, ROLES, read_labelled, read_test

# The half-width of a 95% normal interval, in standard deviations.
INTERVAL_Z_SCORE = 1.959964


def compare_robust_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare ridge and Huber regression coefficients to measure their sensitivity to outliers.

    Reports both fits' errors in currency units as `scores`, and the Huber solver's `convergence`.
    """
    outputs = OutputFolder(spark, output_dir, "compare_robust_fit")
    trips = read_labelled(spark, data_dir)
    design = Preparation(ROLES).fit(trips).design
    with pack(
        design, extend(trips, whole="0"), LOG_COST, keep=["whole"]
    ).cached() as packed:
        ridge = COST_RIDGE.fit(design_moments(packed))
        huber = fit_huber(
            packed, ridge, estimate_huber_threshold(packed, ridge), COST_RIDGE.penalty
        )
        predictor = LinearPredictor(
            np.stack([ridge.coefficients, huber.fit.coefficients]), LOG_COST
        )
        scores = measure_errors(packed, {("whole", 0): predictor}).assign(
            model=["ridge", "huber"]
        )
    outputs.reports(
        scores=create_dataframe(
            spark, scores, f"model string, n_rows bigint, {SCORES_SCHEMA}"
        ),
        convergence=create_dataframe(
            spark,
            [vars(huber.fit)],
            "iterations int, converged boolean, message string",
        ),
    )
    columns = {
        "ridge_coefficient": ridge.coefficients,
        "huber_coefficient": huber.fit.coefficients,
        "threshold": huber.threshold,
        "objective": huber.objective,
        "n_outliers": huber.n_outliers,
    }
    schema = "ridge_coefficient double, huber_coefficient double, threshold double, objective double, n_outliers bigint"
    return design.per_term(spark, columns, schema).drop("position", "kind")


def predict_cost_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the median cost, expected cost and a 95% prediction interval for each test trip.

    The ridge penalty acts as a normal prior. The expected cost corrects for log retransformation bias using Duan's
    smearing factor, the mean of the exponentiated training residuals.
    """
    trips = read_labelled(spark, data_dir)
    test = read_test(spark, data_dir)
    design = Preparation(ROLES).fit(trips).design
    with pack(design, trips, LOG_COST).cached() as packed:
        posterior = (
            design_moments(packed)
            .penalised(COST_RIDGE.penalty)
            .least_squares(dependence=0)
        )
        residuals = with_residuals(packed, posterior.coefficients)
        mse, log_smearing = aggregate(
            residuals, noise="avg(pow(residual, 2))", shift="ln(avg(exp(residual)))"
        ).first()
    scored = predict_columns(
        pack(design, test, keep=[ID]),
        make_leverage_predictor(posterior),
        ["z", "leverage"],
        [ID],
    )
    return project(
        extend(scored, log_std=f"sqrt({number(mse)} * (1 + leverage))"),
        ID,
        median_cost=LOG_COST.prediction("z"),
        expected_cost=LOG_COST.prediction(f"z + {number(log_smearing)}"),
        lower_cost=LOG_COST.prediction(f"z - {number(INTERVAL_Z_SCORE)} * log_std"),
        upper_cost=LOG_COST.prediction(f"z + {number(INTERVAL_Z_SCORE)} * log_std"),
        log_std="log_std",
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, shuffles: int = 5
) -> DataFrame:
    """Rank the features by the increase in holdout mean absolute error when each one is permuted."""
    dev, holdout = split_dev_holdout(read_labelled(spark, data_dir))
    scores = compute_permutation_importance(
        fit_ridge_cost_model(dev), holdout, ID, range(SEED + 1, SEED + 1 + shuffles)
    )
    scores = scores.set_index("feature").loc[list(FEATURES)].reset_index()
    return create_dataframe(
        spark,
        scores.assign(rank=scores["importance"].rank(method="first", ascending=False)),
        "feature string, rank int, importance double, importance_std double, baseline_mae double",
    )
