"""Jobs that fit baseline models on the raw cost, for comparison with the log-cost models."""

from __future__ import annotations

from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Lasso, MinimumNormOls, Ridge
from tabfit.frames import aggregate, collect_to_pandas, create_dataframe, project
from tabfit.functions.aggregates import error_metrics
from tabfit.functions.sql import array, struct
from tabfit.operators.models import predict_with_each
from tabfit.operators.splits import SplitSpec, assign_splits, folds_with_remainder_last
from tabfit.operators.validation import SCORES_SCHEMA, SUMMARY_SCHEMA, Grid, mark_lowest
from tabfit.plans.cost_models import TrainingData
from tabfit.plans.settings import FOLDS, RAW_COST
from tabfit.plans.tuning import cross_validate_trips
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import COST, ID, read_labelled, read_test

BASELINES = {"ols": Ridge(penalty=0.0), "ridge": Ridge(1000.0), "lasso": Lasso(100.0)}
PENALTIES = (1, 10, 100, 1000, 10000)
PENALTY_GRID = Grid(
    "ridge", (MinimumNormOls(), *(Ridge(p, penalise_intercept=True) for p in PENALTIES))
)
TOP_COEFFICIENTS = 20


def compare_baseline_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit OLS, ridge and lasso with fixed penalties, and predict the test trips with each.

    Writes the unclipped `test_predictions` and a `summary`. Test metrics in the summary are N/A unless
    the test table has cost labels.
    """
    outputs = OutputFolder(spark, output_dir, "compare_baseline_models")
    test_df = read_test(spark, data_dir)
    training = TrainingData.on(read_labelled(spark, data_dir), RAW_COST)
    fits = {
        name: estimator.fit(training.moments) for name, estimator in BASELINES.items()
    }

    def predict(trips_df: DataFrame) -> DataFrame:
        actual_expr = RAW_COST.actual if COST in trips_df.columns else "double(NULL)"
        return project(
            predict_with_each(training.design, RAW_COST, fits, trips_df),
            ID,
            *fits,
            actual=actual_expr,
        )

    train_scores, test_scores = run_concurrently(
        spark,
        lambda: _score_baselines(predict(training.trips)),
        lambda: _score_baselines(outputs.table("test_predictions", predict(test_df))),
    )
    n, k = training.moments.n, training.design.n_terms
    adjusted_r2 = (
        1 - (1 - train_scores["r2"]) * (n - 1) / (n - k)
        if n > k
        else train_scores["r2"] * 0
    )
    comparison = train_scores.join(test_scores.add_prefix("test_")).assign(
        model=list(fits),
        adj_r2=adjusted_r2,
        coef_count=k,
        nonzero_coef=[fit.nonzero for fit in fits.values()],
    )
    outputs.report("summary", _format_summary(spark, comparison))
    return create_dataframe(
        spark,
        comparison,
        f"model string, {SCORES_SCHEMA}, adj_r2 double, coef_count int, nonzero_coef int,"
        " test_rows bigint, test_mean double",
    )


def evaluate_and_tune(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate OLS (penalty 0) and ridge, and flag the ridge penalty with the best R2.

    The ridge models also penalise the intercept. Writes `fold_scores` and `feature_importance`, which
    lists the largest coefficients of an OLS fit on all trips.
    """
    outputs = OutputFolder(spark, output_dir, "evaluate_and_tune")
    design, validation = cross_validate_trips(
        read_labelled(spark, data_dir),
        lambda trips_df: assign_splits(
            trips_df, ID, {"fold": SplitSpec(folds_with_remainder_last(FOLDS))}
        ),
        {"fold": [PENALTY_GRID]},
        target=RAW_COST,
    )
    penalties = pd.Series([0, *PENALTIES])
    scores = validation.scores.assign(
        penalty=validation.scores["candidate"].map(penalties)
    )
    ols_refit = validation.refit({replace(PENALTY_GRID, model="ols"): 0}, "fold")
    outputs.reports(
        fold_scores=create_dataframe(
            spark, scores, f"penalty int, fold int, n_rows bigint, {SCORES_SCHEMA}"
        ),
        feature_importance=ols_refit.importance(spark, design, TOP_COEFFICIENTS),
    )
    ranking = validation.ranking(PENALTY_GRID, "fold").assign(penalty=penalties)
    ranking["best"] = mark_lowest(-ranking["r2_mean"].where(penalties > 0))
    return create_dataframe(
        spark, ranking, f"penalty int, {SUMMARY_SCHEMA}, best boolean"
    )


def _score_baselines(predictions_df: DataFrame) -> pd.DataFrame:
    """Return the row count (`rows`), `mean` prediction and error metrics of each model, in `BASELINES` order."""
    structs = (
        struct(rows="count(*)", mean=f"avg({name})", **error_metrics("actual", name))
        for name in BASELINES
    )
    return collect_to_pandas(
        aggregate(predictions_df, scores=array(structs)).selectExpr("inline(scores)")
    )


def _format_summary(spark: SparkSession, comparison: pd.DataFrame) -> DataFrame:
    decimals = {
        "mae": 2,
        "rmse": 2,
        "r2": 4,
        "test_mae": 2,
        "test_rmse": 2,
        "test_r2": 4,
    }
    schema = ", ".join(
        [
            "model string, coef_count int, nonzero_coef int",
            *(f"{name} double" for name in decimals),
        ]
    )
    format_exprs = {
        name: f"if({name} IS NULL, 'N/A', format_string('%.{precision}f', {name}))"
        for name, precision in decimals.items()
    }
    return project(
        create_dataframe(spark, comparison, schema),
        "model",
        "coef_count",
        "nonzero_coef",
        **format_exprs,
    )
