"""Cross-validation and tuning jobs for the log cost models. Errors are measured on the original cost scale.

Unless a job says otherwise, preprocessing is fitted once on all labelled trips.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Estimator
from tabfit.frames import cached, extend, create_dataframe
from tabfit.operators import kernel, trials
from tabfit.operators.design import Design
from tabfit.operators.interactions import NO_CROSS, screen_crosses
from tabfit.operators.packed import Target, pack
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.operators.splits import (
    SplitSpec,
    balanced_folds,
    assign_splits,
    fractional_split,
    inner_fold_columns,
    with_folds,
    with_inner_folds,
)
from tabfit.operators.validation import (
    SCORES_SCHEMA,
    SUMMARY_SCHEMA,
    Grid,
    Validation,
    cross_validate,
    mark_lowest,
    summarise_folds,
)
from tabfit.plans import settings
from tabfit.plans.settings import COST_RIDGE, FOLDS, LOG_COST, SEARCH_FOLDS
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import FEATURES, ID, ROLES, read_labelled

PREPARATION_VARIANTS = {
    "default": PreparationConfig(),
    "listwise": PreparationConfig(missing="listwise"),
    "no_log": PreparationConfig(log_numerics=False),
    "no_scale": PreparationConfig(scale=False),
}
SEGMENT_LEARNERS = {
    f"segment_means_{prior}": trials.SegmentMeans(
        ("country", "purpose", "tour_arrangement"), LOG_COST, prior
    )
    for prior in (1, 30)
}

_ELASTIC_NET_PARAMS_SCHEMA = "alpha double, l1_ratio double"


def cross_validate_trips(
    trips: DataFrame,
    assign_folds: Callable[[DataFrame], DataFrame],
    grids: Mapping[str, Sequence[Grid]],
    degree: int = 1,
    target: Target = LOG_COST,
) -> tuple[Design, Validation]:
    """Fit preprocessing and assign folds concurrently, then cross-validate `grids`, keyed by fold column."""
    preparation, folds_df = run_concurrently(
        trips.sparkSession,
        lambda: Preparation(ROLES).fit(trips),
        lambda: assign_folds(trips),
    )
    design = preparation.design.with_products(degree)
    with pack(design, folds_df, target, keep=list(grids)).cached() as packed:
        return design, cross_validate(packed, grids)


def cv_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate OLS with 5-fold cross-validation. A fold whose fit fails has null scores."""
    _, validation = _run_kfold_cv(spark, data_dir, FOLDS, [settings.OLS])
    return create_dataframe(
        spark, validation.scores, f"fold int, n_rows bigint, {SCORES_SCHEMA}"
    )


def cv_ols_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate significance-based term selection with 5-fold CV, selecting within each fold to avoid leakage."""
    _, validation = _run_kfold_cv(spark, data_dir, FOLDS, [settings.OLS_SELECTED])
    scores = validation.scores.rename(columns={"n_terms": "n_kept"})
    return create_dataframe(
        spark, scores, f"fold int, n_rows bigint, n_kept int, {SCORES_SCHEMA}"
    )


def cv_refit_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ridge model with 5-fold CV, refitting medians, scales and category levels per fold."""
    folds_df = with_folds(read_labelled(spark, data_dir), ID, FOLDS)
    fold_trials = [
        trials.Trial(PreparationConfig(), f"fold != {fold}", f"fold = {fold}")
        for fold in range(FOLDS)
    ]
    scores = trials.run_trials(folds_df, ROLES, LOG_COST, COST_RIDGE, fold_trials)
    return create_dataframe(
        spark,
        scores.assign(fold=range(FOLDS)),
        f"fold int, n_rows bigint, n_terms int, n_unseen bigint, {SCORES_SCHEMA}",
    )


def compare_preparations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare preprocessing variants by the ridge model's errors on a 20% validation split."""
    trips = read_labelled(spark, data_dir)
    split_df = assign_splits(
        trips, ID, {"side": SplitSpec(fractional_split(settings.VALIDATION_FRACTION))}
    )
    split_df = extend(
        split_df, complete=PreparationConfig(missing="listwise").keeps(trips)
    )
    variants = []
    for config in PREPARATION_VARIANTS.values():
        row_filter = "complete" if config.missing == "listwise" else "true"
        variants.append(
            trials.Trial(
                config, f"side = 1 AND {row_filter}", f"side = 0 AND {row_filter}"
            )
        )
    scores = trials.run_trials(split_df, ROLES, LOG_COST, COST_RIDGE, variants)
    return create_dataframe(
        spark,
        scores.assign(
            variant=list(PREPARATION_VARIANTS), n_validation=scores["n_rows"]
        ),
        f"variant string, n_train bigint, n_validation bigint, n_terms int, {SCORES_SCHEMA}",
    )


def cv_custom_model(
    spark: SparkSession,
    data_dir: str,
    learners: Mapping[str, trials.Learner] | None = None,
    estimators: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Compare custom models with the built-in ridge model, using the same five folds and metrics.

    `learners` are fitted on each fold's training DataFrame, and `estimators` on the moments of the
    default design. Pass one entry per parameter value to run a grid search. The default learners are
    segment means with two smoothing strengths. `chosen` marks the lowest mean RMSE.
    """
    learners = SEGMENT_LEARNERS if learners is None else learners
    grids = [
        Grid(name, (estimator,))
        for name, estimator in {"ridge": COST_RIDGE, **(estimators or {})}.items()
    ]
    trips = read_labelled(spark, data_dir)
    with cached(with_folds(trips, ID, FOLDS)) as folds_df:
        (_, validation), learner_scores = run_concurrently(
            spark,
            lambda: cross_validate_trips(trips, lambda _: folds_df, {"fold": grids}),
            lambda: trials.cross_validate_learners(folds_df, FOLDS, learners, LOG_COST),
        )
    summary = summarise_folds(pd.concat([validation.scores, learner_scores]), "model")
    summary = summary.assign(n_folds=FOLDS, chosen=mark_lowest(summary["rmse_mean"]))
    return create_dataframe(
        spark, summary, f"model string, n_folds int, {SUMMARY_SCHEMA}, chosen boolean"
    )


def tune_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the ridge penalty with 5-fold CV, refit on all trips and write the `coefficients`."""
    ranking = _tune(
        OutputFolder(spark, output_dir, "tune_ridge"), data_dir, FOLDS, [settings.RIDGE]
    )
    ranking = ranking.rename(columns={"candidate": "step"})
    return create_dataframe(
        spark, ranking, f"step int, penalty double, {SUMMARY_SCHEMA}, chosen boolean"
    )


def tune_lasso_elasticnet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune lasso and elastic net with 3-fold CV, refit both and write their `coefficients`."""
    outputs = OutputFolder(spark, output_dir, "tune_lasso_elasticnet")
    ranking = _tune(
        outputs, data_dir, SEARCH_FOLDS, [settings.LASSO, settings.ELASTIC_NET]
    )
    schema = f"model string, candidate int, {_ELASTIC_NET_PARAMS_SCHEMA}, rmse_mean double, chosen boolean"
    return create_dataframe(spark, ranking, schema)


def tune_polynomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the quadratic elastic net with 3-fold CV, refit it and write the `coefficients`."""
    outputs = OutputFolder(spark, output_dir, "tune_polynomial")
    ranking = _tune(outputs, data_dir, SEARCH_FOLDS, [settings.QUADRATIC], degree=2)
    schema = (
        f"candidate int, {_ELASTIC_NET_PARAMS_SCHEMA}, rmse_mean double, chosen boolean"
    )
    return create_dataframe(spark, ranking, schema)


def tune_kernel_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune kernel ridge with 3-fold CV, fitting on 750 training rows and scoring the entire held-out fold."""
    trips = read_labelled(spark, data_dir)
    n_support = settings.KERNEL_SEARCH_SUPPORT
    splits = {
        "fold": SplitSpec(balanced_folds(SEARCH_FOLDS)),
        "head": SplitSpec(balanced_folds(SEARCH_FOLDS), limit=n_support),
    }
    preparation, folds_df = run_concurrently(
        spark,
        lambda: Preparation(ROLES).fit(trips),
        lambda: assign_splits(trips, ID, splits),
    )
    marked_df = kernel.mark_leading(folds_df, ID, "head")
    with pack(
        preparation.design, marked_df, LOG_COST, ["fold", kernel.LEAD_ORDER]
    ).spread().cached() as packed:
        support_rows = kernel.leading_rows(packed, "fold")
        ranking = kernel.tune_kernel(
            packed, "fold", support_rows, settings.KERNELS, n_support
        )
    return create_dataframe(
        spark,
        ranking,
        "candidate int, alpha double, gamma double, mae_mean double, rmse_mean double, r2_mean double,"
        " chosen boolean",
    )


def nested_cv_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate ridge with nested CV, tuning the penalty per outer fold to avoid selection bias. Writes a `summary`."""
    fold_scores = _run_nested_cv(
        OutputFolder(spark, output_dir, "nested_cv_ridge"), data_dir, [settings.RIDGE]
    )
    schema = (
        f"fold int, n_rows bigint, penalty double, inner_rmse double, {SCORES_SCHEMA}"
    )
    return create_dataframe(spark, fold_scores, schema)


def nested_cv_lasso_elasticnet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate lasso and elastic net with nested CV, tuning per outer fold. Writes a `summary`."""
    outputs = OutputFolder(spark, output_dir, "nested_cv_lasso_elasticnet")
    return create_dataframe(
        spark,
        _run_nested_cv(outputs, data_dir, [settings.LASSO, settings.ELASTIC_NET]),
        f"model string, fold int, n_rows bigint, inner_rmse double, {_ELASTIC_NET_PARAMS_SCHEMA}, {SCORES_SCHEMA}",
    )


def nested_cv_polynomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the quadratic elastic net with nested CV, tuning per outer fold. Writes a `summary`."""
    outputs = OutputFolder(spark, output_dir, "nested_cv_polynomial")
    return create_dataframe(
        spark,
        _run_nested_cv(outputs, data_dir, [settings.NESTED_QUADRATIC], degree=2),
        f"fold int, n_rows bigint, inner_rmse double, {_ELASTIC_NET_PARAMS_SCHEMA}, {SCORES_SCHEMA}",
    )


def screen_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by: str = "tour_arrangement",
) -> DataFrame:
    """Rank each feature's interaction with the categorical column `by`, using the ridge model's 5-fold RMSE.

    `helps` marks interactions that outrank the `none` baseline. Refits the best candidate on all trips
    and writes its `coefficients`.
    """
    outputs = OutputFolder(spark, output_dir, "screen_interactions")
    trips = read_labelled(spark, data_dir)
    design, folds_df = run_concurrently(
        spark,
        lambda: Preparation(ROLES).fit(trips).design,
        lambda: with_folds(trips, ID, FOLDS),
    )
    with pack(design, folds_df, LOG_COST, keep=["fold"]).cached() as packed:
        screening = screen_crosses(design, packed, by, "fold", COST_RIDGE)
    features = [name for name in (NO_CROSS, *FEATURES) if name != by]
    summary = (
        summarise_folds(screening.scores, "feature")
        .set_index("feature", drop=False)
        .loc[features]
    )
    # Round off floating-point noise so that redundant interactions tie.
    summary["rmse_mean"] = [float(f"{rmse:.12g}") for rmse in summary["rmse_mean"]]
    rank = summary["rmse_mean"].rank(method="first")
    n_terms = [screening.crosses[name].n_terms for name in features]
    outputs.csv("coefficients", screening.refit(spark, rank.idxmin()))
    ranked = summary.assign(n_terms=n_terms, rank=rank, helps=rank < rank[NO_CROSS])
    return create_dataframe(
        spark,
        ranked,
        f"feature string, n_terms int, {SUMMARY_SCHEMA}, rank int, helps boolean",
    )


def _run_kfold_cv(
    spark: SparkSession,
    data_dir: str,
    folds: int,
    grids: Sequence[Grid],
    degree: int = 1,
) -> tuple[Design, Validation]:
    trips = read_labelled(spark, data_dir)
    return cross_validate_trips(
        trips, lambda df: with_folds(df, ID, folds), {"fold": grids}, degree
    )


def _tune(
    outputs: OutputFolder,
    data_dir: str,
    folds: int,
    grids: Sequence[Grid],
    degree: int = 1,
) -> pd.DataFrame:
    design, validation = _run_kfold_cv(outputs.spark, data_dir, folds, grids, degree)
    rankings = {
        grid: validation.ranking(grid, "fold").assign(model=grid.model)
        for grid in grids
    }
    refits = validation.refit(
        {grid: ranking["chosen"].argmax() for grid, ranking in rankings.items()}, "fold"
    )
    outputs.csv("coefficients", refits.coefficients(outputs.spark, design))
    return pd.concat(rankings.values())


def _run_nested_cv(
    outputs: OutputFolder, data_dir: str, grids: Sequence[Grid], degree: int = 1
) -> pd.DataFrame:
    inner_columns = inner_fold_columns(FOLDS)
    _, validation = cross_validate_trips(
        read_labelled(outputs.spark, data_dir),
        lambda trips: with_inner_folds(
            with_folds(trips, ID, FOLDS), ID, FOLDS, SEARCH_FOLDS
        ),
        dict.fromkeys(["fold", *inner_columns], grids),
        degree,
    )
    fold_scores = pd.concat(
        validation.nested(grid, "fold", inner_columns) for grid in grids
    )
    outputs.note(
        "summary",
        summarise_folds(fold_scores, "model"),
        f"model string, {SUMMARY_SCHEMA}",
    )
    return fold_scores
