"""Jobs that tune, apply and explain a model with one term per series, for any number of series.

The defaults match the readings table and can all be overridden. Numeric features are imputed and z-scored.
Categorical features are treated as strings, with the first level of each as the reference level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Lasso, Ols, Ridge, SelectedOls
from tabfit.frames import aggregate, collect_to_pandas, create_dataframe, project
from tabfit.operators.left_out_ridge import LeaveOneOutRidge
from tabfit.operators.packed import Target, pack
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.operators.table_model import TableModel
from tabfit.operators.validation import SCORES_SCHEMA
from tabfit.operators.wide_lasso import wide_lasso_path
from tabfit.roles import Roles
from tabfit.sources.observations import PREDICTORS, RESPONSE
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.own_tables import read_own, read_own_labelled

READING_ROLES = Roles("obs_id", RESPONSE, PREDICTORS, ("series_id",))
RECIPE = PreparationConfig(log_numerics=False)
PENALTY = 30.0


def predict_by_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    table: str = "observations",
    id_column: str = READING_ROLES.id,
    target: str = READING_ROLES.target,
    numerics: Sequence[str] = READING_ROLES.numerics,
    categories: Sequence[str] = READING_ROLES.categories,
    model: str = "ridge",
    penalty: float = PENALTY,
    log_target: bool = False,
) -> DataFrame:
    """Fit and save a model with per-series offsets, and score both labelled and unlabelled rows.

    `model` is `ridge` or `lasso`, with a `penalty` on the RSS scale, or `ols` or `ols_selected`. It is saved as
    the output `model`. Pass that directory as `model_dir` to score another table without refitting. Writes the
    `predictions`, in which `n_unseen` counts a row's category levels that were not seen in training.
    """
    outputs = OutputFolder(spark, output_dir, "predict_by_series")
    if model_dir is None:
        estimators = {
            "ridge": Ridge(penalty),
            "lasso": Lasso(penalty),
            "ols": Ols(),
            "ols_selected": SelectedOls(),
        }
        if model not in estimators:
            raise ValueError(
                f"unknown model {model!r}; choose from {', '.join(estimators)}"
            )
        roles = Roles(id_column, target, tuple(numerics), tuple(categories))
        model_dir = outputs.path("model")
        labelled_df = read_own_labelled(spark, data_dir, table, roles)
        TableModel.fit(labelled_df, roles, estimators[model], RECIPE, log_target).save(
            model_dir
        )
    saved_model = TableModel.load(spark, model_dir)
    predictions = saved_model.predict(
        read_own(spark, data_dir, table, saved_model.roles)
    )
    return outputs.table(
        "predictions",
        project(predictions, saved_model.roles.id, "prediction", "n_unseen"),
    )


def explain_series_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    table: str = "observations",
) -> DataFrame:
    """Rank the features by mean absolute SHAP value, treating all series terms as one feature.

    Explains the model that `predict_by_series` saved in `model_dir`, or fits that job's default model if none is
    given. Writes each row's `contributions`, which sum to its fitted value minus the `base_value`.
    """
    outputs = OutputFolder(spark, output_dir, "explain_series_model")
    model = (
        TableModel.load(spark, model_dir)
        if model_dir
        else build_ridge_series_model(spark, data_dir, table)
    )
    df = read_own(spark, data_dir, table, model.roles)
    contributions = outputs.table(
        "contributions", model.contributions(df, [model.roles.id])
    )
    summary = aggregate(
        contributions,
        ["feature"],
        mean_abs_shap="avg(abs(contribution))",
        n_unseen="count_if(unseen)",
    )
    ranked = collect_to_pandas(summary).sort_values(
        ["mean_abs_shap", "feature"], ascending=[False, True]
    )
    schema = "rank int, feature string, mean_abs_shap double, n_unseen bigint, base_value double"
    return create_dataframe(
        spark,
        ranked.assign(rank=range(1, len(ranked) + 1), base_value=model.base_value),
        schema,
    )


def tune_ridge_left_out(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "observations",
    id_column: str = READING_ROLES.id,
    target: str = READING_ROLES.target,
    numerics: Sequence[str] = READING_ROLES.numerics,
    categories: Sequence[str] = READING_ROLES.categories,
    penalties: Sequence[float] = (1, 3, 10, 30, 100, 300, 1000),
    metric: str = "rmse",
    log_target: bool = False,
) -> DataFrame:
    """Tune the ridge penalty by exact leave-one-out cross-validation in linear time.

    Unlike k-fold cross-validation, this keeps nearly all rows of a small series in the training set. Writes each
    row's leave-one-out prediction, residual and leverage under the selected penalty as `left_out`.
    """
    outputs = OutputFolder(spark, output_dir, "tune_ridge_left_out")
    roles = Roles(id_column, target, tuple(numerics), tuple(categories))
    labelled_df = read_own_labelled(spark, data_dir, table, roles)
    design = Preparation(roles, RECIPE).fit(labelled_df).design
    with pack(
        design, labelled_df, Target(target, log_target), keep=[id_column]
    ).cached() as packed:
        fits = LeaveOneOutRidge.fit(packed, sorted(penalties))
        ranking = fits.ranking(packed, metric)
        outputs.table(
            "left_out",
            fits.only(ranking["chosen"].argmax())
            .rows(packed, [id_column])
            .drop("step"),
        )
    schema = f"step int, penalty double, {SCORES_SCHEMA}, effective_df double, gcv double, chosen boolean"
    return create_dataframe(spark, ranking, schema)


def lasso_series_path(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "observations",
    id_column: str = READING_ROLES.id,
    target: str = READING_ROLES.target,
    numerics: Sequence[str] = READING_ROLES.numerics,
    categories: Sequence[str] = READING_ROLES.categories,
    penalties: Sequence[float] = (1000, 300, 100, 50, 30, 20, 10, 3),
    max_iter: int = 1000,
    tol: float = 1e-6,
) -> DataFrame:
    """Compute the lasso path over decreasing penalties, count nonzero series offsets, and select a penalty by BIC.

    Penalties are on the RSS scale. Writes the selected `coefficients` of every step.
    """
    outputs = OutputFolder(spark, output_dir, "lasso_series_path")
    roles = Roles(id_column, target, tuple(numerics), tuple(categories))
    labelled_df = read_own_labelled(spark, data_dir, table, roles)
    design = Preparation(roles, RECIPE).fit(labelled_df).design
    steps, coefficients = wide_lasso_path(
        design, labelled_df, Target(target), penalties, max_iter, tol
    )
    outputs.table("coefficients", coefficients)
    base_schema = "step int, penalty double, nonzero bigint, n_levels bigint, rss double, total_loss double, bic double"
    return create_dataframe(
        spark, steps, f"{base_schema}, n_iter int, converged boolean, chosen boolean"
    )


def build_ridge_series_model(
    spark: SparkSession, folder: str, table: str = "observations"
) -> TableModel:
    """Fit the default model for the readings: ridge regression with per-series offsets."""
    return TableModel.fit(
        read_own_labelled(spark, folder, table, READING_ROLES),
        READING_ROLES,
        Ridge(PENALTY),
        RECIPE,
    )
