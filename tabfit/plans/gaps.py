"""Jobs that impute missing values in the observations. Nulls and non-finite values are treated as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import create_dataframe
from tabfit.operators.chained import impute_chained_equations
from tabfit.operators.neighbours import impute_from_neighbours
from tabfit.plans.readings import FORMULA
from tabfit.session import run_concurrently
from tabfit.sources.observations import PREDICTORS, read_observations
from tabfit.sources.outputs import OutputFolder


def impute_nearest_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Impute missing predictor values with the mean of the nearest neighbours among all complete observations."""
    observations = read_observations(spark, data_dir).select("obs_id", *PREDICTORS)
    return impute_from_neighbours(observations, PREDICTORS, neighbours)


def pool_multiple_imputations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copies: int = 5,
    rounds: int = 10,
) -> DataFrame:
    """Fit multiple imputed datasets and pool the estimates, with standard errors that reflect imputation uncertainty.

    Writes the imputed datasets to `completed`, per-column missing counts to `gaps`, and `fit_status`. If any
    regression fails, both `completed` and the result are empty.
    """
    outputs = OutputFolder(spark, output_dir, "pool_multiple_imputations")
    observations = read_observations(spark, data_dir)
    imputed = impute_chained_equations(FORMULA, observations, "obs_id", copies, rounds)
    status = {"success": bool(imputed.fits), "message": imputed.message}
    missing_counts = {"column_name": FORMULA.columns, "n_gaps": imputed.gaps}
    run_concurrently(
        spark,
        lambda: outputs.table(
            "completed",
            imputed.chain.complete(observations.filter(str(status["success"]))),
        ),
        lambda: outputs.note(
            "gaps", missing_counts, "column_name string, n_gaps bigint"
        ),
        lambda: outputs.note("fit_status", [status], "success boolean, message string"),
    )
    schema = "term string, coefficient double, within_var double, between_var double, std_error double"
    return create_dataframe(spark, imputed.pooled(), schema)
