"""Schema and reader for the numeric observations used by regressions and their diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.roles import require_columns
from tabfit.sources.tables import read_table

PREDICTORS = ("x1", "x2", "x3", "x4", "x5", "x6")
RESPONSE = "y"
# Intercept and slope columns for wide-format results, with one row per fit.
COEFFICIENTS = tuple(f"b{i}" for i in range(len(PREDICTORS) + 1))

TYPES = {
    "obs_id": "bigint",
    "series_id": "bigint",
    "observed_at": "timestamp",
    "given_fold": "int",
    **dict.fromkeys((*PREDICTORS, RESPONSE), "double"),
}
SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in TYPES.items())


def read_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read all observations. Raises `SchemaError` if the response or a predictor column is missing."""
    observations = read_table(spark, folder, "observations", TYPES)
    return require_columns(observations, [*PREDICTORS, RESPONSE], "observations")
