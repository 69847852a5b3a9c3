"""Artifacts fitted on the training table when a stream first starts.

They are persisted alongside the stream's output and reloaded on every restart, so results stay
consistent even if the training table changes between runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Estimator, Fit
from tabfit.operators.models import LinearModel, fit_model
from tabfit.operators.numerics import NumericRequest, NumericState, fit_numeric_states
from tabfit.operators.packed import Target
from tabfit.operators.preparation import Preparation
from tabfit.roles import Roles
from tabfit.sources.files import has_document, read_document, write_document

TrainingReader = Callable[[], DataFrame]


def load_or_fit_numeric_profile(
    spark: SparkSession,
    folder: str,
    read_training: TrainingReader,
    columns: Sequence[str],
) -> list[NumericState]:
    """Load the saved state of each numeric column, or fit and save it on the first run."""
    if has_document(spark, folder):
        return [NumericState(**state) for state in read_document(spark, folder)]
    states = fit_numeric_states(
        read_training(), [NumericRequest(column) for column in columns]
    )
    write_document(spark, folder, [asdict(state) for state in states])
    return states


def load_or_fit_preparation(
    spark: SparkSession, folder: str, read_training: TrainingReader, roles: Roles
) -> Preparation:
    """Load the saved `Preparation`, or fit and save one with default settings."""
    if Preparation.is_saved(spark, folder):
        return Preparation.load(spark, folder)
    preparation = Preparation(roles).fit(read_training())
    preparation.save(spark, folder)
    return preparation


def model(
    spark: SparkSession,
    folder: str,
    read_training: TrainingReader,
    roles: Roles,
    target: Target,
    estimator: Estimator,
) -> LinearModel:
    """Load the saved linear model, or fit and save one using the default `Preparation`."""
    read_training = cache(read_training)
    design = load_or_fit_preparation(
        spark, f"{folder}/preparation", read_training, roles
    ).design
    if has_document(spark, f"{folder}/coefficients"):
        coefficients = read_document(spark, f"{folder}/coefficients")
        return LinearModel(
            design, target, Fit(np.array(coefficients), len(coefficients))
        )
    fitted_model = fit_model(design, read_training(), target, estimator)
    if not fitted_model.fit.success:
        raise ValueError(f"the model could not be fitted: {fitted_model.fit.message}")
    write_document(
        spark, f"{folder}/coefficients", fitted_model.fit.coefficients.tolist()
    )
    return fitted_model
