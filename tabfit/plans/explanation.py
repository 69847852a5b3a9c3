"""Jobs that explain a ridge model of untransformed cost, so that contributions are in currency units.

All labelled training trips are used as the SHAP background dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabfit.algebra.estimators import Ridge
from tabfit.operators.explain import Explanation
from tabfit.plans.cost_models import TrainingData
from tabfit.plans.settings import RAW_COST
from tabfit.session import run_concurrently
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.trips import ID, read_labelled, read_test

EXPLAINED_RIDGE = Ridge(100.0)
TOP_TERMS = 20


def explain_ridge_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top 20 terms by mean absolute SHAP value over the training trips.

    Writes `model_fit`, per-trip `contributions` with columns numbered by that rank, and
    `waterfalls` for the lowest, median and highest predictions.
    """
    outputs = OutputFolder(spark, output_dir, "explain_ridge_model")
    training = TrainingData.on(read_labelled(spark, data_dir), RAW_COST)
    model = training.model(EXPLAINED_RIDGE)
    moments = training.moments
    explanation = Explanation.of(model, moments, training.trips, TOP_TERMS, taught=True)
    fit_metrics = {"n_rows": moments.n, "r2": float(moments.r2(model.fit.coefficients))}
    importance = explanation.importance()

    def write_contributions() -> None:
        contributions = outputs.table("contributions", explanation.by_row(ID))
        outputs.report(
            "waterfalls", explanation.waterfalls(contributions, ID, written=True)
        )

    run_concurrently(
        spark,
        write_contributions,
        lambda: outputs.report("importance", importance),
        lambda: outputs.note("model_fit", [fit_metrics], "n_rows bigint, r2 double"),
    )
    return importance


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test prediction's SHAP values for the 20 most important terms in the test set."""
    return _explain_test_trips(spark, data_dir).by_term(ID)


def waterfall_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the lowest, median and highest test predictions into ten cumulative contributions each."""
    explanation = _explain_test_trips(spark, data_dir)
    return explanation.waterfalls(explanation.by_row(ID), ID)


def _explain_test_trips(spark: SparkSession, data_dir: str) -> Explanation:
    test = read_test(spark, data_dir)
    training = TrainingData.on(read_labelled(spark, data_dir), RAW_COST)
    return Explanation.of(
        training.model(EXPLAINED_RIDGE), training.moments, test, TOP_TERMS
    )
