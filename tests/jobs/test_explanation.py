"""Test SHAP values against a dense reference matrix of all term contributions."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from tabfit.plans import explanation
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, read_parquet, to_pandas


@dataclass
class ExpectedExplanation:
    ids: np.ndarray
    names: np.ndarray
    coefficients: np.ndarray
    values: np.ndarray
    shap: np.ndarray
    base: float

    @classmethod
    def of(cls, data_dir, rows):
        encoder, x, cost = brute.build_cost_design(brute.labelled(data_dir))
        coef = brute.ridge(x, cost, 100)
        values = encoder.matrix(rows)
        return cls(
            rows["id"].to_numpy(),
            np.array(encoder.names),
            coef,
            values,
            coef * (values - x.mean(0)),
            (x @ coef).mean(),
        )

    @property
    def top(self):
        return np.argsort(-np.abs(self.shap).mean(axis=0), kind="stable")[:20]

    @property
    def scaled(self):
        return (self.values - self.values.min(axis=0)) / (
            np.ptp(self.values, axis=0) + 1e-9
        )

    def check_waterfalls(self, result):
        predictions = self.base + self.shap.sum(axis=1)
        top = self.top
        example_predictions = np.sort(predictions)[[0, (len(predictions) - 1) // 2, -1]]
        expected = []
        for example, prediction in zip(("low", "median", "high"), example_predictions):
            (trip_id,) = set(result[result["example"] == example]["id"])
            row = np.flatnonzero(self.ids == trip_id)[0]
            assert predictions[row] == pytest.approx(prediction)
            shap, total = self.shap[row], self.base
            largest = top[np.lexsort((top, -np.abs(shap[top])))[:10]]
            for step, term in enumerate(
                largest[np.lexsort((largest, shap[largest]))], start=1
            ):
                expected.append(
                    (
                        example,
                        step,
                        trip_id,
                        prediction,
                        self.names[term],
                        shap[term],
                        total,
                        total + shap[term],
                    )
                )
                total += shap[term]
        assert_same(
            result, pd.DataFrame(expected, columns=result.columns), ["example", "step"]
        )


def test_importance_and_contributions_of_the_training_trips(spark, data_dir, out):
    trips = brute.labelled(data_dir)
    reference = ExpectedExplanation.of(data_dir, trips)
    top = reference.top
    predictions = reference.values @ reference.coefficients
    expected = {
        "term": reference.names[top],
        "rank": range(1, 21),
        "coefficient": reference.coefficients[top],
        "mean_abs_shap": np.abs(reference.shap).mean(axis=0)[top],
        "base_value": reference.base,
    }
    assert_same(
        explanation.explain_ridge_model(spark, data_dir, out), expected, ["rank"]
    )
    contributions = {"id": reference.ids, "prediction": predictions}
    for prefix, matrix in {"shap": reference.shap, "scaled": reference.scaled}.items():
        contributions |= {
            f"{prefix}_{rank}": matrix[:, term]
            for rank, term in enumerate(top, start=1)
        }
    assert_same(read_parquet(out, "contributions"), contributions, ["id"], atol=1e-4)
    reference.check_waterfalls(read_csv(out, "waterfalls"))
    assert read_csv(out, "model_fit")["r2"][0] == pytest.approx(
        brute.scores(trips["total_cost"], predictions)["r2"]
    )


def test_shap_values_of_the_test_trips(spark, data_dir):
    reference = ExpectedExplanation.of(data_dir, brute.read(data_dir, "trips_test"))
    top = reference.top
    expected = {
        "id": np.repeat(reference.ids, len(top)),
        "term": np.tile(reference.names[top].astype(object), len(reference.ids)),
        "value": reference.values[:, top].ravel(),
        "scaled_value": reference.scaled[:, top].ravel(),
        "shap": reference.shap[:, top].ravel(),
    }
    assert_same(explanation.shap_values(spark, data_dir), expected, ["id", "term"])


def test_waterfalls_of_the_test_trips(spark, data_dir):
    result = to_pandas(explanation.waterfall_examples(spark, data_dir))
    ExpectedExplanation.of(
        data_dir, brute.read(data_dir, "trips_test")
    ).check_waterfalls(result)
