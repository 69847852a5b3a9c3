"""Test the numerical stability of regressions with extreme outliers, large offsets and many folds."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tabfit.operators import given_folds
from tabfit.plans import readings, streams
from tabfit.sources.observations import COEFFICIENTS, PREDICTORS
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, to_pandas

N = 6000


def make_readings():
    rng = np.random.default_rng(0)
    df = pd.DataFrame(rng.normal(size=(N, 6)), columns=PREDICTORS)
    df["y"] = 2 + df @ [1, -0.5, 0.8, 1, 0, 0.1] + rng.normal(size=N)
    return df.assign(
        obs_id=range(N), series_id=1, given_fold=np.arange(N, dtype="int32") % 2000
    )


def write_observations(output_dir, df):
    table = pa.table(df.reset_index(drop=True))
    table = table.append_column(
        "observed_at", pa.array([odd_tables.START] * len(df), odd_tables.TIMESTAMP)
    )
    return odd_tables.write_tables(output_dir, observations=table)


@pytest.mark.parametrize("direction", [1, -1], ids=["first", "last"])
def test_fit_with_outliers_is_independent_of_row_order(spark, tmp_path, direction):
    df = make_readings()
    df.loc[:19, ["x1", "x2"]] = 99999
    x = brute.add_intercept(df[list(PREDICTORS)])
    y = df["y"].to_numpy()
    input_dir = write_observations(tmp_path, df[::direction])
    expected = brute.coefficient_tests(x, y)[["coefficient", "std_error"]].assign(
        term=["intercept", *PREDICTORS]
    )
    assert_same(
        readings.regression_report(spark, input_dir),
        expected,
        ["term"],
        rtol=1e-5,
        all_columns=False,
    )
    min_penalty_coefs = (
        to_pandas(readings.ridge_trace_gcv(spark, input_dir))
        .set_index("step")
        .loc[0, list(COEFFICIENTS)]
    )
    assert min_penalty_coefs.tolist() == pytest.approx(
        brute.ridge(x, y, 0.01), rel=1e-5
    )
    assert readings.hat_matrix_checks(spark, input_dir).first()[
        "trace"
    ] == pytest.approx(7, rel=1e-6)


def test_streaming_fit_matches_batch_with_large_target_offset(spark, tmp_path):
    df = make_readings()
    x = brute.add_intercept(df[list(PREDICTORS)])
    y = df["y"].to_numpy()
    b = brute.ols(x, y)
    daily_fit = streams.stream_daily_regression(
        spark, write_observations(tmp_path, df.assign(y=y + 1e8))
    ).first()
    assert [
        daily_fit["b0"] - 1e8,
        *(daily_fit[name] for name in COEFFICIENTS[1:]),
    ] == pytest.approx(b, abs=1e-5)
    assert daily_fit["sigma2"] == pytest.approx(np.sum((y - x @ b) ** 2) / (N - 7))
    assert daily_fit["r2"] == pytest.approx(brute.scores(y, x @ b)["r2"])


def test_cv_handles_many_folds_with_outlier_and_predictor_varying_in_one_fold(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(given_folds, "FOLDS_PER_TILE", 300)
    df = make_readings()
    df["x4"] = np.where(df["given_fold"] == 5, df["x4"], 0.1)
    df.loc[0, "x3"] = 1e9
    x = brute.add_intercept(df[list(PREDICTORS)])
    y = df["y"].to_numpy()
    expected = []
    for fold in range(2000):
        is_test = (df["given_fold"] == fold).to_numpy()
        fitted = x @ brute.ols(x[~is_test], y[~is_test])
        train, test = brute.scores(y[~is_test], fitted[~is_test]), brute.scores(
            y[is_test], fitted[is_test]
        )
        expected += [
            {
                "fold": fold,
                "metric": metric,
                "train_score": train[metric],
                "test_score": test[metric],
            }
            for metric in train
        ]
    result = readings.cv_given_folds(spark, write_observations(tmp_path, df)).where(
        "metric != 'mse'"
    )
    assert_same(result, expected, ["fold", "metric"], rtol=1e-6, all_columns=False)
    assert result.where("test_score IS NULL").select("fold").distinct().collect() == [
        (5,)
    ]
