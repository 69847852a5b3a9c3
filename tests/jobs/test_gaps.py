"""Compare chained-equation (MICE) and KNN imputation with sequential, dense reference implementations."""

import hashlib
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tabfit.operators import neighbours, partitioning
from tabfit.operators.chained import impute_chained_equations
from tabfit.operators.regression import Formula
from tabfit.plans import gaps
from tabfit.plans.readings import FORMULA
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, read_parquet


def impute_iteratively(df, columns, imputation_id, n_iterations):
    values = df[columns].fillna(df[columns].mean()).to_numpy()
    missing_mask = df[columns].isna().to_numpy()
    for iteration in range(1, n_iterations + 1):
        for col_idx, (name, missing) in enumerate(zip(columns, missing_mask.T)):
            x = brute.add_intercept(np.delete(values, col_idx, axis=1))
            y = values[:, col_idx]
            fitted = x @ brute.least_squares(x[~missing], y[~missing])
            digests = [
                hashlib.md5(
                    f"{imputation_id}:{iteration}:{name}:{obs_id}".encode()
                ).hexdigest()
                for obs_id in df["obs_id"][missing]
            ]
            noise = np.array(
                [
                    NormalDist().inv_cdf((int(digest[:8], 16) + 0.5) / 2**32)
                    for digest in digests
                ]
            )
            y[missing] = fitted[missing] + noise * np.sqrt(
                np.sum((y - fitted)[~missing] ** 2) / ((~missing).sum() - len(columns))
            )
    return values


def pooled(imputations, terms):
    fits = [
        brute.coefficient_tests(brute.add_intercept(values[:, :-1]), values[:, -1])
        for values in imputations
    ]
    estimates, std_errors = (
        np.array([fit[name] for fit in fits]) for name in ("coefficient", "std_error")
    )
    within = np.mean(std_errors**2, axis=0)
    between = estimates.var(axis=0, ddof=1)
    table = {
        "term": terms,
        "coefficient": estimates.mean(axis=0),
        "within_var": within,
        "between_var": between,
    }
    return table | {"std_error": np.sqrt(within + (1 + 1 / len(imputations)) * between)}


def test_five_imputations_and_pooled_fit_match_reference(spark, data_dir, out):
    df = brute.read(data_dir, "observations").sort_values("obs_id")
    columns = list(FORMULA.columns)
    imputations = [
        impute_iteratively(df, columns, imputation_id, 10)
        for imputation_id in range(1, 6)
    ]
    result = gaps.pool_multiple_imputations(spark, data_dir, out)
    assert_same(result, pooled(imputations, FORMULA.terms), ["term"], rtol=1e-6, atol=0)
    written = read_parquet(out, "completed").sort_values(["copy", "obs_id"])
    observed = df[columns].notna().to_numpy()
    np.testing.assert_allclose(
        written[columns], np.vstack(imputations), rtol=1e-7, atol=1e-9
    )
    assert (
        written[columns].to_numpy()[: len(df)][observed]
        == df[columns].to_numpy()[observed]
    ).all()
    assert list(written) == ["copy", *df] and read_csv(out, "gaps")[
        "n_gaps"
    ].tolist() == list((~observed).sum(0))


def test_compressing_common_missingness_patterns_preserves_fit(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(0)
    values = 100 + rng.normal(size=(900, 3)) @ rng.normal(size=(3, 3))
    df = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.25, np.nan, values), columns=list("aby")
    )
    df, formula = df.assign(obs_id=range(900)), Formula("y", ("a", "b"))
    imputed = impute_chained_equations(
        formula, spark.createDataFrame(df).coalesce(2), "obs_id", copies=2, rounds=2
    )
    expected = pooled(
        [
            impute_iteratively(df, list("aby"), imputation_id, 2)
            for imputation_id in (1, 2)
        ],
        formula.terms,
    )
    assert_same(imputed.pooled(), expected, ["term"], rtol=1e-6, atol=0)


@pytest.mark.parametrize("x5", [None, 2.0])
def test_chained_imputation_returns_no_rows_when_fit_fails(spark, tmp_path, out, x5):
    input_dir = odd_tables.write_tables(
        tmp_path, observations=odd_tables.with_columns(odd_tables.observations(), x5=x5)
    )
    assert (
        gaps.pool_multiple_imputations(spark, input_dir, out).isEmpty()
        and read_parquet(out, "completed").empty
    )
    assert "dependent" in read_csv(out, "fit_status")["message"][0]


def impute_knn(values, k):
    donors = values[np.isfinite(values).all(axis=1)]
    for row in values:
        missing = ~np.isfinite(row)
        distances = np.linalg.norm(
            ((donors - row) / np.where(donors.std(0) > 0, donors.std(0), 1))[
                :, ~missing
            ],
            axis=1,
        )
        nearest = donors[distances <= np.sort(distances)[:k][-1] + 1e-9]
        yield [
            *np.where(missing, nearest.mean(axis=0), row),
            missing.sum(),
            len(nearest) * missing.any(),
        ]


@pytest.mark.parametrize("count, k", [(900, 5), (900, 40), (6, 5)])
def test_knn_is_exact_across_cells_and_tiles_with_ties_and_duplicates(
    spark, monkeypatch, count, k
):
    monkeypatch.setattr(neighbours, "DONORS_PER_CELL", 32)
    monkeypatch.setattr(neighbours, "ROWS_PER_TILE", 20)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 2000)
    rng = np.random.default_rng(1)
    columns = list("abcd")
    values = np.c_[
        rng.standard_t(2, count),
        1e5 * rng.random(count),
        rng.integers(2, size=count),
        [7] * count,
    ]
    values[::3] = values[0]
    values = np.where(
        rng.random(values.shape) < 0.15,
        rng.choice([np.nan, np.inf], values.shape),
        values,
    )
    values[-1] = np.nan
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=columns).assign(seeker=range(count))
    ).coalesce(2)
    expected = pd.DataFrame(
        impute_knn(values, k), columns=[*columns, "n_filled", "n_neighbours"]
    )
    assert_same(
        neighbours.impute_from_neighbours(df, columns, k),
        expected.assign(seeker=range(count)),
        ["seeker"],
    )


def test_knn_imputes_zero_without_donors(spark):
    df = spark.createDataFrame([(1.5, None), (None, None)], "a double, b double")
    assert sorted(neighbours.impute_from_neighbours(df, ["a", "b"]).collect()) == [
        (0, 0, 2, 0),
        (1.5, 0, 1, 0),
    ]
