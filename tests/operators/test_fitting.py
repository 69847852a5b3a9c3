"""Tests for the distributed aggregations used in model fitting, with size limits lowered to cover every code path."""

import numpy as np
import pandas as pd
import pytest

from tabfit.algebra.estimators import Ridge
from tabfit.frames import aggregate
from tabfit.operators import grouped, models, partitioning, validation
from tabfit.operators.cross_products import design_moments, moments_by_part
from tabfit.operators.models import fit_model
from tabfit.operators.packed import Target, pack
from tabfit.operators.preparation import Preparation
from tabfit.operators.regression import Formula, Regression, goodness_of_fit
from tabfit.operators.series import fit_each_series
from tabfit.roles import Roles
from tests import brute_force as brute
from tests.compare import assert_same

CATEGORIES = tuple(f"c{i}" for i in range(24))
ROLES = Roles("id", "y", ("a", "b"), CATEGORIES)
TARGET = Target("y")


@pytest.fixture(scope="module")
def table():
    """Return a dataset with enough categorical columns that their slots span multiple packed words."""
    rng, n = np.random.default_rng(0), 600
    columns = {name: rng.choice(list("pqrst"), n) for name in CATEGORIES}
    pdf = pd.DataFrame(
        {"id": range(n), "a": rng.random(n), "b": rng.random(n), **columns}
    )
    return pdf.assign(
        y=pdf["a"] - 2 * (pdf["c23"] == "t") + rng.normal(size=n), fold=pdf["id"] % 3
    )


@pytest.fixture
def small_batches(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "CHUNK_BYTES", 3000)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


def test_cross_products_match_dense_gram_matrix(small_batches, table):
    df = small_batches.createDataFrame(table).selectExpr(
        "*", "if(fold = 0, NULL, id % 2) AS half"
    )
    packed = pack(
        Preparation(ROLES).fit(df).design.with_products(3),
        df,
        TARGET,
        keep=["fold", "half"],
    )
    x = brute.Terms(
        table, degree=3, numerics=ROLES.numerics, categories=CATEGORIES
    ).matrix(table)
    dense = np.column_stack([x, table["y"]])
    moments = moments_by_part(packed, ["fold", "half"])
    odd_half = dense[(table["fold"] != 0) & (table["id"] % 2 == 1)]
    assert len(moments) == 5
    np.testing.assert_allclose(
        moments["half", 1].around(0).gram, odd_half.T @ odd_half, atol=1e-9
    )
    np.testing.assert_allclose(
        design_moments(packed).around(0).gram, dense.T @ dense, atol=1e-9
    )


def test_high_cardinality_ridge_matches_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr(models, "MAX_ONE_PASS_TERMS", 2000)
    rng, n = np.random.default_rng(0), 5000
    shop = rng.integers(3000, size=n)
    pdf = pd.DataFrame(
        {
            "id": range(n),
            "a": rng.random(n),
            "shop": shop.astype(str),
            "y": np.sin(shop),
        }
    )
    pdf = pdf.assign(y=pdf["y"] + pdf["a"], kind=rng.choice(list("pqr"), n))
    df = spark.createDataFrame(pdf).coalesce(2)
    design = Preparation(Roles("id", "y", ("a",), ("shop", "kind"))).fit(df).design
    model = fit_model(design, df, TARGET, Ridge(2.0))
    assert design.vocabulary.local is None and model.fit.iterations > 0

    encoder = brute.Terms(pdf, numerics=("a",), categories=("shop", "kind"))
    x = encoder.matrix(pdf)
    beta = np.linalg.solve(
        x.T @ x + np.diag([0.0] + [2.0] * (x.shape[1] - 1)), x.T @ pdf["y"]
    )
    assert_same(
        model.coefficient_table(spark),
        {"term": encoder.names, "coefficient": beta},
        ["term"],
        all_columns=False,
    )
    assert_same(model.predict(df), pdf.assign(prediction=x @ beta), ["id"])
    unpenalised = fit_model(design, df, TARGET, Ridge(0)).fit.coefficients
    np.testing.assert_allclose(
        unpenalised, np.linalg.solve(x.T @ x, x.T @ pdf["y"]), atol=1e-7
    )


def test_grid_scores_are_invariant_to_distributed_fitting_and_target_offset(
    spark, table, monkeypatch
):
    def compute_cv_scores(df):
        packed = pack(Preparation(ROLES).fit(df).design, df, TARGET, keep=["fold"])
        grids = [
            validation.Grid("few", (Ridge(1),), terms=(0, 1)),
            validation.elastic_net_grid("net", [0.1], [1]),
        ]
        return validation.cross_validate(packed, {"fold": grids}).scores

    local_scores = compute_cv_scores(spark.createDataFrame(table))
    monkeypatch.setattr(validation, "MAX_LOCAL_COEFFICIENTS", 0)
    shifted_scores = compute_cv_scores(
        spark.createDataFrame(table.assign(y=table["y"] + 1e9))
    )
    assert_same(shifted_scores, local_scores, ["model", "fold"], rtol=1e-6)


def test_groups_are_merged_across_batches_partitions_and_tree_levels(
    small_batches, table, monkeypatch
):
    monkeypatch.setattr(grouped, "MAX_FAN_IN", 2)
    table = table.assign(series=np.where(table["id"] % 3 == 0, -1, table["id"] % 20))
    fits_df = fit_each_series(
        Formula("y", ("a", "b")),
        small_batches.createDataFrame(table).repartition(5),
        "series",
    )
    assert fits_df.count() == 21
    for fit in fits_df.collect():
        group = table[table["series"] == fit.series]
        assert fit.n == len(group)
        np.testing.assert_allclose(
            fit.coefficients,
            brute.ols(brute.add_intercept(group[["a", "b"]]), group["y"]),
        )


def test_regression_handles_many_features_with_large_offset(spark):
    rng = np.random.default_rng(0)
    x = pd.DataFrame(1e4 + rng.normal(size=(200, 15))).add_prefix("x")
    pdf = x.assign(y=x @ rng.normal(size=15) + rng.normal(size=200))
    fit = Regression.fit(Formula("y", tuple(x)), spark.createDataFrame(pdf))
    expected = brute.coefficient_tests(brute.add_intercept(x), pdf["y"]).assign(
        term=["intercept", *x]
    )
    assert_same(fit.coefficient_table(), expected, ["term"], all_columns=False)
    assert aggregate(fit.rows, total=f"sum({fit.leverage()})").first()[
        "total"
    ] == pytest.approx(16)


@pytest.mark.parametrize("noise", [0, 1e-7])
def test_near_perfect_fit_computes_rss_from_residuals(spark, table, noise):
    pdf = table[["a", "b"]].assign(y=2 + 3 * table["a"] + noise * table["y"])
    x = brute.add_intercept(pdf[["a", "b"]])
    statistics = (
        Regression.fit(Formula("y", ("a", "b")), spark.createDataFrame(pdf))
        .statistics()
        .first()
    )
    rss = np.sum((pdf["y"] - x @ brute.ols(x, pdf["y"])) ** 2)
    assert statistics.rss == pytest.approx(rss if noise else 0, rel=1e-6, abs=0)
    assert (statistics.f_stat is None) == (noise == 0)


def test_goodness_of_fit_scores_precomputed_predictions_per_group(spark):
    rows = [
        ("a", y, p)
        for y, p in [(1.0, 2.0), (3.0, 2.0), (5.0, 6.0), (7.0, 6.0), (None, 9.0)]
    ] + [("b", 1.0, 2.0)]
    result = goodness_of_fit(
        spark.createDataFrame(rows, "model string, y double, p double"),
        "y",
        "p",
        1,
        ["model"],
    )
    expected = {
        "model": ["a", "b"],
        "dof": [2, -1],
        "rss": [4, 1],
        "r2": [0.8, 0],
        "adj_r2": [0.7, 0],
        "f_stat": [8, None],
        "f_pvalue": [brute.f_tail(8, 1, 2), None],
    }
    assert_same(result, expected, ["model"], all_columns=False)
