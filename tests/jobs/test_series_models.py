"""Test models with per-series intercepts against a dense one-hot encoded design matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabfit.algebra.estimators import Ridge
from tabfit.operators import cross_products, partitioning, table_model
from tabfit.operators.preparation import PreparationConfig
from tabfit.operators.table_model import TableModel
from tabfit.plans import series_models, streams
from tabfit.roles import Roles
from tabfit.sources.observations import PREDICTORS
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_parquet, to_pandas
from tests.jobs.test_growing_categories import build_series_design


@pytest.fixture
def in_tables(monkeypatch):
    """Force the high-cardinality code path, used when there are too many series to collect or broadcast."""
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", 0)
    monkeypatch.setattr(table_model, "MAX_INLINE_LEVELS", 0)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)


def labelled_ids(input_dir):
    return brute.read(input_dir, "observations").dropna(subset="y")["obs_id"].to_numpy()


def test_saved_model_predictions_and_contributions_match_dense_reference(
    spark, odd_dir, out, in_tables
):
    (_, x, y), ids = build_series_design(odd_dir), labelled_ids(odd_dir)
    b = brute.ridge(x, y, series_models.PENALTY)
    predicted = to_pandas(
        series_models.predict_by_series(spark, odd_dir, out)
    ).set_index("obs_id")
    np.testing.assert_allclose(predicted.loc[ids, "prediction"], x @ b)
    assert (
        predicted["prediction"].count()
        == len(brute.read(odd_dir, "observations"))
        > len(ids)
    )

    ranked = to_pandas(
        series_models.explain_series_model(
            spark, odd_dir, out, model_dir=f"{out}/model"
        )
    )
    shap_df = read_parquet(out, "contributions").pivot(
        index="obs_id", columns="feature", values="contribution"
    )
    term_contributions = (x - x.mean(axis=0)) * b
    expected = np.column_stack(
        [term_contributions[:, 1:7], term_contributions[:, 7:].sum(axis=1)]
    )
    np.testing.assert_allclose(
        shap_df.loc[ids, [*PREDICTORS, "series_id"]], expected, atol=1e-9
    )
    np.testing.assert_allclose(
        shap_df.sum(axis=1) + y.mean(), predicted["prediction"].sort_index()
    )
    importance = shap_df.abs().mean().sort_values(ascending=False)
    summary = {
        "rank": range(1, 8),
        "feature": importance.index,
        "mean_abs_shap": importance.to_numpy(),
        "base_value": y.mean(),
    }
    assert_same(ranked, summary, ["rank"], all_columns=False)


def test_loaded_model_survives_overwrite_and_handles_special_levels_nulls_and_column_collisions(
    spark, out
):
    roles = Roles("id", "y", ("x",), ("a.b",))
    schema = "x double, `a.b` string, y double"
    train = [
        (x, name, 2 * x + offset)
        for x in (1.0, 3.0)
        for name, offset in (("", 10), ("it's é", 20), (None, 60))
    ]
    df = spark.createDataFrame(train, schema).coalesce(1)
    config = PreparationConfig(log_numerics=False, scale=False)
    TableModel.fit(df, roles, Ridge(0), config).save(out)
    loaded = TableModel.load(spark, out)
    TableModel.fit(
        df, Roles("id", "y", (), ()), Ridge(0), config, log_target=True
    ).save(out)

    test_df = spark.createDataFrame(
        [(5.0, "it's é", 0.0), (None, None, 1.0), (np.inf, "new", 2.0)], schema
    ).coalesce(1)
    predicted = loaded.predict(test_df.selectExpr("*", "'mine' AS prediction"))
    assert predicted.columns == ["x", "a.b", "y", "prediction", "n_unseen"]
    expected = {"y": [0, 1, 2], "prediction": [30, 64, 14], "n_unseen": [0, 0, 1]}
    assert_same(predicted, expected, ["y"], all_columns=False)
    expected_contributions = {
        "feature": ["x", "a.b"],
        "contribution": [6, -10],
        "unseen": False,
    }
    assert_same(
        loaded.contributions(test_df.where("y = 0")),
        expected_contributions,
        ["feature"],
    )
    assert (
        loaded.base_value == pytest.approx(34)
        and loaded.predict(test_df.limit(0)).isEmpty()
    )
    baseline = np.expm1(np.log1p([y for *_, y in train]).mean())
    assert TableModel.load(spark, out).predict(
        test_df
    ).first().prediction == pytest.approx(baseline)


def test_stream_reuses_initial_model_and_scores_each_reading_once(
    spark, odd_dir, tmp_path, out, in_tables
):
    readings, (_, x, y), ids = (
        odd_tables.observations(),
        build_series_design(odd_dir),
        labelled_ids(odd_dir),
    )
    input_dir = odd_tables.write_tables(tmp_path, observations=readings)
    b = brute.ridge(x, y, series_models.PENALTY)
    streams.stream_score_readings(spark, input_dir, out)
    new_readings = odd_tables.with_columns(
        readings, obs_id=readings["obs_id"].to_numpy() + 1000, series_id=-5, y=1e6
    )
    odd_tables.add_file(input_dir, "observations", new_readings, 3)
    scored = to_pandas(streams.stream_score_readings(spark, input_dir, out)).set_index(
        "obs_id"
    )
    assert scored.index.is_unique and len(scored) == 2 * len(readings)
    np.testing.assert_allclose(scored.loc[ids], np.column_stack([x @ b, 0 * y]))
    np.testing.assert_allclose(
        scored.loc[ids + 1000], np.column_stack([x[:, :7] @ b[:7], 0 * y + 1])
    )


def test_leave_one_out_scores_match_refits_with_large_target_offset(
    spark, odd_dir, tmp_path, out, in_tables
):
    readings, (_, x, y), expected, row_stats = (
        odd_tables.observations(),
        build_series_design(odd_dir),
        [],
        [],
    )
    for penalty in (0.01, 3.0, 500.0):
        refits = [
            brute.ridge(np.delete(x, i, 0), np.delete(y, i), penalty)
            for i in range(len(y))
        ]
        loo_preds = np.vecdot(x, refits)
        hat = x @ np.linalg.solve(
            x.T @ x + penalty * np.diag(np.arange(x.shape[1]) > 0), x.T
        )
        gcv = np.mean((y - hat @ y) ** 2) / (1 - np.trace(hat) / len(y)) ** 2
        expected.append(
            {
                "penalty": penalty,
                **brute.scores(y, loo_preds),
                "effective_df": np.trace(hat),
                "gcv": gcv,
            }
        )
        row_stats.append(
            {
                "left_out_prediction": loo_preds + 1e8,
                "residual": y - hat @ y,
                "leverage": np.diag(hat),
            }
        )
    expected = pd.DataFrame(expected).assign(
        step=range(3), chosen=lambda df: brute.argmin_mask(df["mae"])
    )

    shifted = odd_tables.with_columns(readings, y=readings["y"].to_numpy() + 1e8)
    input_dir = odd_tables.write_tables(tmp_path, observations=shifted)
    result = series_models.tune_ridge_left_out(
        spark, input_dir, out, penalties=[500, 0.01, 3], metric="mae"
    )
    assert_same(result, expected, ["step"], rtol=1e-6)
    best_row_stats = row_stats[expected["mae"].argmin()] | {
        "obs_id": labelled_ids(odd_dir)
    }
    assert_same(
        read_parquet(out, "left_out"), best_row_stats, ["obs_id"], rtol=0, atol=1e-6
    )


def test_lasso_path_satisfies_kkt_conditions_at_every_step(spark, odd_dir, out):
    names, x, y = build_series_design(odd_dir)
    path = to_pandas(
        series_models.lasso_series_path(
            spark, odd_dir, out, penalties=[2, 1e6, 15], tol=1e-9
        )
    )
    coefficients = read_parquet(out, "coefficients").pivot(
        index="step", columns="term", values="coefficient"
    )
    for step, b in zip(
        path.itertuples(),
        coefficients.reindex(columns=names).fillna(0).to_numpy(),
        strict=True,
    ):
        residual, active = y - x @ b, b[1:] != 0
        neg_gradient = 2 * residual @ x[:, 1:]
        rss = residual @ residual
        np.testing.assert_allclose(
            neg_gradient[active], step.penalty * np.sign(b[1:][active]), atol=1e-4
        )
        assert (
            np.abs(neg_gradient).max() < step.penalty + 1e-4
            and abs(residual.sum()) < 1e-4
        )
        assert (step.nonzero, step.n_levels, step.converged) == (
            active.sum(),
            active[6:].sum(),
            True,
        )
        bic = len(y) * np.log(rss / len(y)) + np.log(len(y)) * (active.sum() + 1)
        assert (step.rss, step.total_loss, step.bic) == pytest.approx(
            (rss, rss + step.penalty * abs(b[1:]).sum(), bic)
        )
    assert (
        path["penalty"].tolist() == [1e6, 15, 2]
        and path["nonzero"][0] == 0 < path["n_levels"][2]
    )
    assert path["chosen"].tolist() == brute.argmin_mask(path["bic"]).tolist()


@pytest.mark.parametrize(
    "job", ["predict_by_series", "tune_ridge_left_out", "lasso_series_path"]
)
def test_rejects_all_null_target(spark, tmp_path, job):
    input_dir = odd_tables.write_tables(
        tmp_path,
        observations=odd_tables.with_columns(odd_tables.observations(), y=None),
    )
    with pytest.raises(ValueError, match="could not be fitted|with a target"):
        getattr(series_models, job)(spark, input_dir)


@pytest.mark.parametrize(
    "job", ["predict_by_series", "tune_ridge_left_out", "lasso_series_path"]
)
def test_category_levels_are_not_collected_to_driver(spark, tmp_path, monkeypatch, job):
    def spy_on(collect):
        return lambda df: row_counts.append(len(rows := collect(df))) or rows

    n_levels, row_counts = 30_001, []
    columns = [
        "id",
        f"if(id % 3 = 0, 7, id % {n_levels}) AS shop",
        "id % 5 AS x",
        "id % 5 + sin(id * id) AS y",
    ]
    spark.range(3 * n_levels).selectExpr(*columns).write.parquet(
        str(tmp_path / "sales.parquet")
    )
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(DataFrame, name, spy_on(getattr(DataFrame, name)))
    roles = {
        "table": "sales",
        "id_column": "id",
        "numerics": ["x"],
        "categories": ["shop"],
    }
    assert not getattr(series_models, job)(spark, str(tmp_path), **roles).isEmpty()
    assert max(row_counts) < n_levels / 10
