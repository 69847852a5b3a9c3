"""Tests for caching and scoring in trials that fit their own preprocessing."""

import numpy as np
import pytest

from tabfit.algebra.estimators import Ridge
from tabfit.operators import trials
from tabfit.operators.numerics import NumericState
from tabfit.operators.packed import PackedRows, Target
from tabfit.operators.preparation import PreparationConfig
from tabfit.roles import Roles


def run(spark, *trial_specs):
    df = spark.range(100).selectExpr(
        "id", "double(id * id) AS x", "string(least(id, 3)) AS kind", "id + 1D AS y"
    )
    return trials.run_trials(
        df, Roles("id", "y", ("x",), ("kind",)), Target("y"), Ridge(1.0), trial_specs
    )


def test_cached_row_grows_by_one_byte_per_trial(spark, monkeypatch):
    dtypes, cached = [], PackedRows.cached
    monkeypatch.setattr(
        PackedRows,
        "cached",
        lambda packed: dtypes.extend(dict(packed.frame.dtypes).values())
        or cached(packed),
    )
    scores = run(
        spark,
        *(
            trials.Trial(PreparationConfig(), f"id % 5 != {fold}", f"id % 5 = {fold}")
            for fold in range(5)
        ),
    )
    assert sorted(dtypes) == ["bigint", "double", "double", *["tinyint"] * 5]
    assert list(scores["n_train"]) == [80] * 5 and list(scores["n_unseen"]) == [
        1,
        1,
        1,
        0,
        0,
    ]


@pytest.mark.parametrize("own, inside", [("8000", "4500"), ("3000", "3000")])
def test_codegen_method_limit_is_capped_during_encoding_and_restored(
    spark, monkeypatch, own, inside
):
    session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    cached = PackedRows.cached
    session.conf.set(key, own)
    monkeypatch.setattr(
        PackedRows,
        "cached",
        lambda packed: limits.append(session.conf.get(key)) or cached(packed),
    )
    run(session, trials.Trial(PreparationConfig(), "id > 19", "id < 20"))
    assert limits == [inside] and session.conf.get(key) == own


@pytest.mark.parametrize("log, scale", [(True, True), (True, False), (False, True)])
def test_numpy_preprocessing_matches_sql_expressions(spark, log, scale):
    values = [None, np.nan, np.inf, -np.inf, -3.0, 0.0, 7.5]
    state = NumericState("x", log, 4, 2.0, 1.0, 1.0, 0.5, 1.5)
    df = spark.createDataFrame([(value,) for value in values], "x double").selectExpr(
        state.prepared(scale)
    )
    assert state.prepare(np.array(values, float), scale) == pytest.approx(
        [value for (value,) in df.collect()], rel=1e-14
    )


def test_only_held_out_rows_are_scored(spark, monkeypatch):
    def spy_on(func):
        return lambda packed, *args, **kwargs: row_counts.append(
            packed.frame.count()
        ) or func(packed, *args, **kwargs)

    row_counts = []
    for name in ("measure_errors", "predict_columns"):
        monkeypatch.setattr(trials, name, spy_on(getattr(trials, name)))
    scores = run(
        spark,
        trials.Trial(PreparationConfig(), "id > 19", "id < 2"),
        trials.Trial(PreparationConfig(), "id > 29", "id < 20"),
    )
    assert (
        row_counts == [20, 20]
        and list(scores["n_rows"]) == [2, 20]
        and list(scores["n_unseen"]) == [2, 3]
    )
