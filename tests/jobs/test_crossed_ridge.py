"""Tests for ridge searches with multiple categorical features whose levels stay distributed, against dense refits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabfit.operators import cross_products, crossed_ridge, partitioning, row_blocks
from tabfit.operators.crossed_ridge import CrossedRidge
from tabfit.operators.packed import Target, pack
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.roles import Roles
from tests import brute_force as brute
from tests.compare import assert_same, read_parquet, to_pandas

CATEGORIES = ("shop", "tier", "item", "clerk")
SALES = {
    "table": "sales",
    "id_columns": ["id"],
    "target": "y",
    "numerics": ["x"],
    "log_target": False,
}


@pytest.fixture(autouse=True)
def two_partitions(spark):
    """Use two shuffle partitions: each step runs several Spark jobs, and task startup dominates on tiny tables."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def sales(n_rows=240):
    """Generate skewed sales data with a third of the rows in one shop.

    Some rows have missing values, and one unlabelled row has an unseen item.
    """
    rng = np.random.default_rng(0)
    codes = {
        name: rng.integers(cardinality, size=n_rows)
        for name, cardinality in zip(CATEGORIES, (12, 2, 9, 6))
    }
    codes["shop"][::3] = 5
    df = (
        pd.DataFrame(codes)
        .astype(str)
        .assign(id=np.arange(n_rows), x=rng.normal(size=n_rows))
    )
    df["y"] = (
        df["x"]
        + sum(np.cos(level_codes) for level_codes in codes.values())
        + rng.normal(size=n_rows) / 4
    )
    df.loc[:4, "y"], df.loc[0, "item"], df.loc[7:9, "x"], df.loc[9:12, "clerk"] = (
        np.nan,
        "new",
        np.nan,
        None,
    )
    return df


def test_multi_pass_fit_without_broadcast_handles_empty_training_set(
    spark, monkeypatch
):
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", 0)
    monkeypatch.setattr(crossed_ridge, "MODELS_PER_PASS", 1)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(row_blocks, "ROWS_PER_BLOCK", 1)
    rows = [
        ("a", "a", 1.0, 0),
        ("a", "b", 2.0, 0),
        ("b", "a", 4.0, 0),
        ("b", "a", 4.0, 0),
        ("b", "b", 9.0, None),
    ]
    df = spark.createDataFrame(
        rows, "shop string, item string, y double, fold int"
    ).coalesce(1)
    design = (
        Preparation(Roles("id", "y", (), ("shop", "item")), PreparationConfig())
        .fit(df)
        .design
    )
    solver = CrossedRidge.of(pack(design, df, Target("y"), keep=["fold"]), ["fold"])
    (empty_fit, full_fit), levels = solver.fit(
        [(("fold", 0), 1.0), (("fold", None), 0.5)]
    )

    expected = brute.ridge(
        np.array([[1.0, 0, 0], [1, 0, 1], [1, 1, 0], [1, 1, 0]]),
        np.array([1.0, 2, 4, 4]),
        0.5,
    )
    effects = np.stack(to_pandas(levels.frame.orderBy("position"))["effects"])
    np.testing.assert_allclose(
        [*full_fit.coefficients, *effects[:, 1]], expected, atol=1e-8
    )
    assert not empty_fit.success and not effects[:, 0].any()


def test_highest_cardinality_category_exchanges_only_block_boundary_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", 0)
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id % 200 AS shop", "id % 7 AS item", "sin(id) y", "0 fold"
    )
    design = (
        Preparation(Roles("id", "y", (), ("shop", "item")), PreparationConfig())
        .fit(df)
        .design
    )
    solver = CrossedRidge.of(pack(design, df, Target("y"), keep=["fold"]), ["fold"])
    assert solver.blocks.frame.selectExpr("sum(size(held))").first()[0] == 1 + 6
