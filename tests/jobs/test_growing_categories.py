"""Test hyperparameter search and lasso with an absorbed categorical feature, including targets with a large offset."""

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabfit.operators import (
    cross_products,
    level_sums,
    partitioning,
    summaries,
    vocabulary,
)
from tabfit.sources.observations import PREDICTORS
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, read_parquet, to_pandas
from tests.jobs import test_tuning

LINEAR_MODELS = [
    "ols",
    "ols_selected",
    "ridge",
    "lasso",
    "elasticnet",
    "poly2_elasticnet",
]
# The generated observations have 12 indicator columns for the series and 2 for x4.
SOLVER_THRESHOLDS = {"dense": 512, "absorbed": 5, "sparse": 0}


@pytest.mark.parametrize(
    "check",
    [test_tuning.test_lasso_and_elastic_net_search, test_tuning.test_nested_ridge],
)
def test_absorbing_category_in_small_batches_matches_dense_outputs(
    spark, odd_dir, out, monkeypatch, check
):
    def spy_run(self, fits):
        fit_counts.append(len(fits))
        return original_run(self, fits)

    fit_counts = []
    original_run = level_sums.LevelSums.run
    n_indicators = len(brute.Terms(brute.labelled(odd_dir)).names) - 5
    monkeypatch.setattr(level_sums.LevelSums, "run", spy_run)
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", n_indicators - 1)
    monkeypatch.setattr(level_sums, "PASS_BYTES", 1 << 21)
    monkeypatch.setattr(level_sums, "_SUMS_PER_PIECE", 5000)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(summaries, "FAN_IN", 3)
    check(spark, odd_dir, out)
    assert fit_counts


def build_series_design(data_dir):
    df = (
        brute.read(data_dir, "observations")
        .dropna(subset="y")
        .astype({"series_id": "string"})
    )
    encoder = brute.Terms(df, log=False, numerics=PREDICTORS, categories=("series_id",))
    return encoder.names, encoder.matrix(df), df["y"].to_numpy()
