"""Compare coefficient tests and leverages for an absorbed categorical feature with the dense hat matrix."""

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabfit.operators import cross_products, partitioning
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, read_parquet, to_pandas
from tests.jobs import test_cost_models


@pytest.fixture(params=["held", "absorbed"])
def either_path(request, monkeypatch):
    if request.param == "absorbed":
        monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", 0)
        monkeypatch.setattr(cross_products, "SparseMoments", None)
        monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)


def test_trip_leverages_with_absorbed_and_low_cardinality_categories(
    spark, odd_dir, monkeypatch
):
    n_indicators = len(brute.Terms(brute.labelled(odd_dir)).names) - 5
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", n_indicators - 1)
    monkeypatch.setattr(cross_products, "SparseMoments", None)
    test_cost_models.test_leverage_and_influence(spark, odd_dir)
