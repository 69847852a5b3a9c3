"""Test jobs that need the full cross-product matrix on a high-cardinality text column (5,000 levels)."""

import numpy as np
import pytest

from tabfit.operators import cross_products, vocabulary
from tabfit.plans import cost_models, features, streams
from tests import brute_force as brute
from tests import odd_tables
from tests.compare import assert_same, read_csv, to_pandas
from tests.jobs import (
    test_cost_models,
    test_explanation,
    test_polynomial_study,
    test_streams,
    test_tuning,
)

LEVELS = 5000


@pytest.fixture
def sparse_paths(monkeypatch):
    monkeypatch.setattr(cross_products, "MAX_DENSE_INDICATORS", 0)
    monkeypatch.setattr(vocabulary, "MAX_LOCAL_LEVELS", 5)


@pytest.mark.parametrize(
    "check",
    [
        test_tuning.test_lasso_and_elastic_net_search,
        test_tuning.test_baselines,
        test_tuning.test_raw_cost_search,
        test_cost_models.test_selection_by_p_value,
        test_explanation.test_importance_and_contributions_of_the_training_trips,
    ],
)
def test_sparse_path_with_stored_vocabulary_matches_dense_outputs(
    spark, odd_dir, out, sparse_paths, check
):
    check(spark, odd_dir, out)


@pytest.mark.parametrize(
    "check",
    [
        test_tuning.test_preparation_learned_inside_folds,
        test_cost_models.test_leverage_and_influence,
        test_explanation.test_shap_values_of_the_test_trips,
        test_polynomial_study.test_coefficients_side_by_side,
    ],
)
def test_sparse_path_with_stored_vocabulary_matches_dense_result(
    spark, odd_dir, sparse_paths, check
):
    check(spark, odd_dir)


def test_streaming_refit_supports_sparse_cross_products(spark, odd_dir, sparse_paths):
    assert_same(
        streams.stream_refit_ridge(spark, odd_dir),
        test_streams.refitted(odd_dir),
        ["term"],
    )


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    def with_free_text(trips):
        return odd_tables.with_columns(
            trips, most_impressing=[f"note {i % LEVELS}" for i in range(len(trips))]
        )

    train = with_free_text(odd_tables.trips(3 * LEVELS, 2, "trip"))
    test = with_free_text(odd_tables.make_test_trips())
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("wide"), trips_train=train, trips_test=test
    )


def test_ols_on_5000_levels_matches_dense_solution(spark, wide_dir):
    encoder, x, cost = brute.build_cost_design(brute.labelled(wide_dir))
    gram_inv = np.linalg.inv(x.T @ x)
    y = brute.to_log(cost)
    coefs = gram_inv @ (x.T @ y)
    std_errors = np.sqrt(
        np.diag(gram_inv) * np.sum((y - x @ coefs) ** 2) / (len(x) - len(coefs))
    )
    expected = {"term": encoder.names, "coefficient": coefs, "std_error": std_errors}
    assert len(coefs) > LEVELS
    assert_same(
        cost_models.trip_coefficient_tests(spark, wide_dir),
        expected,
        ["term"],
        atol=1e-6,
        all_columns=False,
    )
    target_products_df = cost_models.trip_cross_products(spark, wide_dir).where(
        "term_j = 'target' AND i BETWEEN 5 AND j - 1"
    )
    assert_same(
        target_products_df,
        {"term_i": encoder.names[5:], "total": y @ x[:, 5:]},
        ["term_i"],
        all_columns=False,
    )


def test_design_summary_reports_frequencies_for_5000_levels(spark, wide_dir):
    summary_df = features.design_summary(spark, wide_dir).where(
        "term LIKE 'most_impressing%'"
    )
    level_counts = {
        row[:2]: row[2]
        for row in summary_df.groupBy("train_mean", "test_mean").count().collect()
    }
    assert level_counts == {(1 / LEVELS, 1 / 60): 59, (1 / LEVELS, 0): LEVELS - 60}
