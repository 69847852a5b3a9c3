"""Test the polynomial study against a brute-force reference that refits each fold."""

import numpy as np
import pandas as pd

from tabfit.plans import polynomial_study
from tabfit.sources.trips import CATEGORIES, NUMERICS
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, read_parquet

GRID = [
    (alpha, ratio)
    for ratio in (0.1, 0.3, 0.5, 0.7, 0.9, 0.95, 0.99)
    for alpha in np.logspace(-4, 1, 50)
]


def read_label_encoded(data_dir):
    trips = brute.labelled(data_dir).query("total_cost > -1")
    numerics = trips[list(NUMERICS)].fillna(trips[list(NUMERICS)].median())
    codes = [
        np.unique(trips[name].fillna("Unknown"), return_inverse=True)[1]
        for name in CATEGORIES
    ]
    features = np.column_stack([numerics, *codes])
    return brute.z_scores(features, features), np.log1p(trips["total_cost"].to_numpy())


def tuned_elastic_net(x, y):
    losses = [
        np.mean(
            (x[test] @ brute.elastic_nets(x[train], y[train], GRID) - y[test, None])
            ** 2,
            axis=0,
        )
        for train, test in brute.kfold_indices(len(y), 5)
    ]
    return brute.elastic_nets(x, y, [GRID[np.mean(losses, axis=0).argmin()]])[:, 0]


def test_polynomial_model_comparison(spark, data_dir, out):
    features, y = read_label_encoded(data_dir)
    term_sets = {"linear": features} | {
        f"poly{d}": brute.monomials(features[:, :4], d) for d in (2, 3)
    }
    expected = []
    for name, terms in term_sets.items():
        x, row = brute.add_intercept(terms), {
            "term_set": name,
            "n_features": terms.shape[1],
        }
        for prefix, fit in {
            "ols_": brute.least_squares,
            "enet_": tuned_elastic_net,
        }.items():
            fold_scores = [
                brute.scores(y[test], x[test] @ fit(x[train], y[train]))
                for train, test in brute.kfold_indices(len(y), 5)
            ]
            row |= pd.DataFrame(fold_scores).mean().add_prefix(prefix).to_dict()
        expected.append(row)
    assert_same(
        polynomial_study.compare_polynomial_models(spark, data_dir, out),
        expected,
        ["term_set"],
    )
    assert_same(read_csv(out, "comparison"), expected, ["term_set"])

    refit_coef = tuned_elastic_net(brute.add_intercept(features), y)[1:]
    coefficients = {"feature": [*NUMERICS, *CATEGORIES], "enet_coef": refit_coef}
    assert_same(
        read_csv(out, "linear_coefficients"),
        coefficients,
        ["feature"],
        all_columns=False,
    )
    assert len(read_csv(out, "dropped_features")) == (refit_coef == 0).sum()
    assert (
        read_csv(out, "tuned_models").set_index("term_set")["n_kept"]["linear"]
        == (refit_coef != 0).sum()
    )
    best_degree = 2 + (expected[2]["enet_r2"] > expected[1]["enet_r2"])
    assert read_csv(out, "best_degree")["degree"].tolist() == [best_degree]
    trends = read_csv(out, "residual_trends").set_index("model")
    assert sorted(trends.index) == [
        "enet_linear",
        f"enet_poly{best_degree}",
        "ols_linear",
    ]
    assert abs(trends["trend_slope"]["ols_linear"]) < 1e-9
    quantiles_by_model = (
        read_parquet(out, "normal_quantiles").sort_values("rank").groupby("model")
    )
    assert quantiles_by_model.size().to_dict() == dict.fromkeys(trends.index, len(y))
    assert quantiles_by_model["residual"].is_monotonic_increasing.all()
    assert quantiles_by_model["theoretical_quantile"].is_monotonic_increasing.all()


def test_coefficients_side_by_side(spark, data_dir):
    features, y = read_label_encoded(data_dir)
    x = brute.add_intercept(features)
    enet_coef = brute.elastic_nets(x, y, [(10 ** (-8 / 3), 0.5)])[1:, 0]
    rank = pd.Series(-np.abs(enet_coef)).rank(method="first").astype(int)
    expected = {
        "feature": [*NUMERICS, *CATEGORIES],
        "ols_coef": brute.least_squares(x, y)[1:],
        "enet_coef": enet_coef,
        "dropped": enet_coef == 0,
        "rank": rank,
        "top": rank <= 15,
    }
    assert_same(
        polynomial_study.coefficient_comparison(spark, data_dir), expected, ["feature"]
    )
