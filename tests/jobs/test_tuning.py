"""Cross-validation, tuning and the whole model suite against refitting every fold from its rows."""

from functools import cache, partial

import numpy as np
import pandas as pd
import pytest

from tabfit.algebra.estimators import Fit
from tabfit.plans import baselines, tuning
from tabfit.sources.trips import CATEGORIES
from tests import brute_force as brute
from tests.compare import assert_same, read_csv, read_parquet

PENALTIES = [0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0]
LASSO = [(alpha, 1.0) for alpha in np.logspace(-4, 0, 9)]
ELASTIC_NET = [
    (alpha, ratio) for ratio in (0.3, 0.5, 0.7, 0.9) for alpha in np.logspace(-4, 0, 7)
]
QUADRATIC = [
    (alpha, ratio) for ratio in (0.5, 0.7, 0.9) for alpha in np.logspace(-4, -0.5, 6)
]
KERNELS = [
    (alpha, gamma) for alpha in (0.1, 1.0, 10.0) for gamma in (0.0001, 0.001, 0.01)
]
SPARSE_GRIDS = {"lasso": LASSO, "elasticnet": ELASTIC_NET}


def ridges(x, y):
    return np.column_stack([brute.ridge(x, y, penalty) for penalty in PENALTIES])


def make_elastic_net_fitter(grid):
    return partial(brute.elastic_nets, grid=grid)


def parameters(grid):
    return (
        pd.DataFrame(grid, columns=["alpha", "l1_ratio"])
        .rename_axis("candidate")
        .reset_index()
    )


def ranking(x, cost, folds, fit):
    table = brute.summarise_by_candidate(
        brute.cv_cost_scores(x, cost, brute.kfold_indices(len(x), folds), fit)
    )
    return table.assign(chosen=brute.argmin_mask(table["rmse_mean"]))


def rank_kernels(x, cost):
    scores = []
    for train, test in brute.kfold_indices(len(x), 3):
        for candidate, (alpha, gamma) in enumerate(KERNELS):
            fitted = brute.predict_kernel_ridge(
                x[train[:750]], brute.to_log(cost[train[:750]]), x[test], alpha, gamma
            )
            scores.append(
                {
                    "candidate": candidate,
                    **brute.scores(cost[test], brute.to_cost(fitted)),
                }
            )
    table = brute.summarise_by_candidate(pd.DataFrame(scores))
    return table.assign(chosen=brute.argmin_mask(table["rmse_mean"]))


def test_least_squares_folds(spark, data_dir):
    _, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    expected = brute.cv_cost_scores(
        x, cost, brute.kfold_indices(len(x), 5), brute.ols
    ).drop(columns="candidate")
    assert_same(tuning.cv_ols(spark, data_dir), expected, ["fold"])


def test_selection_inside_folds(spark, data_dir):
    _, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    folds = brute.kfold_indices(len(x), 5)
    fits = [
        brute.selected_ols(x[train], brute.to_log(cost[train])) for train, _ in folds
    ]
    expected = brute.cv_cost_scores(x, cost, folds, brute.selected_ols).drop(
        columns="candidate"
    )
    expected["n_kept"] = [np.abs(np.sign(b)).sum() for b in fits]
    assert_same(tuning.cv_ols_selected(spark, data_dir), expected, ["fold"])


def test_preparation_learned_inside_folds(spark, data_dir):
    trips, expected = brute.labelled(data_dir), []
    for fold, sides in enumerate(brute.kfold_indices(len(trips), 5)):
        train, test = (trips.iloc[side] for side in sides)
        terms = brute.Terms(train)
        seen = np.all(
            [
                test[name].fillna("Unknown").isin(terms.levels(name))
                for name in CATEGORIES
            ],
            axis=0,
        )
        counts = {
            "fold": fold,
            "n_rows": len(test),
            "n_terms": len(terms.names),
            "n_unseen": (~seen).sum(),
        }
        expected.append(
            counts
            | brute.scores(test["total_cost"], brute.predict_ridge_costs(train, test))
        )
    assert_same(tuning.cv_refit_preparation(spark, data_dir), expected, ["fold"])


def test_preparation_switches(spark, data_dir):
    trips, expected = brute.labelled(data_dir), []
    variants = {
        "default": {},
        "listwise": {},
        "no_log": {"log": False},
        "no_scale": {"scale": False},
    }
    for variant, options in variants.items():
        test = trips[: len(trips) // 5]
        train = trips[len(trips) // 5 :]
        test, train = (
            (test.dropna(), train.dropna()) if variant == "listwise" else (test, train)
        )
        counts = {
            "n_train": len(train),
            "n_validation": len(test),
            "n_terms": len(brute.Terms(train).names),
        }
        scores = brute.scores(
            test["total_cost"], brute.predict_ridge_costs(train, test, **options)
        )
        expected.append({"variant": variant, **counts, **scores})
    assert_same(tuning.compare_preparations(spark, data_dir), expected, ["variant"])


def test_plugged_in_models_share_the_folds_of_the_built_in_one(spark, data_dir):
    class MeanOnly:
        def fit(self, moments, start=None):
            return Fit(moments.with_intercept(np.zeros(moments.n_terms - 1)), n_terms=1)

    trips = brute.labelled(data_dir)
    _, x, cost = brute.build_cost_design(trips)
    y, scores = brute.to_log(cost), []
    columns = ["country", "purpose", "tour_arrangement"]
    segment = trips[columns].fillna("Unknown").groupby(columns).ngroup().to_numpy()
    for train, test in brute.kfold_indices(len(x), 5):
        mean = y[train].mean()
        fitted = {
            "ridge": x[test] @ brute.ridge(x[train], y[train], 10),
            "mean": np.full(len(test), mean),
        }
        sums, counts = (
            np.bincount(segment[train], w, segment.max() + 1)
            for w in (y[train] - mean, None)
        )
        for prior in (1, 30):
            fitted[f"segment_means_{prior}"] = (
                mean + (sums / (counts + prior))[segment[test]]
            )
        scores += [
            {"model": name, **brute.scores(cost[test], brute.to_cost(z))}
            for name, z in fitted.items()
        ]
    groups = pd.DataFrame(scores).groupby("model")
    expected = pd.DataFrame(
        [{"model": name, "n_folds": 5, **brute.summary(own)} for name, own in groups]
    )
    result = tuning.cv_custom_model(spark, data_dir, estimators={"mean": MeanOnly()})
    assert_same(
        result,
        expected.assign(chosen=brute.argmin_mask(expected["rmse_mean"])),
        ["model"],
    )


def test_ridge_search(spark, data_dir, out):
    terms, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    expected = ranking(x, cost, 5, ridges).assign(step=range(6), penalty=PENALTIES)
    assert_same(tuning.tune_ridge(spark, data_dir, out), expected, ["step"])
    refit = ridges(x, brute.to_log(cost))[:, expected["chosen"].argmax()]
    assert_same(
        read_csv(out, "coefficients"),
        {"model": "ridge", "term": terms.names, "coefficient": refit},
        ["term"],
    )


def test_lasso_and_elastic_net_search(spark, data_dir, out):
    _, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    expected = pd.concat(
        parameters(grid)
        .join(
            ranking(x, cost, 3, make_elastic_net_fitter(grid))[["rmse_mean", "chosen"]]
        )
        .assign(model=model)
        for model, grid in SPARSE_GRIDS.items()
    )
    assert_same(
        tuning.tune_lasso_elasticnet(spark, data_dir, out),
        expected,
        ["model", "candidate"],
    )
    assert read_csv(out, "coefficients").groupby(
        "model"
    ).size().to_dict() == dict.fromkeys(SPARSE_GRIDS, x.shape[1])


def test_quadratic_search(spark, data_dir):
    _, x, cost = brute.build_cost_design(brute.labelled(data_dir), degree=2)
    expected = parameters(QUADRATIC).join(
        ranking(x, cost, 3, make_elastic_net_fitter(QUADRATIC))[["rmse_mean", "chosen"]]
    )
    assert_same(tuning.tune_polynomial(spark, data_dir), expected, ["candidate"])


def test_kernel_search(spark, data_dir):
    _, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    expected = rank_kernels(x, cost).join(
        pd.DataFrame(KERNELS, columns=["alpha", "gamma"])
    )
    result = tuning.tune_kernel_ridge(spark, data_dir)
    assert_same(
        result, expected.assign(candidate=range(9))[result.columns], ["candidate"]
    )


def test_nested_ridge(spark, data_dir, out):
    trips = brute.labelled(data_dir)
    _, x, cost = brute.build_cost_design(trips)
    expected = brute.nested_cv_scores(x, cost, trips["id"], ridges)
    expected["penalty"] = np.take(PENALTIES, expected.pop("candidate"))
    assert_same(tuning.nested_cv_ridge(spark, data_dir, out), expected, ["fold"])
    assert_same(
        read_csv(out, "summary"), [{"model": "ridge", **brute.summary(expected)}]
    )


def test_nested_lasso_and_elastic_net(spark, data_dir):
    trips = brute.labelled(data_dir)
    _, x, cost = brute.build_cost_design(trips)
    expected = pd.concat(
        brute.nested_cv_scores(x, cost, trips["id"], make_elastic_net_fitter(grid))
        .merge(parameters(grid))
        .assign(model=model)
        for model, grid in SPARSE_GRIDS.items()
    )
    result = tuning.nested_cv_lasso_elasticnet(spark, data_dir)
    assert_same(result, expected.drop(columns="candidate"), ["model", "fold"])


def test_nested_quadratic(spark, data_dir):
    trips = brute.labelled(data_dir)
    _, x, cost = brute.build_cost_design(trips, degree=2)
    expected = brute.nested_cv_scores(
        x, cost, trips["id"], make_elastic_net_fitter(ELASTIC_NET)
    ).merge(parameters(ELASTIC_NET))
    assert_same(
        tuning.nested_cv_polynomial(spark, data_dir),
        expected.drop(columns="candidate"),
        ["fold"],
    )


@cache
def expected_suite(data_dir):
    """The comparison table and the test predictions of all eight models."""
    dev, holdout = brute.split_dev_holdout(data_dir)
    test = brute.read(data_dir, "trips_test")
    rows = pd.concat([dev, holdout, test])
    cost = dev["total_cost"].to_numpy()
    designs = {
        degree: brute.Terms(dev, degree=degree).matrix(rows) for degree in (1, 2)
    }
    searches = {
        "ols": (1, brute.ols, None, None),
        "ols_selected": (1, brute.selected_ols, None, None),
        "ridge": (1, ridges, 5, ridges),
        "lasso": (1, make_elastic_net_fitter(LASSO), 3, make_elastic_net_fitter(LASSO)),
        "elasticnet": (
            1,
            make_elastic_net_fitter(ELASTIC_NET),
            3,
            make_elastic_net_fitter(ELASTIC_NET),
        ),
        "poly2_elasticnet": (
            2,
            make_elastic_net_fitter(QUADRATIC),
            3,
            make_elastic_net_fitter(ELASTIC_NET),
        ),
    }
    predicted, validated, sizes = {}, {}, {}
    for model, (degree, fit, folds, nested_fit) in searches.items():
        x = designs[degree][: len(dev)]
        b = fit(x, brute.to_log(cost))
        if folds:
            b = b[:, ranking(x, cost, folds, fit)["chosen"].argmax()]
            validated[model] = brute.summary(
                brute.nested_cv_scores(x, cost, dev["id"], nested_fit)
            )
        else:
            validated[model] = brute.summary(
                brute.cv_cost_scores(x, cost, brute.kfold_indices(len(x), 5), fit)
            )
        predicted[model] = brute.to_cost(designs[degree] @ b)
        nonzero = np.nan if np.isnan(b).any() else (np.abs(b[1:]) > 1e-10).sum()
        sizes[model] = {
            "feature_count": nonzero + 1 if model == "ols_selected" else len(b),
            "nonzero_coef": nonzero,
        }

    x = designs[1][: len(dev)]
    kernels = rank_kernels(x, cost)
    chosen = kernels.pop("chosen").argmax()
    fitted = brute.predict_kernel_ridge(
        x[:1200], brute.to_log(cost[:1200]), designs[1], *KERNELS[chosen]
    )
    predicted["kernel_ridge_rbf"], validated["kernel_ridge_rbf"] = (
        brute.to_cost(fitted),
        kernels.loc[chosen],
    )
    predicted["ensemble_mean"] = np.mean(list(predicted.values())[2:], axis=0)
    sizes |= {
        "kernel_ridge_rbf": {"feature_count": x.shape[1] - 1},
        "ensemble_mean": {"feature_count": 5},
    }

    on_dev, on_holdout, on_test = (
        pd.DataFrame(part, columns=list(predicted))
        for part in np.split(
            np.column_stack(list(predicted.values())),
            [len(dev), len(dev) + len(holdout)],
        )
    )
    parts = {
        "train_": {model: brute.scores(cost, on_dev[model]) for model in predicted},
        "holdout_": {
            model: brute.scores(holdout["total_cost"], on_holdout[model])
            for model in predicted
        },
        "cv_": {model: dict(summary) for model, summary in validated.items()},
        "": sizes,
    }
    comparison = pd.concat(
        [pd.DataFrame(part).T.add_prefix(prefix) for prefix, part in parts.items()],
        axis=1,
    )
    return comparison.reset_index(names="model"), on_test.assign(id=test["id"])


def test_baselines(spark, data_dir, out):
    (terms, x, cost), test = brute.build_cost_design(
        brute.labelled(data_dir)
    ), brute.read(data_dir, "trips_test")
    n, k = x.shape
    fits = {
        "ols": brute.least_squares(x, cost) * (1 if brute.can_fit(x) else np.nan),
        "ridge": brute.ridge(x, cost, 1000),
        "lasso": brute.elastic_nets(x, cost, [(100 / (2 * n), 1)])[:, 0],
    }
    predictions = pd.DataFrame(
        {model: terms.matrix(test) @ b for model, b in fits.items()}
    )
    expected = pd.DataFrame(
        [{"model": model, **brute.scores(cost, x @ b)} for model, b in fits.items()]
    )
    expected = expected.assign(
        adj_r2=1 - (1 - expected["r2"]) * (n - 1) / (n - k),
        coef_count=k,
        nonzero_coef=[np.abs(np.sign(b[1:])).sum() for b in fits.values()],
        test_rows=len(test),
        test_mean=predictions.mean().to_numpy(),
    )
    assert_same(
        baselines.compare_baseline_models(spark, data_dir, out), expected, ["model"]
    )
    written = read_parquet(out, "test_predictions")
    assert_same(
        written, predictions.assign(id=test["id"]), ["id"], atol=1, all_columns=False
    )
    assert set(read_csv(out, "summary", keep_default_na=False)["test_mae"]) == {"N/A"}


def test_raw_cost_search(spark, data_dir, out):
    terms, x, cost = brute.build_cost_design(brute.labelled(data_dir))
    fold = np.minimum(np.arange(len(x)) // (len(x) // 5), 4)
    penalties = [0, 1, 10, 100, 1000, 10000]

    def fit(rows, penalty):
        if penalty:
            return brute.ridge(x[rows], cost[rows], penalty, free=0)
        return np.linalg.lstsq(x[rows], cost[rows], rcond=1e-9)[0]

    scores = pd.DataFrame(
        {
            "candidate": penalty,
            "fold": own,
            **brute.scores(cost[test], x[test] @ fit(~test, penalty)),
        }
        for penalty in penalties
        for own, test in enumerate(fold == np.arange(5)[:, None])
    )
    expected = brute.summarise_by_candidate(scores).assign(penalty=penalties)
    expected["best"] = [False, *brute.argmin_mask(-expected["r2_mean"][1:])]
    assert_same(
        baselines.evaluate_and_tune(spark, data_dir, out), expected, ["penalty"]
    )
    by_fold = scores.rename(columns={"candidate": "penalty"})
    assert_same(
        read_csv(out, "fold_scores"), by_fold, ["penalty", "fold"], all_columns=False
    )
    importance = read_csv(out, "feature_importance")
    assert importance["abs_coefficient"].tolist() == pytest.approx(
        np.sort(np.abs(fit(fold >= 0, 0)))[::-1][:20]
    )
    assert set(importance["term"]) <= set(terms.names)
