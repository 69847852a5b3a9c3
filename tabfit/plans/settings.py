"""Settings for the trip cost models: targets, splits, penalties and search grids."""

from __future__ import annotations

import numpy as np

from tabfit.algebra.estimators import ElasticNet, Ols, Ridge, SelectedOls
from tabfit.operators.kernel import KernelRidge
from tabfit.operators.packed import Target
from tabfit.operators.validation import Grid, elastic_net_grid, ridge_grid
from tabfit.sources.trips import COST

# Costs are right-skewed, so most models fit the log cost. Errors are always reported in currency units.
LOG_COST = Target(COST, log=True)
RAW_COST = Target(COST)

DEV_FRACTION = 0.8
VALIDATION_FRACTION = 0.2
# Model evaluation uses five folds; larger grid searches and inner cross-validation use three.
FOLDS = 5
SEARCH_FOLDS = 3

# Models with fixed hyperparameters.
COST_RIDGE = Ridge(10.0)
COST_LASSO = ElasticNet(10**-2.5, l1_ratio=1.0)
COST_KERNEL = KernelRidge(alpha=0.1, gamma=0.01)

# Hyperparameter search grids.
OLS = Grid("ols", (Ols(),))
OLS_SELECTED = Grid("ols_selected", (SelectedOls(threshold=0.05),))
RIDGE = ridge_grid("ridge", [0.1, 1, 10, 100, 1000, 10000])
LASSO = elastic_net_grid("lasso", np.logspace(-4, 0, 9), [1.0])
ELASTIC_NET = elastic_net_grid(
    "elasticnet", np.logspace(-4, 0, 7), [0.3, 0.5, 0.7, 0.9]
)
QUADRATIC = elastic_net_grid(
    "poly2_elasticnet", np.logspace(-4, -0.5, 6), [0.5, 0.7, 0.9]
)
NESTED_QUADRATIC = Grid(QUADRATIC.model, ELASTIC_NET.candidates)
KERNELS = tuple(
    KernelRidge(alpha, gamma)
    for alpha in (0.1, 1.0, 10.0)
    for gamma in (0.0001, 0.001, 0.01)
)

# Number of support rows for the exact kernel model, and for each candidate during grid search.
KERNEL_SUPPORT = 1200
KERNEL_SEARCH_SUPPORT = 750
# Number of landmark rows for the approximate kernel model, which is trained on all rows.
KERNEL_LANDMARKS = 500

TOP_COEFFICIENTS = 40
