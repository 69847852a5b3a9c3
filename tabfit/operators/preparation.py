"""Feature preparation without data leakage: fit on training data, then transform any table or stream."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tabfit.errors import NotFittedError
from tabfit.frames import aggregate, project
from tabfit.functions.sql import any_of
from tabfit.functions.values import finite, is_missing
from tabfit.operators.design import Design
from tabfit.operators.numerics import (
    NumericRequest,
    NumericState,
    fit_numeric_states,
    z_score_expr,
)
from tabfit.operators.vocabulary import Vocabulary, code_column, fit_vocabularies
from tabfit.roles import Roles, require_columns
from tabfit.session import run_concurrently
from tabfit.sources.files import has_document, read_document, write_document

MISSING_METHODS = ("median", "mean", "listwise")


@dataclass(frozen=True)
class PreparationConfig:
    """Options for feature preparation.

    `missing` is `median` (impute numerics with their median and categories with 'Unknown') or
    `listwise` (drop every incomplete row). `log_numerics` transforms numerics to ln(1 + max(x, 0)),
    and `scale` then standardizes them. `mean` is a legacy alias for `median` and also imputes the median.
    """

    missing: str = "median"
    log_numerics: bool = True
    scale: bool = True

    def __post_init__(self) -> None:
        if self.missing not in MISSING_METHODS:
            raise ValueError(
                f"missing must be one of {MISSING_METHODS}, not {self.missing!r}"
            )

    def keeps(self, df: DataFrame) -> str:
        """Return the SQL predicate that selects which rows of `df` to prepare."""
        if self.missing == "listwise":
            return f"NOT {any_of(map(is_missing, df.schema))}"
        return "true"


@dataclass(frozen=True)
class Preparation:
    """Imputes, scales and encodes features. `fit` returns an immutable fitted copy."""

    roles: Roles
    recipe: PreparationConfig = PreparationConfig()
    numerics: tuple[NumericState, ...] = ()
    vocabulary: Vocabulary | None = None

    def fit(self, train_df: DataFrame) -> Preparation:
        """Fit medians, scaling parameters and category levels on `train_df`, which must have the target column."""
        return fit_preparations(
            train_df, self.roles, [(self.recipe, self.recipe.keeps(train_df))]
        )[0]

    @property
    def design(self) -> Design:
        """The one-hot design: the intercept, the prepared numerics and an indicator for each level but the first."""
        if self.vocabulary is None:
            raise NotFittedError("fit the preparation on training rows before using it")
        numeric_exprs = {
            state.feature: state.prepared(self.recipe.scale) for state in self.numerics
        }
        return Design(self.roles.features, numeric_exprs, self.vocabulary)

    @property
    def label_design(self) -> Design:
        """The label-encoded design: the intercept, the prepared numerics and one standardized code per category."""
        design, code_exprs = self.design, {}
        for category, (n, total, sum_squares) in enumerate(
            _code_power_sums(design.vocabulary)
        ):
            mean = total / max(n, 1)
            std = math.sqrt(n * sum_squares - total**2) / max(n, 1)
            code_exprs[self.roles.categories[category]] = z_score_expr(
                code_column(category), mean, std
            )
        return replace(design, numerics=design.numerics | code_exprs, indicators=False)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return sparse design matrix rows: the prepared numerics, with the active indicators listed in `ones`.

        The ID and target columns are included if present in `df`.
        """
        design, roles = self.design, self.roles
        output_exprs = {
            name: design.term_value(1 + i) for i, name in enumerate(roles.numerics)
        }
        output_exprs["ones"] = design.ones()
        if roles.target in df.columns:
            output_exprs[roles.target] = finite(roles.target)
        id_columns = [roles.id] if roles.id in df.columns else []
        return project(
            design.encode(df.filter(self.recipe.keeps(df))), *id_columns, **output_exprs
        )

    def fit_transform(self, train_df: DataFrame) -> tuple[Preparation, DataFrame]:
        """Fit on `train_df` and return the fitted preparation and the transformed DataFrame."""
        fitted = self.fit(train_df)
        return fitted, fitted.transform(train_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state under `path`. The settings are written last and act as the completion marker."""
        levels_df = self.design.vocabulary.entries(spark)
        levels_df = (
            levels_df if self.vocabulary.local is None else levels_df.coalesce(1)
        )
        levels_df.write.parquet(f"{path}/levels", mode="overwrite")
        settings = {
            "roles": asdict(self.roles),
            "recipe": asdict(self.recipe),
            "numerics": [asdict(state) for state in self.numerics],
        }
        write_document(spark, f"{path}/settings", settings)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a complete saved preparation."""
        return has_document(spark, f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        """Load a preparation written by `save`."""
        settings = read_document(spark, f"{path}/settings")
        roles = Roles(**settings["roles"])
        roles = replace(
            roles, numerics=tuple(roles.numerics), categories=tuple(roles.categories)
        )
        return cls(
            roles,
            PreparationConfig(**settings["recipe"]),
            tuple(NumericState(**state) for state in settings["numerics"]),
            Vocabulary.from_entries(
                roles.categories, spark.read.parquet(f"{path}/levels")
            ),
        )


def fit_preparations(
    df: DataFrame, roles: Roles, variants: Sequence[tuple[PreparationConfig, str]]
) -> list[Preparation]:
    """Fit one preparation per (config, predicate) pair on its matching rows, sharing passes over the data."""
    require_columns(df, [roles.target, *roles.features], "the training table")
    request_groups = [
        [
            NumericRequest(column, config.log_numerics, predicate)
            for column in roles.numerics
        ]
        for config, predicate in variants
    ]
    distinct_requests = list(
        dict.fromkeys(request for group in request_groups for request in group)
    )
    distinct_predicates = list(dict.fromkeys(predicate for _, predicate in variants))
    vocabularies, states = run_concurrently(
        df.sparkSession,
        lambda: dict(
            zip(
                distinct_predicates,
                fit_vocabularies(df, roles.categories, distinct_predicates),
            )
        ),
        lambda: dict(zip(distinct_requests, fit_numeric_states(df, distinct_requests))),
    )
    return [
        Preparation(
            roles, config, tuple(map(states.get, group)), vocabularies[predicate]
        )
        for (config, predicate), group in zip(variants, request_groups)
    ]


def _code_power_sums(vocabulary: Vocabulary) -> list[list[int]]:
    """Return the exact count, sum and sum of squares of each category's codes over the training rows."""
    if vocabulary.stored is None:
        counts_by_category = [
            list(enumerate(levels.values())) for levels in vocabulary.counts
        ]
        return [
            [sum(n * code**power for code, n in code_counts) for power in range(3)]
            for code_counts in counts_by_category
        ]
    count_expr = "CAST(n_rows AS DECIMAL(18, 0))"
    sum_exprs = {
        "n": f"sum({count_expr})",
        "total": f"sum({count_expr} * code)",
        "squares": f"sum({count_expr} * code * code)",
    }
    return [
        list(map(int, row[1:]))
        for row in sorted(
            aggregate(vocabulary.stored, ["category"], **sum_exprs).collect()
        )
    ]
