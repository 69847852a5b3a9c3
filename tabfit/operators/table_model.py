"""A fitted linear model that stores categorical coefficients in a DataFrame to support any cardinality.

The model can be saved by one job and loaded by others. Predictions and explanations run in the JVM, in batch or
streaming: low-cardinality features use a map literal, and each of the others uses one join on the level string.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from tabfit.algebra.estimators import Estimator
from tabfit.frames import aggregate, extend, project
from tabfit.functions.sql import array, ident, number, numbers, struct, text, texts
from tabfit.functions.values import is_finite, level
from tabfit.operators.numerics import NumericState
from tabfit.operators.packed import Target, pack
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.preparation import Preparation, PreparationConfig
from tabfit.operators.validation import fit_each
from tabfit.operators.vocabulary import MAX_INLINE_LEVELS
from tabfit.roles import Roles, require_columns
from tabfit.sources.files import has_document, read_document, write_document
from tabfit.sources.scratch import stored


@dataclass(frozen=True)
class TableModel:
    """A linear model with `coefficients` for the intercept and numeric features, and a `levels` lookup table.

    `levels` holds each level's `category` index, `level` string, training row count `n_rows` and `effect`.
    """

    roles: Roles
    target: Target
    numerics: tuple[NumericState, ...]
    scale: bool
    coefficients: tuple[float, ...]
    levels: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        roles: Roles,
        estimator: Estimator,
        recipe: PreparationConfig = PreparationConfig(),
        log_target: bool = False,
    ) -> TableModel:
        """Fit the preprocessing and the model on rows with a finite target; see `validation.fit_each` for the cost.

        Raises `ValueError` with the reason if the fit fails, for example when there are no such rows.
        """
        spark = rows.sparkSession
        target = Target(roles.target, log_target)
        train_df = require_columns(rows, [roles.target]).filter(
            f"{is_finite(roles.target)} AND {recipe.keeps(rows)}"
        )
        preparation = Preparation(roles, recipe).fit(train_df)
        design = preparation.design
        refit = fit_each(pack(design, train_df, target), {"model": estimator})
        (fit,) = refit.fits.values()
        if not fit.success:
            raise ValueError(f"the model could not be fitted: {fit.message}")
        position = f"if(code > 0, {array(design.indicator_starts, 'INT')}[category] + code - 1, NULL)"
        vocabulary_df = extend(design.vocabulary.entries(spark), position=position)
        joined = vocabulary_df.join(refit.by_position(spark), "position", "left")
        levels = stored(
            project(
                joined, "category", "level", "n_rows", effect="nvl(coefficient, 0D)"
            )
        )
        dense_coefs = tuple(fit.coefficients[: len(design.monomials)].tolist())
        return cls(
            roles, target, preparation.numerics, recipe.scale, dense_coefs, levels
        )

    def save(self, folder: str) -> None:
        """Write the levels to a new, unique path, then write the settings that reference it.

        This way readers never see a mix of two models, and previously loaded models remain usable.
        """
        settings = {
            "roles": asdict(self.roles),
            "log_target": self.target.log,
            "numerics": [asdict(state) for state in self.numerics],
            "scale": self.scale,
            "coefficients": self.coefficients,
            "levels": f"levels-{uuid.uuid4().hex}",
        }
        self.levels.write.parquet(f"{folder}/{settings['levels']}")
        write_document(self.levels.sparkSession, f"{folder}/settings", settings)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` contains a complete saved model."""
        return has_document(spark, f"{folder}/settings")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TableModel:
        """Load the model most recently saved to `folder`."""
        settings = read_document(spark, f"{folder}/settings")
        roles = Roles(**settings["roles"])
        return cls(
            replace(
                roles,
                numerics=tuple(roles.numerics),
                categories=tuple(roles.categories),
            ),
            Target(roles.target, settings["log_target"]),
            tuple(NumericState(**state) for state in settings["numerics"]),
            settings["scale"],
            tuple(settings["coefficients"]),
            spark.read.parquet(f"{folder}/{settings['levels']}"),
        )

    @property
    def base_value(self) -> float:
        """Mean fitted value of the training rows. Adding a row's `contributions` gives that row's fitted value."""
        return self.coefficients[0] + sum(mean for _, mean in self._parts())

    def predict(self, rows: DataFrame) -> DataFrame:
        """Append `prediction` (in the target's units) and `n_unseen`, replacing existing columns with those names.

        No rows are dropped. Missing values are imputed, and levels not seen in training are counted in
        `n_unseen` and treated as the first (reference) level.
        """
        fitted = " + ".join(
            [number(self.coefficients[0]), *(expr for expr, _ in self._parts())]
        )
        unseen = " + ".join(f"int({condition})" for condition in self._unseen()) or "0"
        outputs = {"prediction": self.target.prediction(fitted), "n_unseen": unseen}
        return project(
            self._with_effects(rows),
            *(name for name in rows.columns if name not in outputs),
            **outputs,
        )

    def contributions(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the `keep` columns, SHAP `contribution` and `unseen` level flag for each row and `feature`.

        A categorical column counts as one feature, however many terms it has. The background is the full training set.
        """
        structs = (
            struct(
                feature=text(feature),
                contribution=f"{expr} - {number(mean)}",
                unseen=unseen,
            )
            for feature, (expr, mean), unseen in zip(
                self.roles.features, self._parts(), self._unseen()
            )
        )
        array_expr = array(
            structs, "STRUCT<feature: STRING, contribution: DOUBLE, unseen: BOOLEAN>"
        )
        return self._with_effects(rows).selectExpr(
            *map(ident, keep), f"inline({array_expr})"
        )

    def _parts(self) -> list[tuple[str, float]]:
        """Return each feature's additive term, as SQL over the output of `_with_effects`, and its training mean."""
        numerics = [
            (
                f"{number(slope)} * {state.prepared(self.scale)}",
                0.0 if self.scale else slope * state.scaler_mean,
            )
            for slope, state in zip(self.coefficients[1:], self.numerics)
        ]
        return numerics + [
            (f"nvl(_effect{stats.category}, 0D)", stats.mean)
            for stats in self._categories
        ]

    def _unseen(self) -> list[str]:
        return ["false"] * len(self.numerics) + [
            f"_effect{stats.category} IS NULL" for stats in self._categories
        ]

    def _with_effects(self, rows: DataFrame) -> DataFrame:
        """Append each categorical feature's effect, or null for an unseen level."""
        rows = require_columns(rows, self.roles.features)
        inline_exprs = {}
        for category, column in enumerate(self.roles.categories):
            name = f"_effect{category}"
            effects = self._narrow_effects.get(category)
            if effects:
                map_expr = (
                    f"map_from_arrays({texts(effects)}, {numbers(effects.values())})"
                )
                inline_exprs[name] = f"try_element_at({map_expr}, {level(column)})"
            else:
                lookup = project(
                    self.levels.filter(f"category = {category}"),
                    _level="level",
                    **{name: "effect"},
                )
                rows = join_lookup(
                    extend(rows, _level=level(column)), lookup, "_level", "left"
                ).drop("_level")
        return extend(rows, **inline_exprs)

    @cached_property
    def _categories(self) -> list[Row]:
        summary = aggregate(
            self.levels,
            ["category"],
            size="count(*)",
            mean="sum(n_rows * effect) / sum(n_rows)",
        )
        return sorted(summary.collect())

    @cached_property
    def _narrow_effects(self) -> dict[int, dict[str, float]]:
        narrow = [
            stats.category
            for stats in self._categories
            if stats.size <= MAX_INLINE_LEVELS
        ]
        effects = defaultdict(dict)
        for row in self.levels.filter(self.levels["category"].isin(narrow)).collect():
            effects[row.category][row.level] = row.effect
        return effects
