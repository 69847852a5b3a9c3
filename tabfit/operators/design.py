"""Design matrix specification: the ordered terms of a linear model, as SQL expressions.

Terms are ordered as intercept, numeric features, products of numeric features, indicators. Indicators are
never materialized as one-hot columns: each row holds one code per category instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabfit.errors import SchemaError
from tabfit.frames import extend, create_dataframe, project
from tabfit.functions.sql import array, number, numbers, texts
from tabfit.operators.partitioning import join_lookup
from tabfit.operators.vocabulary import Vocabulary, code_column
from tabfit.roles import require_columns

INTERCEPT = "intercept"
MAX_INLINE_EFFECTS = 2048
EMPTY_VOCABULARY = Vocabulary((), (), ())


@dataclass(frozen=True)
class Design:
    """The terms of a linear model.

    `numerics` maps term names to expressions over `inputs` and the vocabulary's codes.
    `products` lists the factors of each product term by their index in `numerics`. With
    `drop_first`, each category's first level is its baseline and has no indicator.
    """

    inputs: tuple[str, ...]
    numerics: dict[str, str]
    vocabulary: Vocabulary = EMPTY_VOCABULARY
    products: tuple[tuple[int, ...], ...] = ()
    indicators: bool = True
    drop_first: bool = True

    def with_products(self, degree: int, of_first: int | None = None) -> Design:
        """Add all monomials up to `degree` in the numeric features, or in the first `of_first` of them."""
        factors = range(len(self.numerics) if of_first is None else of_first)
        if not factors:
            raise SchemaError("a polynomial design needs at least one numeric feature")
        if degree < 1:
            raise ValueError("the degree must be at least 1")
        products = [
            product
            for power in range(2, degree + 1)
            for product in combinations_with_replacement(factors, power)
        ]
        return replace(self, products=tuple(products))

    @property
    def monomials(self) -> list[tuple[int, ...]]:
        """The factors of each non-indicator term; the intercept has none."""
        return [(), *((i,) for i in range(len(self.numerics))), *self.products]

    @property
    def indicator_counts(self) -> list[int]:
        """The number of indicators per category."""
        sizes = self.vocabulary.sizes if self.indicators else ()
        return [max(size - self.drop_first, 0) for size in sizes]

    @property
    def indicator_starts(self) -> list[int]:
        """The position of each category's first indicator."""
        return list(accumulate(self.indicator_counts, initial=len(self.monomials)))[:-1]

    @property
    def n_terms(self) -> int:
        return len(self.monomials) + sum(self.indicator_counts)

    @property
    def indicator_levels(self) -> list[tuple[str, str]]:
        """The column and level of each indicator."""
        categories = (
            zip(self.vocabulary.columns, self.vocabulary.counts)
            if self.indicators
            else ()
        )
        return [
            (column, level)
            for column, levels in categories
            for level in list(levels)[self.drop_first :]
        ]

    @property
    def terms(self) -> list[str]:
        """All term names: products as `a^2` and `a b`, indicators as `column_level`."""
        return self._monomial_names() + [
            "_".join(pair) for pair in self.indicator_levels
        ]

    @property
    def kinds(self) -> list[str]:
        """The kind of each term: `intercept`, `numeric` or `categorical`."""
        return self._monomial_kinds() + ["categorical"] * sum(self.indicator_counts)

    @property
    def linear_terms(self) -> tuple[int, ...]:
        """The positions of all non-product terms."""
        return (
            *range(1 + len(self.numerics)),
            *range(len(self.monomials), self.n_terms),
        )

    @property
    def product_terms(self) -> tuple[int, ...]:
        """The positions of the product terms."""
        return tuple(range(1 + len(self.numerics), len(self.monomials)))

    def level_table(self, spark: SparkSession) -> DataFrame:
        """Return each level's count, code, term and position. Term and position are null for baselines."""
        column_expr = f"{texts(self.vocabulary.columns)}[category]"
        first_code = int(self.drop_first)
        start_expr = f"{array(self.indicator_starts, 'INT')}[category]"
        return project(
            self.vocabulary.entries(spark),
            column_name=column_expr,
            level="level",
            n_rows="n_rows",
            code="code",
            term=f"if(code >= {first_code}, concat({column_expr}, '_', level), NULL)",
            position=f"if(code >= {first_code}, {start_expr} + code - {first_code}, NULL)",
        )

    def term_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's position, name and kind. Supports vocabularies of any size."""
        names = self._monomial_names()
        monomials_df = create_dataframe(
            spark,
            {
                "position": range(len(names)),
                "term": names,
                "kind": self._monomial_kinds(),
            },
            "position int, term string, kind string",
        )
        if not self.indicator_counts:
            return monomials_df
        indicators_df = self.level_table(spark).filter("position IS NOT NULL")
        terms_df = monomials_df.unionByName(
            project(indicators_df, "position", "term", kind="'categorical'")
        )
        return terms_df if self.vocabulary.local is None else terms_df.coalesce(1)

    def names(self, positions: Sequence[int]) -> list[str]:
        """Return the term names at a few `positions`, collecting only those rows from a stored vocabulary."""
        if self.vocabulary.stored is None:
            terms = self.terms
        else:
            terms_df = self.term_table(self.vocabulary.stored.sparkSession)
            terms = dict(
                terms_df.filter(f"array_contains({array(positions, 'INT')}, position)")
                .drop("kind")
                .collect()
            )
        return [terms[position] for position in positions]

    def per_term(
        self, spark: SparkSession, columns: Mapping[str, object], schema: str
    ) -> DataFrame:
        """Return `term_table` with extra `columns`, each holding one value per term or a constant."""
        values = {**columns, "position": range(self.n_terms)}
        if self.vocabulary.stored is None:
            values |= {"term": self.terms, "kind": self.kinds}
            return create_dataframe(
                spark, values, f"position int, term string, kind string, {schema}"
            )
        return self.term_table(spark).join(
            create_dataframe(spark, values, f"position int, {schema}"), "position"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the intermediate columns used by the expressions below. Also supports streaming DataFrames."""
        encoded_df = self.vocabulary.encode(require_columns(df, self.inputs))
        return extend(
            encoded_df,
            **{f"_x{i}": expr for i, expr in enumerate(self.numerics.values())},
        )

    def term_value(self, position: int) -> str:
        """Return a SQL expression for one term's value in an encoded row."""
        if position < len(self.monomials):
            return f"({' * '.join(f'_x{i}' for i in self.monomials[position]) or '1D'})"
        category = max(
            i for i, start in enumerate(self.indicator_starts) if start <= position
        )
        code = position - self.indicator_starts[category] + self.drop_first
        return f"if({code_column(category)} = {code}, 1D, 0D)"

    def slot(self, category: int) -> str:
        """Return a SQL expression for the 1-based index of a category's active indicator, or 0 if there is none."""
        code = code_column(category)
        return f"greatest({code}, 0)" if self.drop_first else f"({code} + 1)"

    def ones(self, first: int | None = None) -> str:
        """Return a SQL expression for the active indicators' positions, numbering indicators from `first` if given."""
        offset = 0 if first is None else first - len(self.monomials)
        positions = [
            f"if({self.slot(category)} > 0, {self.slot(category)} + ({start + offset - 1}), -1)"
            for category, start in enumerate(self.indicator_starts)
        ]
        return f"array_remove({array(positions, 'INT')}, -1)"

    def with_linear(
        self, encoded_df: DataFrame, coefficients: Mapping[str, np.ndarray]
    ) -> DataFrame:
        """Add one column per entry in `coefficients`, holding its dot product with the row's term values.

        Each category needs one lookup: in an array literal, or through a join if the literal would be too large.
        """
        summands = {
            name: [
                f"{number(coefs[i])} * {self.term_value(i)}"
                for i in range(len(self.monomials))
            ]
            for name, coefs in coefficients.items()
        }
        scored_df = encoded_df
        for category, (start, count) in enumerate(
            zip(self.indicator_starts, self.indicator_counts)
        ):
            effects = {
                f"_effect{category}_{i}": coefs[start : start + count]
                for i, coefs in enumerate(coefficients.values())
            }
            if count <= MAX_INLINE_EFFECTS:
                effect_exprs = [
                    f"{numbers([0.0, *values])}[{self.slot(category)}]"
                    for values in effects.values()
                ]
            else:
                join_key = code_column(category)
                schema = ", ".join(
                    [f"{join_key} int", *(f"{effect} double" for effect in effects)]
                )
                lookup_df = create_dataframe(
                    encoded_df.sparkSession,
                    effects | {join_key: np.arange(count) + self.drop_first},
                    schema,
                )
                scored_df = join_lookup(scored_df, lookup_df, join_key, "left")
                effect_exprs = [f"coalesce({effect}, 0D)" for effect in effects]
            for name, effect in zip(coefficients, effect_exprs):
                summands[name].append(effect)
        other_columns = (
            name for name in encoded_df.columns if name not in coefficients
        )
        return project(
            scored_df,
            *other_columns,
            **{name: " + ".join(exprs) for name, exprs in summands.items()},
        )

    def _monomial_names(self) -> list[str]:
        names = list(self.numerics)

        def format_monomial(factors: tuple[int, ...]) -> str:
            powers = Counter(names[i] for i in factors)
            return " ".join(
                base if n == 1 else f"{base}^{n}" for base, n in powers.items()
            )

        return [format_monomial(factors) or INTERCEPT for factors in self.monomials]

    def _monomial_kinds(self) -> list[str]:
        return ["numeric" if factors else INTERCEPT for factors in self.monomials]
