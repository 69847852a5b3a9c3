"""Multiple imputation by chained equations (MICE; van Buuren, 2007), pooled with Rubin's rules.

Complete rows contribute identically to every regression, so they are aggregated once. A row's imputed values are
linear in its observed values and random draws, so rows with the same missingness pattern compress to a few rows
with the same cross products. Only the compressed rows are rescanned, once per regression for all imputed copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tabfit.algebra.least_squares import LeastSquares
from tabfit.algebra.moments import Moments
from tabfit.frames import (
    cached,
    extend,
    project,
    split_array,
    lists_to_matrix,
    matrix_to_lists,
)
from tabfit.functions import aggregates
from tabfit.functions.sql import any_of, array, ident, text, texts
from tabfit.functions.values import finite
from tabfit.operators.partitioning import coalesce_batches, fits_in_broadcast
from tabfit.operators.regression import Formula
from tabfit.operators.summaries import summarise
from tabfit.session import run_concurrently

_COMPRESSED_SCHEMA = "weight double, values array<double>, draws array<double>"
_ROWS_PER_CHUNK = 1 << 14


@dataclass(frozen=True)
class _GramMatrices:
    """One Gram matrix per imputed copy."""

    stack: np.ndarray

    def __add__(self, other: _GramMatrices) -> _GramMatrices:
        return _GramMatrices(self.stack + other.stack)


@dataclass(frozen=True)
class ImputationChain:
    """The sequence of regressions that imputes a formula's columns, in column order within each round.

    Each of the `steps` holds, per copy, the intercept, the coefficients of the centred columns, and the noise
    standard deviation. Noise is derived from a hash of `copy:round:column:id`, so it is deterministic across runs.
    """

    formula: Formula
    id_column: str
    means: np.ndarray
    copies: int
    rounds: int
    steps: tuple[np.ndarray, ...] = ()

    def complete(self, df: DataFrame) -> DataFrame:
        """Return each row once per `copy` (1-based) with missing values imputed and all other values unchanged."""
        columns = self.formula.columns
        n_columns = len(self.formula.columns)
        passthrough_columns = [
            name for name in df.columns if name not in (*columns, "copy")
        ]

        def impute_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = lists_to_matrix(batch["_values"], n_columns)
                for copy, imputed in enumerate(self.filled(self.drawn(batch)), start=1):
                    completed = np.where(
                        np.isnan(values), imputed[:, 1:] + self.means, values
                    )
                    new_columns = np.full(len(batch), copy, np.int32), matrix_to_lists(
                        completed
                    )
                    yield pa.record_batch(
                        [*batch.select(passthrough_columns).columns, *new_columns],
                        [*passthrough_columns, "copy", "_values"],
                    )

        incomplete_df = self.incomplete(df, passthrough_columns)
        schema = project(
            incomplete_df, *passthrough_columns, copy="int(NULL)", _values="_values"
        ).schema
        imputed_df = split_array(
            incomplete_df.mapInArrow(impute_partition, schema), "_values", columns
        )
        complete_df = extend(
            self.formula.usable(df), copy=f"explode(sequence(1, {self.copies}))"
        )
        return complete_df.unionByName(imputed_df).select(
            *map(ident, dict.fromkeys(["copy", *df.columns]))
        )

    def incomplete(
        self, df: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Select incomplete rows as `_values` and `_digests`, one 32-bit hash per missing value, round and copy in order."""
        columns = self.formula.columns
        seeds = texts(
            f"{copy + 1}:{round_index + 1}"
            for round_index in range(self.rounds)
            for copy in range(self.copies)
        )
        missing_columns = f"array_compact({array(f'if({finite(name)} IS NULL, {text(name)}, NULL)' for name in columns)})"
        digest = f"bigint(conv(left(md5(concat_ws(':', _seed, _gap, {ident(self.id_column)})), 8), 16, 10))"
        return project(
            df.where(any_of(f"{finite(name)} IS NULL" for name in columns)),
            *passthrough_columns,
            _values=array(map(finite, columns)),
            _digests=f"flatten(transform({missing_columns}, _gap -> transform({seeds}, _seed -> {digest})))",
        )

    def drawn(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Convert to `_COMPRESSED_SCHEMA`: intercept weight 1, centred values (NaN if missing), standard normal draws."""
        digests = batch["_digests"]
        draws = map(
            NormalDist().inv_cdf,
            ((digests.flatten().to_numpy() + 0.5) / 2**32).tolist(),
        )
        return _to_record_batch(
            np.ones(len(batch)),
            lists_to_matrix(batch["_values"], len(self.means)) - self.means,
            np.fromiter(draws, float),
        )

    def filled(self, batch: pa.RecordBatch) -> np.ndarray:
        """Apply all steps to a `_COMPRESSED_SCHEMA` batch, returning each row's weight and centred values per copy."""
        values = lists_to_matrix(batch["values"], len(self.means))
        missing_rows, missing_columns = np.nonzero(np.isnan(values))
        draws = (
            batch["draws"]
            .flatten()
            .to_numpy()
            .reshape(len(missing_rows), self.rounds, self.copies)
        )
        imputed = np.tile(
            np.column_stack([batch["weight"], np.nan_to_num(values)]),
            (self.copies, 1, 1),
        )
        missing_by_column = [
            np.flatnonzero(missing_columns == column)
            for column in range(len(self.means))
        ]
        for step_index, step in enumerate(self.steps):
            round_index, column = divmod(step_index, len(self.means))
            row_indices = missing_rows[missing_by_column[column]]
            noise = step[:, -1:] * draws[missing_by_column[column], round_index].T
            imputed[:, row_indices, 1 + column] = (
                np.vecdot(imputed[:, row_indices], step[:, None, :-1]) + noise
            )
        return imputed


@dataclass(frozen=True)
class Imputations:
    """The fitted `chain`, the missing-value count per column (`gaps`), and the formula's `fits` on each copy.

    On failure, `fits` is empty and `message` gives the reason.
    """

    chain: ImputationChain
    gaps: list[int]
    fits: list[LeastSquares]
    message: str = "ok"

    def pooled(self) -> pd.DataFrame:
        """Return the pooled `coefficient`, within- and between-imputation variances, and `std_error` per `term`."""
        if not self.fits:
            return pd.DataFrame()
        estimates = np.array([fit.coefficients for fit in self.fits])
        within_var = np.mean(
            [fit.sigma2 * fit.unit_variance for fit in self.fits], axis=0
        )
        between_var = estimates.var(axis=0, ddof=1)
        table = {
            "term": self.chain.formula.terms,
            "coefficient": estimates.mean(axis=0),
        }
        std_error = np.sqrt(within_var + (1 + 1 / len(self.fits)) * between_var)
        return pd.DataFrame(table).assign(
            within_var=within_var, between_var=between_var, std_error=std_error
        )


def impute_chained_equations(
    formula: Formula, df: DataFrame, id_column: str, copies: int = 5, rounds: int = 10
) -> Imputations:
    """Fit an imputation chain to `df`, then fit `formula` to each imputed copy. Non-finite values count as missing.

    Missing values are initialised to the column mean. In each round, every column is regressed on the current
    values of the others, using the rows where it is observed, and its missing values are set to the prediction plus
    Gaussian noise. A regression with no residual degrees of freedom or with collinear terms stops the chain, and
    no fits are returned.
    """
    if copies < 2 or rounds < 1:
        raise ValueError(
            "pooling needs at least two copies, and a chain at least one round"
        )
    value_exprs = list(map(finite, formula.columns))
    n_columns = len(formula.columns)
    missing_counts = array(f"count_if({expr} IS NULL)" for expr in value_exprs)
    means = array(f"nvl({aggregates.mean(expr)}, 0)" for expr in value_exprs)
    (means, missing_counts), complete_moments = run_concurrently(
        df.sparkSession,
        df.selectExpr(means, missing_counts).first,
        lambda: formula.moments(df),
    )
    chain = ImputationChain(formula, id_column, np.array(means), copies, rounds)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for chunk in coalesce_batches(batches)
            for batch in _compress_rows(chain.drawn(chunk), n_columns)
        )

    with cached(
        chain.incomplete(df).mapInArrow(compress_partition, _COMPRESSED_SCHEMA)
    ) as compressed_df:
        compressed = (
            compressed_df.toArrow().combine_chunks().to_batches()
            if fits_in_broadcast(compressed_df)
            else compressed_df
        )

        def fit_column(
            chain: ImputationChain, column: int, observed_only: bool
        ) -> list[LeastSquares]:
            grams = complete_moments.around(chain.means).gram + _cross_products(
                compressed, chain, column if observed_only else None
            )
            # Row counts recovered from compressed rows carry floating-point error.
            grams[:, 0, 0] = grams[:, 0, 0].round()
            predictors = np.delete(range(n_columns + 1), 1 + column)
            return [
                Moments(gram, chain.means)
                .select(predictors, 1 + column)
                .least_squares()
                for gram in grams
            ]

        for column in [*range(n_columns)] * rounds:
            fits = fit_column(chain, column, observed_only=True)
            if failed := [fit for fit in fits if not fit.success]:
                return Imputations(
                    chain,
                    missing_counts,
                    [],
                    f"{formula.columns[column]}: {failed[0].message}",
                )
            chain = replace(
                chain,
                steps=(
                    *chain.steps,
                    np.array([_step_weights(fit, column, chain.means) for fit in fits]),
                ),
            )
        fits = fit_column(chain, n_columns - 1, observed_only=False)
    failed = [fit for fit in fits if not fit.success]
    return (
        Imputations(chain, missing_counts, [], str(failed[0].message))
        if failed
        else Imputations(chain, missing_counts, fits)
    )


def _step_weights(fit: LeastSquares, column: int, means: np.ndarray) -> np.ndarray:
    slopes = np.insert(fit.coefficients[1:], column, 0)
    return np.array(
        [
            fit.coefficients[0] + slopes @ means - means[column],
            *slopes,
            np.sqrt(fit.sigma2),
        ]
    )


def _cross_products(
    compressed: DataFrame | list[pa.RecordBatch],
    chain: ImputationChain,
    observed_column: int | None,
) -> np.ndarray:
    """Compute each copy's Gram matrix over the compressed rows where `observed_column` is observed (all if None)."""

    def compute_grams(chunk: pa.RecordBatch) -> Iterator[tuple[tuple, _GramMatrices]]:
        for batch in (
            chunk.slice(start, _ROWS_PER_CHUNK)
            for start in range(0, len(chunk), _ROWS_PER_CHUNK)
        ):
            imputed = chain.filled(batch)
            if observed_column is not None:
                imputed = imputed[
                    :,
                    ~np.isnan(
                        lists_to_matrix(batch["values"], len(chain.means))[
                            :, observed_column
                        ]
                    ),
                ]
            yield (0,), _GramMatrices(imputed.mT @ imputed)

    if isinstance(compressed, DataFrame):
        keyed_grams = summarise(compressed, compute_grams, _GramMatrices).items()
    else:
        keyed_grams = (pair for chunk in compressed for pair in compute_grams(chunk))
    return sum(
        (grams.stack for _, grams in keyed_grams), np.zeros((chain.copies, 1, 1))
    )


def _compress_rows(batch: pa.RecordBatch, n_columns: int) -> Iterator[pa.RecordBatch]:
    """Replace the rows of each frequent missingness pattern with the R factor of their QR decomposition."""
    values = lists_to_matrix(batch["values"], n_columns)
    patterns, pattern_ids, counts = np.unique(
        np.isnan(values), axis=0, return_inverse=True, return_counts=True
    )
    is_compressible = (
        counts[pattern_ids] > 1 + n_columns + batch["draws"].value_lengths().to_numpy()
    )
    yield batch.filter(~is_compressible)
    for pattern_id in np.unique(pattern_ids[is_compressible]):
        draws = (
            batch["draws"]
            .filter(pattern_ids == pattern_id)
            .flatten()
            .to_numpy()
            .reshape(counts[pattern_id], -1)
        )
        r_factor = np.linalg.qr(
            np.column_stack(
                [
                    np.ones(len(draws)),
                    np.nan_to_num(values[pattern_ids == pattern_id]),
                    draws,
                ]
            ),
            "r",
        )
        weights, compressed_values, draws = np.split(
            r_factor, [1, 1 + n_columns], axis=1
        )
        yield _to_record_batch(
            weights.ravel(),
            np.where(patterns[pattern_id], np.nan, compressed_values),
            draws.ravel(),
        )


def _to_record_batch(
    weights: np.ndarray, values: np.ndarray, draws: np.ndarray
) -> pa.RecordBatch:
    missing_offsets = np.append(0, np.isnan(values).sum(axis=1).cumsum())
    draws_by_row = pa.ListArray.from_arrays(
        missing_offsets * (len(draws) // missing_offsets[-1]), draws
    )
    return pa.record_batch(
        {"weight": weights, "values": matrix_to_lists(values), "draws": draws_by_row}
    )
