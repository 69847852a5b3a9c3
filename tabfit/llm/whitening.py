"""PCA whitening of embeddings by incremental eigendecomposition, without materialising their covariance matrix.

Each partition maintains the eigendecomposition of its scatter matrix through rank-one updates. The results are
tree-reduced on the executors, one eigenpair at a time. A final pass over all rows applies Rayleigh-Ritz
refinement to the leading components to remove the rounding error accumulated by the updates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.frames import aggregate, extend, collect_to_pandas, matrix_to_lists
from tabfit.llm.secular import rank_one_update
from tabfit.llm.vectors import IS_FINITE_EMBEDDING, as_matrix
from tabfit.operators.packed import row_products
from tabfit.operators.partitioning import coalesce_batches
from tabfit.roles import require_columns

FAN_IN = 8
# An update is cubic in the number of dimensions, so QR-compress this many rows into each one when available.
ROWS_PER_UPDATE = 256
# Number of components added to the Rayleigh-Ritz subspace beyond those requested.
EXTRA_COMPONENTS = 8
# Components below this fraction of the total variance are treated as rounding error.
MIN_VARIANCE_RATIO = 1e-12

_SPECTRUM_SCHEMA = "branch bigint, n bigint, mean binary, values binary, vectors binary"


@dataclass(frozen=True)
class Spectrum:
    """The mean of `n` vectors, with the eigenvalues (ascending) and eigenvectors of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Add one or more rows, first compressing them losslessly by QR to at most one update per dimension."""
        return self.with_chunks([rows])

    def with_chunks(self, chunks: Iterable[np.ndarray]) -> Spectrum:
        """Add a stream of non-empty chunks, holding only one chunk and the R factor of pending updates in memory."""
        spectrum = self
        empty_buffer = (0, 0.0, np.zeros((0, len(self.mean))))
        count, mean, pending = empty_buffer
        for rows in chunks:
            chunk_mean = rows[0] + (rows - rows[0]).mean(axis=0)
            weight = len(rows) / (count + len(rows))
            pending = np.linalg.qr(
                np.vstack(
                    [
                        pending,
                        rows - chunk_mean,
                        np.sqrt(count * weight) * (chunk_mean - mean),
                    ]
                ),
                mode="r",
            )
            count = count + len(rows)
            mean = mean + weight * (chunk_mean - mean)
            if count >= ROWS_PER_UPDATE * len(chunk_mean):
                spectrum, (count, mean, pending) = (
                    spectrum._updated(count, mean, pending),
                    empty_buffer,
                )
        return spectrum._updated(count, mean, pending) if count else spectrum

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the spectrum of both sets of vectors combined."""
        return self._updated(
            other.n, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _updated(
        self, count: int, mean: np.ndarray, centred_rows: np.ndarray
    ) -> Spectrum:
        """Apply a rank-one update for each centred row, plus one for the difference between the two means."""
        weight = count / max(self.n + count, 1)
        eigenvalues = self.values
        eigenvectors = self.vectors
        for update in (*centred_rows, np.sqrt(self.n * weight) * (mean - self.mean)):
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update
            )
        return Spectrum(
            self.n + count,
            self.mean + weight * (mean - self.mean),
            eigenvalues,
            eigenvectors,
        )


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `n` vectors.

    The columns of `directions` are unit-length principal components, in descending order of population `variances`.
    """

    n: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def weights(self) -> np.ndarray:
        """The whitening matrix to apply to centred rows."""
        return self.directions / np.sqrt(self.variances)

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Add or replace the array column `whitened`, preserving all rows, including duplicates.

        The result is null where `embedding` is null, has a null or non-finite element, or exceeds the fitted
        dimension. Shorter embeddings are zero-padded.
        """
        mean, weights = self.mean, self.weights

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(
                row_products(as_matrix(vectors, len(mean)) - mean, weights)
            )

        is_valid = F.expr(f"{IS_FINITE_EMBEDDING} AND size(embedding) <= {len(mean)}")
        whitened = whiten(F.when(is_valid, F.col("embedding")).otherwise(F.array()))
        return embeddings.withColumn("whitened", F.when(is_valid, whitened))

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        valid_df = embeddings.select("embedding").where(
            f"{IS_FINITE_EMBEDDING} AND size(embedding) <= {len(self.mean)}"
        )
        covariance = _projected_covariance(valid_df, self.mean, self.weights)
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, fan_in: int = FAN_IN
) -> Whitening:
    """Fit a whitening model to the `embedding` column, keeping the leading `components` (all by default).

    Vectors that are null or have a null or non-finite element are skipped, short ones are zero-padded, and
    duplicates count once per occurrence. Zero-variance components cannot be whitened and are dropped, so an
    empty or constant table yields none. Each component's largest-magnitude entry is positive; for tied
    variances, any orthogonal basis may be chosen. Other columns are ignored.
    """
    if fan_in < 2 or (components is not None and components < 1):
        raise ValueError(
            "ask for at least one component, and merge at least two spectra at a time"
        )
    valid_df = (
        require_columns(embeddings, ["embedding"])
        .select("embedding")
        .where(IS_FINITE_EMBEDDING)
    )
    sizes_df = valid_df.selectExpr(
        "size(embedding) AS width", "spark_partition_id() AS task"
    )
    dim, max_partition_id = aggregate(
        sizes_df, width="max(width)", last="max(task)"
    ).first()
    if not dim:
        return Whitening(
            valid_df.count(), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )

    spectrum = _compute_spectrum(valid_df, dim, max_partition_id + 1, fan_in)
    n_components = components or dim
    basis = spectrum.vectors[:, ::-1][:, : n_components + EXTRA_COMPONENTS]
    variances, rotation = np.linalg.eigh(
        _projected_covariance(valid_df, spectrum.mean, basis)
    )
    total_variance = spectrum.values.sum() / spectrum.n
    top_indices = np.flatnonzero(variances > MIN_VARIANCE_RATIO * total_variance)[::-1][
        :n_components
    ]
    directions = basis @ rotation[:, top_indices]
    directions *= np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(top_indices))]
    )
    return Whitening(
        spectrum.n,
        spectrum.mean,
        directions,
        variances[top_indices],
        float(total_variance),
    )


def _compute_spectrum(
    valid_df: DataFrame, dim: int, n_branches: int, fan_in: int
) -> Spectrum:
    def serialise_spectrum(branch: int, spectrum: Spectrum) -> pa.Table:
        arrays = {
            name: [getattr(spectrum, name).tobytes()]
            for name in ("mean", "values", "vectors")
        }
        return pa.table({"branch": [branch], "n": [spectrum.n], **arrays})

    def merge_spectra(table: pa.Table) -> Spectrum:
        spectra = (
            Spectrum(
                n,
                np.frombuffer(mean),
                np.frombuffer(values),
                np.frombuffer(vectors).reshape(dim, dim),
            )
            for _, n, mean, values, vectors in map(
                dict.values, table.sort_by("branch").to_pylist()
            )
        )
        return reduce(Spectrum.merged, spectra)

    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            as_matrix(chunk["embedding"], dim) for chunk in coalesce_batches(batches)
        )
        spectrum = Spectrum.empty(dim).with_chunks(chunks)
        if spectrum.n:
            yield from serialise_spectrum(
                TaskContext.get().partitionId(), spectrum
            ).to_batches()

    spectra_df = valid_df.mapInArrow(decompose_partition, _SPECTRUM_SCHEMA)
    while n_branches > fan_in:
        n_branches = -(-n_branches // fan_in)
        # Spectra are small but expensive to merge, so repartition explicitly to stop AQE coalescing the partitions.
        groups = (
            extend(spectra_df, parent=f"branch % {n_branches}")
            .repartition(n_branches, "parent")
            .groupBy("parent")
        )
        spectra_df = groups.applyInArrow(
            lambda table: serialise_spectrum(
                table["parent"][0].as_py(), merge_spectra(table.drop_columns("parent"))
            ),
            _SPECTRUM_SCHEMA,
        )
    return merge_spectra(spectra_df.toArrow())


def _projected_covariance(
    valid_df: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the population covariance of the centred embeddings projected onto the columns of `basis`."""
    size = basis.shape[1] + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            projected = np.insert(
                (as_matrix(batch["embedding"], len(mean)) - mean) @ basis, 0, 1, axis=1
            )
            gram += projected.T @ projected
        yield pa.record_batch({"entry": np.arange(gram.size), "total": gram.ravel()})

    partial_sums_df = valid_df.mapInArrow(sum_products, "entry bigint, total double")
    totals = collect_to_pandas(
        aggregate(partial_sums_df, ["entry"], total="sum(total)")
    )
    gram = np.bincount(totals["entry"], totals["total"], size * size).reshape(
        size, size
    )
    moments = gram / max(gram[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
