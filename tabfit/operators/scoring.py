"""Scoring many models in one pass over packed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tabfit.frames import aggregate, collect_to_pandas, project
from tabfit.functions.sql import array, texts
from tabfit.operators.packed import Block, BlockMultiplier, PackedRows, FoldKey, Target
from tabfit.operators.partitioning import coalesce_batches

# Small enough for a rows-by-models matrix to fit in the CPU cache.
_ROWS_PER_SLICE = 1024

# Maps design rows to a matrix with one row per input row and one column per model.
# A predictor that benefits from larger batches can set its batch size with a `rows_per_piece` attribute.
Predictor = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class LinearPredictor:
    """Predictor for linear models that share a design, with one row of coefficients per model."""

    coefficients: np.ndarray
    target: Target

    def __call__(self, block: Block) -> np.ndarray:
        return self.target.predictions(self._fitted(block))

    @cached_property
    def _fitted(self) -> BlockMultiplier:
        return BlockMultiplier(self.coefficients.T)


def predict_columns(
    packed: PackedRows,
    predictor: Predictor,
    output_columns: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns followed by the predictions as `output_columns`. NaN becomes null."""
    layout = packed.layout

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            coalesce_batches(batches)
            if hasattr(predictor, "rows_per_piece")
            else filter(len, batches)
        ):
            slices = _slice_block(layout.unpack(batch), predictor)
            predictions = np.concatenate(
                [predictor(block_slice) for block_slice in slices]
            )
            columns = [pa.array(values, from_pandas=True) for values in predictions.T]
            yield pa.record_batch(
                [*batch.select(keep).columns, *columns], [*keep, *output_columns]
            )

    fields = [packed.frame.schema[name] for name in keep]
    fields += [StructField(name, DoubleType()) for name in output_columns]
    return packed.frame.mapInArrow(predict, StructType(fields))


def with_residuals(packed: PackedRows, coefficients: np.ndarray) -> DataFrame:
    """Append a `residual` column to the packed rows, on the scale used for fitting."""
    target = packed.target

    def compute_residuals(block: Block) -> np.ndarray:
        return target.responses(block.actual)[:, None] - block.times(
            coefficients[:, None]
        )

    return predict_columns(
        packed, compute_residuals, ["residual"], packed.frame.columns
    )


def measure_errors(
    packed: PackedRows, predictors: Mapping[FoldKey, Predictor], centre: float = 0.0
) -> pd.DataFrame:
    """Compute error metrics for each fold using that fold's predictor.

    Returns `n_rows`, `mae`, `rmse` and `r2` per `scheme` and `fold` (the fold's column and value)
    and `candidate` (the predictor's output column). Predictions are never shuffled or collected.
    The target's sum of squares is taken around `centre`, to preserve precision when it is far from 0.
    """
    layout = packed.layout
    fold_keys = list(predictors)

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches):
            block = layout.unpack(chunk)
            for index, (column, value) in enumerate(fold_keys):
                row_indices = np.flatnonzero(
                    np.asarray(chunk[column].fill_null(-1)) == value
                )
                if len(row_indices):
                    yield _error_sums(
                        index,
                        block.take(row_indices),
                        predictors[column, value],
                        centre,
                    )

    partial_sums = packed.only(column for column, _ in fold_keys).frame.mapInArrow(
        sum_errors,
        "part bigint, candidate bigint, n bigint, absolute double, squared double,"
        " offsets double, squared_offsets double, low double, high double",
    )
    totals = aggregate(
        partial_sums,
        ["part", "candidate"],
        n_rows="sum(n)",
        absolute="sum(absolute)",
        rss="sum(squared)",
        tss="if(min(low) = max(high), 0D, sum(squared_offsets) - pow(sum(offsets), 2) / sum(n))",
    )
    scores = project(
        totals,
        scheme=f"{texts(column for column, _ in fold_keys)}[part]",
        fold=f"{array(value for _, value in fold_keys)}[part]",
        candidate="candidate",
        n_rows="n_rows",
        mae="absolute / n_rows",
        rmse="sqrt(rss / n_rows)",
        r2="CASE WHEN isnan(rss) THEN rss WHEN tss > 0 THEN 1 - rss / tss ELSE 0D END",
    )
    return collect_to_pandas(scores).sort_values(
        ["scheme", "fold", "candidate"], ignore_index=True
    )


def _slice_block(block: Block, predictor: Predictor) -> Iterator[Block]:
    return block.pieces(getattr(predictor, "rows_per_piece", _ROWS_PER_SLICE))


def _error_sums(
    fold_index: int, block: Block, predictor: Predictor, centre: float
) -> pa.RecordBatch:
    absolute = squared = 0.0
    for block_slice in _slice_block(block, predictor):
        errors = predictor(block_slice) - block_slice.actual[:, None]
        absolute += np.abs(errors).sum(axis=0)
        squared += np.square(errors).sum(axis=0)
    sums = {
        "part": fold_index,
        "candidate": np.arange(len(absolute)),
        "n": len(block),
        "absolute": absolute,
        "squared": squared,
        "offsets": (block.actual - centre).sum(),
        "squared_offsets": np.square(block.actual - centre).sum(),
        "low": block.actual.min(),
        "high": block.actual.max(),
    }
    return pa.record_batch(
        {name: np.full(len(absolute), value) for name, value in sums.items()}
    )
