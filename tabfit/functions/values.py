"""SQL expressions for cleaning and transforming scalar values."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, FloatType, StructField

from tabfit.functions.sql import ident, number, text

UNKNOWN = "Unknown"
# Log-scale predictions are clipped to [0, MAX_LOG] so that extrapolation cannot overflow.
MAX_LOG = 25.0


def is_finite(column: str) -> str:
    """Build a predicate for finite values that can be pushed down to the Parquet scan."""
    value = _as_double(column)
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite(column: str) -> str:
    """Cast a column to double; NaN, infinities and non-numeric strings become null."""
    value = _as_double(column)
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def is_missing(field: StructField) -> str:
    """Build a predicate that matches nulls and, in floating-point columns, non-finite values."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return f"({finite(field.name) if is_float else ident(field.name)} IS NULL)"


def level(column: str) -> str:
    """Convert a column to a category level: its exact string value, or `UNKNOWN` for null."""
    return f"coalesce(CAST({ident(column)} AS STRING), {text(UNKNOWN)})"


def to_log(value: str) -> str:
    """Compute ln(1 + value), treating negative values as 0 and preserving nulls."""
    return f"log1p(if({value} < 0, 0D, {value}))"


def from_log(value: str) -> str:
    """Invert `to_log` for a fitted value, clipping it first so the result is finite and non-negative."""
    return f"expm1(least(greatest(nanvl({value}, 0D), 0D), {number(MAX_LOG)}))"


def soft_threshold(value: str, threshold: str) -> str:
    """Shrink a value towards 0 by `threshold`, stopping at 0."""
    return f"(signum({value}) * greatest(abs({value}) - ({threshold}), 0D))"


def _as_double(column: str) -> str:
    return f"try_cast({ident(column)} AS DOUBLE)"
