"""Which column of a table is the id, the target, a numeric feature or a category."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tabfit.errors import SchemaError


@dataclass(frozen=True)
class Roles:
    """The columns that take part in a model. Features keep the order given here."""

    id: str
    target: str
    numerics: tuple[str, ...]
    categories: tuple[str, ...]

    @property
    def features(self) -> tuple[str, ...]:
        return self.numerics + self.categories


def infer_roles(
    rows: DataFrame,
    id_column: str,
    target: str,
    numerics: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> Roles:
    """Take number columns as numerics and text columns as categories; ignore other types.

    A caller's own list replaces the inferred one. The id and the target are never features.
    """
    require_columns(rows, [target])

    def of_type(kind: type, taken: Sequence[str] | None) -> list[str]:
        typed = [
            field.name for field in rows.schema if isinstance(field.dataType, kind)
        ]
        return [name for name in typed if name not in (taken or ())]

    def features(names: Sequence[str]) -> tuple[str, ...]:
        return tuple(name for name in names if name not in (id_column, target))

    roles = Roles(
        id_column,
        target,
        features(of_type(NumericType, categories) if numerics is None else numerics),
        features(of_type(StringType, numerics) if categories is None else categories),
    )
    require_columns(rows, roles.features)
    return roles


def require_columns(
    rows: DataFrame, names: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Return `rows`, or fail before any job runs with the sorted names of what it lacks."""
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise SchemaError(f"{table} lacks the columns: {', '.join(missing)}")
    return rows
