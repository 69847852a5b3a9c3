"""Build safely escaped SQL for column names and for literal values learned from data."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_NEEDS_NO_ESCAPE = re.compile(r"[A-Za-z0-9 _.,:/+^-]*")


def ident(name: str) -> str:
    """Quote a column name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def idents(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(ident, names))


def text(value: str) -> str:
    """Build a string literal. Text with special characters is hex-encoded so parser settings cannot affect it."""
    if _NEEDS_NO_ESCAPE.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float | None) -> str:
    """Build a full-precision double literal; None and NaN become null."""
    if value is None or math.isnan(value):
        return "double(NULL)"
    if math.isinf(value):
        return f"double('{value}')"
    return f"({float(value)!r}D)"


def array(items: Iterable[object], element_type: str | None = None) -> str:
    """Build an array from SQL expressions. Pass `element_type` if it may be empty."""
    array_expr = f"array({', '.join(map(str, items))})"
    return (
        f"CAST({array_expr} AS ARRAY<{element_type}>)" if element_type else array_expr
    )


def texts(values: Iterable[str]) -> str:
    """Build an array literal of strings."""
    return array(map(text, values), "STRING")


def numbers(values: Iterable[float]) -> str:
    """Build an array literal of doubles."""
    return array(map(number, values), "DOUBLE")


def struct(**fields: object) -> str:
    """Build a struct from named SQL expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; the result is true if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; the result is false if there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"
