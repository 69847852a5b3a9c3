"""Helpers for comparing job results and written outputs with expected values."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas() if isinstance(df, DataFrame) else df


def assert_same(
    actual: DataFrame | pd.DataFrame,
    expected: object,
    key: Sequence[str] = (),
    rtol: float = 1e-7,
    atol: float = 1e-9,
    all_columns: bool = True,
) -> None:
    """Assert that `actual` and `expected` have the same rows after sorting both by `key`."""
    actual = to_pandas(actual)
    expected = pd.DataFrame(expected)
    assert len(actual) == len(expected)
    if expected.empty:
        return
    if all_columns:
        assert sorted(actual.columns) == sorted(expected.columns)
    actual = actual.sort_values(list(key))
    expected = expected.sort_values(list(key))
    for name in expected.columns:
        actual_values = actual[name]
        expected_values = expected[name]
        if pd.api.types.is_float_dtype(actual_values):
            np.testing.assert_allclose(
                actual_values, expected_values.astype(float), rtol, atol, err_msg=name
            )
        else:
            assert _to_python_list(actual_values) == _to_python_list(
                expected_values
            ), name


def read_csv(output_dir: str, name: str, **options: object) -> pd.DataFrame:
    """Read an output's CSV part files into one pandas DataFrame."""
    part_files = sorted((Path(output_dir) / name).glob("part-*.csv"))
    assert part_files, f"{name} was not written"
    tables = [pd.read_csv(path, **options) for path in part_files]
    return pd.concat(list(filter(len, tables)) or tables, ignore_index=True)


def read_parquet(output_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet output into a pandas DataFrame."""
    return pd.read_parquet(Path(output_dir) / name)


def _to_python_list(column: pd.Series) -> list:
    return [
        v.tolist() if isinstance(v, np.ndarray) else None if pd.isna(v) is True else v
        for v in column
    ]
