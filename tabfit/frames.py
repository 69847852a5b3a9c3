"""Helpers for building DataFrames from SQL expressions and small local results.

Most expressions in this library are generated, dozens at a time. They are written as SQL strings,
which reach Catalyst in one call, whereas every `Column` operator needs its own JVM round trip.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabfit.functions.sql import ident, idents, text


def project(rows: DataFrame, /, *keep: str, **expressions: str) -> DataFrame:
    """Select the columns named in `keep`, then one column per SQL expression."""
    return rows.selectExpr(*map(ident, keep), *_alias_expressions(expressions))


def extend(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Append one column per SQL expression, dropping any existing column of the same name."""
    replaced = [name for name in rows.columns if name in expressions]
    star_expression = f"* EXCEPT ({idents(replaced)})" if replaced else "*"
    return rows.selectExpr(star_expression, *_alias_expressions(expressions))


def with_column_once(rows: DataFrame, name: str, expression: str) -> DataFrame:
    """Append an expensive column so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into each downstream filter, but not a generator's output.
    """
    return rows.selectExpr("*", f"explode(array({expression})) AS {ident(name)}")


def split_array(rows: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Replace an array column with one column per element, preserving column order."""
    columns = {}
    for name in rows.columns:
        elements = {
            element: f"{ident(column)}[{index}]" for index, element in enumerate(names)
        }
        columns |= elements if name == column else {name: ident(name)}
    return project(rows, **columns)


def aggregate(
    rows: DataFrame, by: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Group by the columns in `by` and compute one column per SQL aggregate."""
    if not by:
        return rows.selectExpr(*_alias_expressions(expressions))
    return rows.groupBy(*map(ident, by)).agg(
        *map(F.expr, _alias_expressions(expressions))
    )


def union_with_labels(label: str, /, **tables: DataFrame) -> DataFrame:
    """Union tables by column name, prepending a `label` column with each row's source table name."""
    labelled_dfs = [
        df.selectExpr(f"{text(name)} AS {ident(label)}", "*")
        for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def create_dataframe(spark: SparkSession, data: Any, schema: str) -> DataFrame:
    """Create a DataFrame from small local data in any format that pandas accepts. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    pdf = pd.DataFrame(data)
    columns = [
        pa.array(pdf[field.name] if len(pdf) else [], field.type, from_pandas=True)
        for field in arrow_schema
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)


def collect_to_pandas(summary: DataFrame) -> pd.DataFrame:
    """Collect a summary to the driver as a pandas DataFrame. Its size must not grow with the input row count."""
    return summary.toArrow().to_pandas()


def materialise(summary: DataFrame) -> DataFrame:
    """Eagerly compute a bounded summary, so that reusing it does not rescan the source data."""
    return summary.sparkSession.createDataFrame(summary.toArrow())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of `width` doubles to matrix rows within a Spark task. Null entries become NaN."""
    return (
        pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), width)
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array. Inverse of `lists_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _alias_expressions(expressions: dict[str, str]) -> list[str]:
    return [
        f"{expression} AS {ident(name)}" for name, expression in expressions.items()
    ]
