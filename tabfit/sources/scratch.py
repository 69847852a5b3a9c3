"""Intermediate tables in the cluster's shared folder. They truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tabfit.session import get_shared_folder
from tabfit.sources.files import get_file_system

Store = Callable[[DataFrame], DataFrame]

# Thread-local Spark property that holds the folder of the innermost `releasing_tables` block.
_SCOPE = "tabfit.tables"


def stored(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as a Parquet table for downstream reads; see `releasing_tables` for cleanup."""
    return _written(rows, _new_folder(rows.sparkSession, "table"))


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `stored` created in this block. Write dependent results before exiting."""
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE)
    with scratch_folder(spark) as folder:
        spark.sparkContext.setLocalProperty(_SCOPE, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE, outer_scope)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder that is deleted on exit."""
    folder = _new_folder(spark, "scratch")
    fs, path = get_file_system(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda rows: _written(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def successive_tables(spark: SparkSession) -> Iterator[Store]:
    """Like `scratch_tables`, but for loop state: delete the previous table after each write."""
    with scratch_folder(spark) as folder:
        steps = count(1)

        def materialise(rows: DataFrame) -> DataFrame:
            step = next(steps)
            stored_df = _written(rows, f"{folder}/{step}")
            fs, previous_path = get_file_system(spark, f"{folder}/{step - 1}")
            fs.delete(previous_path, True)
            return stored_df

        yield materialise


def _new_folder(spark: SparkSession, prefix: str) -> str:
    parent = (
        spark.sparkContext.getLocalProperty(_SCOPE)
        or f"{get_shared_folder(spark)}/tabfit"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
