"""Readers for input tables stored as Parquet or as CSV with a header."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tabfit.errors import QuotingError
from tabfit.frames import aggregate, extend, project
from tabfit.functions.csv_text import parse_double, null_if_missing
from tabfit.functions.sql import ident
from tabfit.operators.ordering import with_row_number
from tabfit.sources.files import exists
from tabfit.sources.split_csv import CSV_OPTIONS, LINE_NO, RECORD_NO, read_records

logger = logging.getLogger(__name__)

# Type marker for CSV columns whose raw strings must be preserved, including null markers such as `NA`.
VERBATIM = "verbatim"
# CSV files up to this size are read by one task each; larger files are split, parsed once and materialised.
MAX_WHOLE_FILE_BYTES = 16 << 20


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    csv_types: Mapping[str, str] | None = None,
    id_column: str | None = None,
) -> DataFrame:
    """Read `name.parquet` from `folder`, falling back to `name.csv`. Either may be a file or a folder.

    If `id_column` is given but absent (ignoring case), add it by numbering rows from 1 in file order.
    """
    parquet_path = f"{folder}/{name}.parquet"
    csv_path = f"{folder}/{name}.csv"
    is_csv = not exists(spark, parquet_path) and exists(spark, csv_path)
    df = (
        _cast_columns(_read_raw_csv(spark, csv_path), csv_types)
        if is_csv
        else spark.read.parquet(parquet_path)
    )
    if id_column and id_column.lower() not in map(str.lower, df.columns):
        df = _with_record_numbers(df).selectExpr(
            f"string({RECORD_NO}) AS {ident(id_column)}", "*"
        )
    return df.drop(RECORD_NO, LINE_NO) if RECORD_NO in df.columns else df


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read well-formed CSV files of any size with the same header; see `operators.ingest` for malformed input.

    `types` maps columns to SQL types, and a column named `id` defaults to `VERBATIM`. In other columns,
    common missing-value markers become null. An undeclared column is inferred as double if all of its values
    are numeric, and as string otherwise. Quoted values may contain line breaks.
    """
    return _cast_columns(_read_raw_csv(spark, path), types).drop(RECORD_NO, LINE_NO)


def read_numbered_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Like `read_csv`, but always use `split_csv.read_records` and prepend `record_no` and `line_no` columns."""
    df = _cast_columns(read_records(spark, path), types).drop("record_no", "line_no")
    return df.withColumnsRenamed({RECORD_NO: "record_no", LINE_NO: "line_no"})


def _read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    large_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length > {MAX_WHOLE_FILE_BYTES}")
    )
    if not large_files.isEmpty():
        try:
            return read_records(spark, path)
        except QuotingError as error:
            logger.warning("%s; reading each file in one task", error)
    return spark.read.csv(path, **CSV_OPTIONS)


def _cast_columns(raw: DataFrame, types: Mapping[str, str] | None) -> DataFrame:
    dtypes = {
        name: VERBATIM
        for name in raw.columns
        if name.lower() in ("id", RECORD_NO, LINE_NO)
    } | dict(types or {})
    exprs = {
        name: (
            ident(name)
            if dtypes.get(name) == VERBATIM
            else null_if_missing(ident(name))
        )
        for name in raw.columns
    }
    inference_exprs = {
        name: f"if(count({expr}) = count({parse_double(expr)}), 'double', 'string')"
        for name, expr in exprs.items()
        if name not in dtypes
    }
    if inference_exprs:
        dtypes |= aggregate(raw, **inference_exprs).first().asDict()

    def cast_expr(expr: str, dtype: str) -> str:
        return (
            parse_double(expr)
            if dtype == "double"
            else expr if dtype == VERBATIM else f"CAST({expr} AS {dtype})"
        )

    return project(
        raw, **{name: cast_expr(expr, dtypes[name]) for name, expr in exprs.items()}
    )


def _with_record_numbers(rows: DataFrame) -> DataFrame:
    """Add `RECORD_NO` in file order if it is absent. `rows` must come directly from a file scan."""
    if RECORD_NO in rows.columns:
        return rows
    sort_keys = {
        "_file": "input_file_name()",
        "_at": "input_file_block_start()",
        "_row": "monotonically_increasing_id()",
    }
    return with_row_number(extend(rows, **sort_keys), list(sort_keys), RECORD_NO)[
        0
    ].drop(*sort_keys)
