"""Parse raw, possibly malformed CSV files into typed rows.

The input has one row per line: `file_name`, a 1-based `line_no`, and `line`. Line 1 is each file's
header, so files may differ in their columns and column order. Lines are parsed within their
partitions, so there is no limit on the size of a single file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabfit.frames import aggregate, extend, with_column_once, project
from tabfit.functions.csv_text import (
    parse_double,
    is_well_formed,
    leading_fields,
    null_if_missing,
    unquote_field,
)
from tabfit.functions.sql import array, text, texts
from tabfit.operators.ordering import with_running_totals
from tabfit.operators.partitioning import join_lookup
from tabfit.sources.scratch import stored

LINES_PER_BLOCK = 1 << 14


@dataclass(frozen=True)
class FileFormat:
    """The column names expected in a file's header. `numbers` lists the numeric columns."""

    id: str
    features: tuple[str, ...]
    target: str
    numbers: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.id, *self.features, self.target)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as numbered lines. Large files are still split across tasks."""
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        "value AS line",
    )
    numbered_df = with_running_totals(
        lines, "file_name", ["serial"], {"line_no": "1"}, "split_start"
    )
    return numbered_df.select("file_name", "line_no", "line")


def read_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into a `names` array, which is empty if the header is empty or malformed."""
    names_expr = f"transform(fields, field -> {unquote_field('field')})"
    is_valid = f"line != '' AND {is_well_formed('line', 'fields')}"
    return project(
        _with_fields(lines.filter("line_no = 1")),
        "file_name",
        names=f"if({is_valid}, {names_expr}, {texts([])})",
    )


def check_headers(
    headers: DataFrame, lines: DataFrame, expected: FileFormat
) -> DataFrame:
    """Report each file's data line count, missing and extra columns, and usability for scoring and fitting."""
    line_counts = aggregate(
        lines, ["file_name"], n_lines="count_if(line_no > 1 AND line != '')"
    )
    files_df = extend(
        line_counts.join(headers, "file_name", "full").na.fill(0),
        names=f"coalesce(names, {texts([])})",
    )
    return project(
        extend(files_df, missing=_missing_features_expr(expected)),
        "file_name",
        "n_lines",
        missing_columns="missing",
        extra_columns=f"sort_array(array_except(names, {texts(expected.columns)}))",
        has_id=f"array_contains(names, {text(expected.id)})",
        can_score="size(missing) = 0",
        can_fit=f"size(missing) = 0 AND array_contains(names, {text(expected.target)})",
    )


def parse_lines(
    headers: DataFrame, lines: DataFrame, expected: FileFormat
) -> DataFrame:
    """Parse each non-empty data line once into typed columns. Rejected rows keep their raw `line` and a `reason`.

    If a file is missing a feature column, all of its lines are rejected. A missing id or target column
    becomes null. Duplicate header names resolve to the first occurrence, and unparseable numbers become
    null. The `own_id` and `generated` columns are inputs to `with_record_ids`.
    """
    layouts = project(
        headers.filter(f"size({_missing_features_expr(expected)}) = 0"),
        "file_name",
        width="size(names)",
        places=array(_header_index_expr(name) for name in expected.columns),
    )
    validated_df = extend(
        _with_fields(join_lookup(_data_lines(lines), layouts, "file_name", "left")),
        reason="CASE WHEN width IS NULL THEN 'file lacks features'"
        f" WHEN NOT {is_well_formed('line', 'fields')} THEN 'broken quoting'"
        " WHEN size(fields) != width THEN 'wrong field count' END",
    )
    col_indices = range(len(expected.columns))
    metadata_cols = ("file_name", "line_no", "reason", "line", "generated")
    flagged_df = extend(
        validated_df, line="if(reason IS NULL, NULL, line)", generated="places[0] < 0"
    )
    raw_fields_df = project(
        flagged_df,
        *metadata_cols,
        **{f"f{i}": f"get(fields, places[{i}])" for i in col_indices},
    )
    unquoted_df = project(
        raw_fields_df,
        *metadata_cols,
        **{f"f{i}": unquote_field(f"f{i}") for i in col_indices},
    )
    typed_exprs = {
        name: (
            parse_double(f"f{i}")
            if name in expected.numbers
            else null_if_missing(f"f{i}")
        )
        for i, name in enumerate(expected.columns)
    }
    return project(unquoted_df, *metadata_cols, own_id="nullif(f0, '')", **typed_exprs)


def infer_roles(
    lines: DataFrame,
    id_col: str,
    target: str,
    numerics: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Infer the role of each column in each file, and count its non-missing and non-numeric values.

    A column is numeric if all of its values are numbers. Passing `numerics` or `categories` overrides inference
    for that role, and a column that matches neither role is `ignored`. The id and target are never features.
    """
    fields_df = _filter_well_formed_records(_data_lines(lines)).selectExpr(
        "file_name", "size(fields) AS width", "posexplode(fields) AS (position, field)"
    )
    values_df = extend(
        extend(fields_df, value=unquote_field("field")), value=null_if_missing("value")
    )
    # Group by field count so that headers can be joined to the matching aggregates instead of to every line.
    counts_df = aggregate(
        values_df,
        ["file_name", "width", "position"],
        n_values="count(value)",
        n_not_numeric=f"count(value) - count({parse_double('value')})",
    )
    columns_df = read_headers(lines).selectExpr(
        "file_name",
        "size(names) AS width",
        "posexplode(names) AS (position, column_name)",
    )
    stats_df = columns_df.join(
        counts_df, ["file_name", "width", "position"], "left"
    ).na.fill(0)

    def build_role_condition(
        explicit_cols: Sequence[str] | None,
        excluded_cols: Sequence[str] | None,
        default_condition: str,
    ) -> str:
        if explicit_cols is not None:
            return f"array_contains({texts(explicit_cols)}, column_name)"
        return f"{default_condition} AND NOT array_contains({texts(excluded_cols or ())}, column_name)"

    role_expr = (
        f"CASE WHEN column_name = {text(id_col)} THEN 'id'"
        f" WHEN column_name = {text(target)} THEN 'target'"
        f" WHEN {build_role_condition(numerics, categories, 'n_not_numeric = 0')} THEN 'numeric'"
        f" WHEN {build_role_condition(categories, numerics, 'n_not_numeric > 0')} THEN 'categorical'"
        " ELSE 'ignored' END"
    )
    return extend(stats_df, role=role_expr).select(
        "file_name", "position", "column_name", "role", "n_values", "n_not_numeric"
    )


def extract_record_ids(lines: DataFrame, id_col: str) -> DataFrame:
    """Return a string `id` for each well-formed record: its source id, or a `generated` row number within its file."""
    layouts = project(
        read_headers(lines),
        "file_name",
        width="size(names)",
        place=_header_index_expr(id_col),
    )
    joined_df = join_lookup(_data_lines(lines), layouts, "file_name")
    records = _filter_well_formed_records(joined_df).filter("size(fields) = width")
    source_id_expr = f"nullif({unquote_field('get(fields, place)')}, '')"
    return with_record_ids(
        stored(
            project(
                records,
                "file_name",
                "line_no",
                own_id=source_id_expr,
                generated="place < 0",
            )
        )
    )


def with_record_ids(records: DataFrame) -> DataFrame:
    """Rename `own_id` to `id`, using the record's row number within its file where `generated` is true."""
    block_expr = f"line_no DIV {LINES_PER_BLOCK}"
    numbered_df = with_running_totals(
        records.filter("generated"),
        "file_name",
        ["line_no"],
        {"number": "1"},
        block_expr,
    )
    generated_df = extend(numbered_df, own_id="string(number)").select(records.columns)
    return (
        records.filter("NOT generated")
        .unionByName(generated_df)
        .withColumnRenamed("own_id", "id")
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1 AND line != ''")


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "fields", leading_fields("line"))


def _filter_well_formed_records(lines: DataFrame) -> DataFrame:
    return _with_fields(lines).filter(is_well_formed("line", "fields"))


def _missing_features_expr(expected: FileFormat) -> str:
    return f"array_except({texts(sorted(expected.features))}, names)"


def _header_index_expr(name: str) -> str:
    """Build a SQL expression for the first 0-based index of `name` in the header, or -1 if it is absent."""
    return f"int(array_position(names, {text(name)})) - 1"
