"""Hilbert curve sharding over multiple metadata columns, using only DataFrame functions.

Rows that are adjacent on the curve are close in every dimension. Each shard therefore spans a narrow range
of each column, and a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tabfit.frames import aggregate, extend, with_column_once, project
from tabfit.functions.sql import array, ident, numbers, struct, texts
from tabfit.functions.values import finite
from tabfit.llm.columns import set_aside
from tabfit.llm.hilbert import hilbert_index
from tabfit.llm.positions import with_row_index
from tabfit.operators.ordering import with_running_totals
from tabfit.roles import require_columns
from tabfit.sources.outputs import OutputFolder
from tabfit.sources.scratch import scratch_tables

CELL_BITS = 8
ROWS_PER_FILE = 1 << 17


class _SortKey(NamedTuple):
    """An order-preserving SQL expression for a column, with a `kind` of `number` or `text`."""

    value: str
    kind: str


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, bits: int = CELL_BITS
) -> DataFrame:
    """Sort rows by Hilbert index and split them into `n_shards` contiguous shards that differ by at most one row.

    Each dimension is bucketed into `2 ** bits` cells at quantiles of its untruncated values. Rows keep their
    columns and gain `curve_index`, `shard` and `slot` (a consecutive zero-based index within the shard), which
    overwrite columns of the same name. Null and non-finite values go to the first cell. Rows in a cell are ordered
    by `doc_id`, nulls first, and may span shards; duplicate rows each get their own slot. With fewer rows than
    shards, including empty input, some shards are empty. Texts of any length are passed through unchanged.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows, restore = set_aside(require_columns(docs, dimensions), "doc_id")
    aliases = dict(zip(docs.columns, rows.columns))
    sort_keys = [_build_sort_key(rows, aliases[name]) for name in dimensions]
    cell_cols = [f"cell_{i}" for i in range(len(dimensions))]
    bucketed = rows
    for cell_col, sort_key, boundaries in zip(
        cell_cols, sort_keys, _compute_cell_boundaries(rows, sort_keys, bits)
    ):
        # Catalyst would otherwise inline the column's expression into every iteration of the loops that read it.
        bucketed = with_column_once(bucketed, f"{cell_col}_level", sort_key.value)
        bucketed = with_column_once(
            bucketed,
            cell_col,
            _cell_index(sort_key._replace(value=f"{cell_col}_level"), boundaries),
        )
    indexed = project(
        bucketed, *rows.columns, curve_index=hilbert_index(cell_cols, bits)
    )
    numbered, row_count = with_row_index(indexed, ["curve_index", "doc_id"], "position")
    sharded = extend(
        numbered, shard=f"int(position * {n_shards} DIV {max(row_count, 1)})"
    )
    with_slots = extend(
        sharded,
        slot=f"position - (shard * {row_count}L + {n_shards - 1}) DIV {n_shards}",
    )
    return restore(with_slots, "curve_index", "shard", "slot")


def write_shards(
    sharded: DataFrame,
    dimensions: Sequence[str],
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the output of `assign_shards` to `shards`, partitioned by shard, and return the file `manifest`.

    Rows are already in Hilbert order, so no shuffle is needed: each task writes its own range in slot order, and
    a large shard is written by multiple tasks. The manifest lists each `file` with its `shard`, `rows`, and the
    non-null minimum (`least_`) and maximum (`greatest_`) of `slot` and each dimension. Empty input has no shard files.
    """
    out = OutputFolder(sharded.sparkSession, folder, "shards")
    writer = sharded.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(out.path("shards"), mode="overwrite")
    empty_df = out.table("columns", sharded.limit(0))
    written = out.spark.read.schema(empty_df.schema).parquet(out.path("shards"))
    min_max_exprs = [
        agg_func(ident(name)).alias(f"{prefix}_{name}")
        for name in dict.fromkeys(["slot", *dimensions])
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    ]
    by_file = written.groupBy(
        F.substring_index(F.input_file_name(), "/", -2).alias("file"), "shard"
    )
    return out.table(
        "manifest", by_file.agg(F.count("*").alias("rows"), *min_max_exprs)
    )


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the `write_shards` output in `folder`, filtered to rows whose dimensions are within the inclusive `ranges`.

    Files are pruned using the manifest before being listed or opened. A bound of None is unbounded,
    and null values never match a range. If `ranges` is empty, all rows are read.
    """
    manifest, predicate = spark.read.parquet(f"{folder}/manifest"), F.lit(True)
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            _overlaps_range(f"least_{name}", f"greatest_{name}", low, high)
        )
        predicate &= _overlaps_range(name, name, low, high)
    empty_df = spark.read.parquet(f"{folder}/columns")
    paths = [f"{folder}/shards/{row.file}" for row in manifest.select("file").collect()]
    reader = spark.read.schema(empty_df.schema).option("basePath", f"{folder}/shards")
    return (
        reader.parquet(*paths).filter(predicate).select(*map(ident, empty_df.columns))
        if paths
        else empty_df
    )


def _overlaps_range(min_col: str, max_col: str, low: Any, high: Any) -> Column:
    """Return a predicate that checks whether [`min_col`, `max_col`] overlaps [`low`, `high`]."""
    meets_lower_bound = (
        F.col(ident(max_col)).isNotNull()
        if low is None
        else F.col(ident(max_col)) >= low
    )
    return (
        meets_lower_bound
        if high is None
        else meets_lower_bound & (F.col(ident(min_col)) <= high)
    )


def _build_sort_key(df: DataFrame, name: str) -> _SortKey:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return _SortKey(f"double(unix_micros(timestamp({ident(name)})))", "number")
    return (
        _SortKey(finite(name), "number")
        if isinstance(dtype, NumericType)
        else _SortKey(f"string({ident(name)})", "text")
    )


def _compute_cell_boundaries(
    df: DataFrame, sort_keys: Sequence[_SortKey], bits: int
) -> list[dict[int, Any]]:
    """Return the lower bound of each non-empty cell per dimension, using exact quantiles from a single scan.

    Each distinct value is assigned to the cell that contains the midpoint of its rank range.
    """
    keys_expr = array(
        struct(**{"number": "double(NULL)", "text": "string(NULL)", kind: value})
        for value, kind in sort_keys
    )
    unpivoted = df.selectExpr(f"posexplode({keys_expr}) AS (axis, level)")
    non_null = unpivoted.filter(
        "level.number IS NOT NULL OR level.text IS NOT NULL"
    ).select("axis", "level.*")
    with scratch_tables(df.sparkSession) as store:
        value_counts = store(aggregate(non_null, non_null.columns, n="count(*)"))
        ranked = with_running_totals(
            value_counts, "axis", ["number", "text"], {"reached": "n"}
        )
        bucketed = extend(
            ranked, cell=f"(2 * reached - n) * {1 << bits}L DIV (2 * reached_total)"
        )
        boundaries = sorted(
            aggregate(
                bucketed, ["axis", "cell"], number="min(number)", text="min(text)"
            ).collect()
        )
    return [
        {row.cell: row[key.kind] for row in boundaries if row.axis == axis}
        for axis, key in enumerate(sort_keys)
    ]


def _cell_index(sort_key: _SortKey, boundaries: Mapping[int, Any]) -> str:
    """Build a SQL expression that binary-searches for the last cell whose lower bound is at most `sort_key`."""
    bounds_expr = (texts if sort_key.kind == "text" else numbers)(boundaries.values())
    steps = array(
        1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))
    )
    search_expr = f"aggregate({steps}, 0, (at, step) -> if({sort_key.value} >= get({bounds_expr}, at + step - 1), at + step, at))"
    return f"{array([0, *boundaries])}[{search_expr}]"
