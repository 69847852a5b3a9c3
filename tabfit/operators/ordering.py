"""Globally ordered row numbers, running totals and lags without a single-partition window.

Rows are range-partitioned into blocks. Each block is processed by its own task, and offsets from
earlier blocks are joined in from a summary table with one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit.frames import (
    aggregate,
    extend,
    collect_to_pandas,
    create_dataframe,
    project,
)
from tabfit.functions.sql import ident, idents
from tabfit.session import checkpoint

ROWS_PER_BLOCK = 1 << 20


def choose_block_count(df: DataFrame, n_rows: int) -> int:
    """Return a block count for `n_rows` that uses every core and lets each block sort in bounded memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_BLOCK)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number ordered by `order_by`, breaking ties arbitrarily. Also return the row count."""
    # Break ties by source partition so that a hot key is split across several blocks. Pin the block
    # count: duplicate rows compress so well that adaptive query execution would coalesce the blocks again.
    tagged_df = extend(df, _source="spark_partition_id()")
    n_blocks = max(df.rdd.getNumPartitions(), choose_block_count(df, df.count()))
    partitioned_df = _range_partition(tagged_df, [*order_by, "_source"], n_blocks)
    block_stats = _collect_block_summaries(
        partitioned_df, size="count(*)", first="min(_serial)"
    )
    block_stats["_shift"] = (
        block_stats["size"].cumsum() - block_stats["size"] - block_stats["first"] + 1
    )
    offsets_df = create_dataframe(
        df.sparkSession, block_stats, "_block int, _shift bigint"
    )
    joined_df = partitioned_df.join(F.broadcast(offsets_df), "_block")
    return project(joined_df, *df.columns, **{output_column: "_serial + _shift"}), int(
        block_stats["size"].sum()
    )


def with_lag(
    df: DataFrame, order_by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the previous row's value of the numeric `column`, or null for the first row. `order_by` must have no ties."""
    partitioned_df = _range_partition(df, order_by)
    block_stats = _collect_block_summaries(
        partitioned_df, last=f"max_by({ident(column)}, _serial)", _first="min(_serial)"
    )
    block_stats["_carried"] = block_stats["last"].shift()
    boundaries_df = create_dataframe(
        df.sparkSession, block_stats, "_block int, _first bigint, _carried double"
    )
    lag_expr = f"lag({ident(column)}) OVER (PARTITION BY _block ORDER BY _serial)"
    joined_df = partitioned_df.join(F.broadcast(boundaries_df), "_block")
    return project(
        joined_df,
        *df.columns,
        **{output_column: f"if(_serial = _first, _carried, {lag_expr})"},
    )


def with_running_totals(
    df: DataFrame,
    group_by: str,
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    block_expr: str | None = None,
) -> DataFrame:
    """Add an inclusive cumulative sum of each of `value_exprs` within each non-null `group_by` group.

    Each name in `value_exprs` produces two columns: the running total and the group total, `<name>_total`.
    `order_by` must be unique within a group. The optional `block_expr` must be non-decreasing in that order and
    split groups into blocks of bounded size. Passing it avoids sampling range boundaries and checkpointing.
    """
    partitioned_df = (
        extend(df, _block=block_expr)
        if block_expr
        else _range_partition(df, [group_by, *order_by])
    )
    group_window = f"PARTITION BY {ident(group_by)}"
    block_window = (
        f"{group_window}, _block ORDER BY {idents(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    sum_exprs, offset_exprs, output_exprs = {}, {}, {}
    for name, expr in value_exprs.items():
        sum_exprs[f"_{name}"] = f"sum({expr})"
        offset_exprs[f"_{name}_before"] = (
            f"sum(_{name}) OVER ({group_window} ORDER BY _block) - _{name}"
        )
        offset_exprs[f"{name}_total"] = f"sum(_{name}) OVER ({group_window})"
        output_exprs[name] = f"_{name}_before + sum({expr}) OVER ({block_window})"
        output_exprs[f"{name}_total"] = f"{name}_total"
    offsets_df = project(
        aggregate(partitioned_df, [group_by, "_block"], **sum_exprs),
        group_by,
        "_block",
        **offset_exprs,
    )
    return project(
        partitioned_df.join(offsets_df, [group_by, "_block"]),
        *df.columns,
        **output_exprs,
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[str], n_blocks: int | None = None
) -> DataFrame:
    """Range-partition and sort by `order_by`, adding `_block` (partition ID) and `_serial` (consecutive per block).

    Range boundaries are sampled, so the result is checkpointed to keep them stable across later passes.
    """
    sort_keys = list(map(ident, order_by))
    partitioned_df = (
        df.repartitionByRange(n_blocks, *sort_keys)
        if n_blocks
        else df.repartitionByRange(*sort_keys)
    )
    return checkpoint(
        project(
            partitioned_df.sortWithinPartitions(*sort_keys),
            *df.columns,
            _block="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )


def _collect_block_summaries(
    partitioned_df: DataFrame, **agg_exprs: str
) -> pd.DataFrame:
    """Collect one row of aggregates per block, in block order. The result has at most one row per partition."""
    return collect_to_pandas(
        aggregate(partitioned_df, ["_block"], **agg_exprs)
    ).sort_values("_block")
